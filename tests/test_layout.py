"""Files laid out for lookups by either of two columns, and counts from text and Parquet files."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakekit.operators import layout
from lakekit.operators.compare import multiset_equal
from lakekit.plans import registry, telemetry
from lakekit.session import work_dir
from lakekit.sources.files import partitioned_table


def test_lookups_by_either_column_open_few_files(spark):
    base = work_dir(spark, "two-way-test")
    # A third of the rows belong to one gateway, some have none, and every row comes twice.
    rows = spark.range(8000).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 != 1, F.concat(F.lit("g"), F.xxhash64("id") % 40))
        .alias("gateway"), F.expr("date'2024-01-01' + cast(pmod(hash(id), 30) as int)").alias("day"), "id")
    rows.union(rows).write.parquet(f"{base}/in")
    source = spark.read.parquet(f"{base}/in")
    stored = layout.two_way_files(source, f"{base}/out", "gateway", "day", 64)
    assert multiset_equal(source, stored)

    files = [pq.read_table(path.removeprefix("file://")).to_pylist() for path in stored.inputFiles()]
    assert len(files) <= 64 and max(map(len, files)) <= 3 * 16000 / len(files)
    got = layout.files_by_value(stored, ["gateway", "day"]).collect()
    for name in ("gateway", "day"):
        held = [[None if r[name] is None else str(r[name]) for r in file] for file in files]
        counts = Counter(value for file in held for value in file)
        own = {r.value: r for r in got if r.column_name == name}
        assert {value: r.row_count for value, r in own.items()} == counts
        for value, r in own.items():
            present = [[v for v in file if v is not None] for file in held]
            want = (sum(None in file for file in held) if value is None
                    else sum(bool(p) and min(p) <= value <= max(p) for p in present))
            assert (r.files_needed, r.files_total) == (want, len(files))
        assert sum(r.files_needed for r in own.values()) / len(own) <= len(files) / 3


def test_two_way_layout_of_all_messages(spark, sf01, odd):
    for folder in (sf01, odd):
        total = spark.read.parquet(f"{folder}/device_messages.parquet").count()
        sums = telemetry.two_way_layout(spark, folder).groupBy("column_name").agg(
            F.sum("row_count").alias("n"), (F.avg("files_needed") / F.max("files_total")).alias("share")).collect()
        assert [r.n for r in sums] == [total, total]
        assert total < 6400 or all(r.share <= 1 / 3 for r in sums)


def test_files_of_a_history_that_are_in_use(spark, odd):
    path = work_dir(spark, "history-test")
    spark.createDataFrame([("a", 0, "insert"), ("b", 0, "insert"), ("a", 1, "update"), ("c", 1, "insert"),
                           ("b", 2, "delete"), ("a", 3, "update"), ("c", 4, "update")],
                          "key string, version long, change string").coalesce(1).write.partitionBy("version").parquet(path)
    got = layout.files_in_use(spark.read.parquet(path), ["key"]).orderBy("added_version").collect()
    assert [tuple(r)[1:] for r in got] == [(0, 2, False, 2, 0), (1, 4, False, 2, 0), (2, 2, False, 1, 0),
                                           (3, None, True, 1, 1), (4, None, True, 1, 1)]
    files = registry.registry_files(spark, odd).agg(F.sum("row_count"), F.sum("current_rows")).first()
    history = registry.registry_change_history(spark, odd)
    assert files[0] == history.count() and 0 < files[1] <= files[0]


def test_export_tasks_sort_few_stored_bytes(spark):
    path = work_dir(spark, "export-test")
    partitioned_table(spark, spark.range(16 << 20).withColumn("day", F.lit(1)), path, ["day"])  # 160 MB as Spark estimates it
    stored = spark.read.parquet(path)
    assert len(stored.inputFiles()) == 11 and stored.count() == 16 << 20
