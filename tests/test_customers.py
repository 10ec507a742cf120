"""Erasure leaves no stored trace; number texts are read by a strict grammar; damaged text is never shortened."""

import datetime as dt

from pyspark.sql import functions as F

from lakekit.operators import clean
from lakekit.operators.compare import multiset_equal
from lakekit.plans import customers, shop, telemetry
from lakekit.session import work_dir


def test_erased_users_are_in_no_file(spark, sf01):
    tables = {name: spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("shop_users", "shop_orders", "shop_event_log")}
    hot = "UA000000000000042"
    requests = spark.createDataFrame([(hot,), (hot,), (None,), ("ua000000000000042",)], "user_id string")
    stored, account = customers.erase_users(spark, tables, requests)
    for r in account.collect():
        assert r.rows_before == tables[r.table_name].count() == r.rows_removed + r.rows_left and r.rows_removed > 0
        assert not any(hot in str(row) for row in stored[r.table_name].drop("value").toLocalIterator())
        assert "erased=true" not in str(stored[r.table_name].inputFiles())
    assert multiset_equal(stored["shop_users"], tables["shop_users"].where(F.coalesce(F.col("user_id") != hot, F.lit(True))))
    assert stored["shop_event_log"].where(F.col("value").cast("string").contains(f'"user_id": "{hot}"')).count() == 0
    again = customers.erase_users(spark, stored, requests)[1]
    assert [r.rows_removed for r in again.collect()] == [0, 0, 0]


def test_erasing_all_or_nothing(spark):
    some = spark.createDataFrame([("a", 1), ("a", 2)], "user_id string, n int")
    for ids, left in (([("a",)], 0), ([("b",)], 2)):
        stored, account = customers.erase_users(spark, {"shop_users": some, "shop_orders": some.limit(0)},
                                                spark.createDataFrame(ids, "user_id string"))
        assert stored["shop_users"].count() == left and stored["shop_orders"].count() == 0
        assert account.select("rows_left").collect()[0][0] == left


def test_number_texts(spark):
    texts = {"12": (12, 12.0), " +7 ": (7, 7.0), "-3": (-3, -3.0), "1994.5": (None, 1994.5), "6.5e0": (None, 6.5), "7,5": (None, None),
             "199?": (None, None), "": (None, None), " ": (None, None), "NaN": (None, None), "na": (None, None), " NA": (None, None),
             "NA": (0, None), "4100000000": (None, 4.1e9), "1e5": (None, 1e5), "Infinity": (None, None), "5f": (None, None),
             "5d": (None, None), "5\n": (None, None), "\t5": (None, None), "٣": (None, None), "0x1": (None, None), None: (None, None)}
    df = spark.createDataFrame([(t, t, t) for t in texts], "text string, i string, d string")
    out = clean.coerce_columns(df, {"i": "int", "d": "double"}, {"i": 0}).collect()
    assert {r.text: (r.i, r.d) for r in out} == texts


def test_salvaged_values_are_whole(spark):
    # Made up for the test: damaged records.
    lines = {'{"user_id":"u1","device":"pho': ("u1", None, None), '{"event_timestamp": 12': (None, None, None),
             '{"event_timestamp": 123 , "device" : ""': (None, "", 123), '{"user_id":"a\\"b","x":{"user_id":"c"}': ("c", None, None),
             '{"event_timestamp":1234567890123456789,"User_Id":"z"': (None, None, None), "": (None, None, None)}
    path = work_dir(spark, "damaged-lines")
    spark.createDataFrame([(line,) for line in [*lines, '{"user_id":"whole"}']], "value string").write.text(path)
    out = shop.salvage_payload_files(spark, path).collect()
    assert {r.raw_text: (r.user_id, r.device, r.event_timestamp) for r in out} == lines and len(out) == len(lines)


def test_runs_after_a_restart(spark, tmp_path):
    """Lots of 3, 0 and 2 rows: each landed row carries the run that found it."""
    rows = spark.createDataFrame([(i, dt.datetime(2026, 3, 2)) for i in range(5)], "id int, at timestamp")
    source, base = str(tmp_path / "in"), str(tmp_path / "out")
    for lot in ("id < 3", "id > 9", "id >= 3", None):
        if lot:
            rows.where(lot).write.mode("append").parquet(source)
        landed = telemetry.land_run(spark, source, rows.schema, base)
    assert sorted((r.id, r.run) for r in landed.collect()) == [(0, 1), (1, 1), (2, 1), (3, 3), (4, 3)]
