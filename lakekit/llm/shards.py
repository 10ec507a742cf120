"""Contiguous shards of near equal size from global prefix sums.

Rows are dealt into ordered ranges once.  Each range's total is known after one
aggregation, so a running sum over the few totals gives every range the size that
lies before it, and a sum inside the range gives every row its place in the whole.
Cutting that line at equal targets yields shards that keep the order of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.session import work_dir


def assign_shards(spark: SparkSession, rows: DataFrame, count: int, size: Column,
                  order: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``count - 1``) and ``slot`` (gapless from 0 in it).

    ``size`` is a positive integer column, ``order`` the columns that order the
    table (nulls first).  A shard's size differs from an equal share by at most one
    row's size.  Repeated rows each get a slot of their own.  Existing columns named
    ``shard`` or ``slot`` are replaced.  An empty table stays empty.

    The dealt rows are written to the shared work folder, so that a lost executor
    cannot change the numbering.  Pass only the columns that plan the shards, not
    the texts; :func:`write_shards` brings both together.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    path = work_dir(spark, "shards")
    (rows.select(*kept, size.cast("long").alias("_size"), F.monotonically_increasing_id().alias("_row"))
     .repartitionByRange(*order, "_row")
     .withColumn("_range", F.spark_partition_id())
     .write.parquet(path))
    dealt = spark.read.parquet(path)

    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (dealt.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
              .select("_range",
                      F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("_bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("_rows_before"),
                      F.sum("bytes").over(everything).alias("_total")))
    inside = Window.partitionBy("_range").orderBy(*order, "_row")
    # One row a range: the number of shuffle partitions bounds it.
    placed = (dealt.join(F.broadcast(totals), "_range")
              .withColumn("_end", F.col("_bytes_before") + F.sum("_size").over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_place", F.col("_rows_before") + F.row_number().over(inside) - 1)
              .withColumn("shard", F.least(F.lit(count - 1), F.floor(
                  (F.col("_end") - F.col("_size") / 2) * count / F.col("_total"))).cast("int")))
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .select(*kept, "shard", (F.col("_place") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, plan: DataFrame, keys: list[str], path: str) -> None:
    """Writes whole documents into a folder for each shard of ``plan``, joined by ``keys``."""
    (docs.join(plan.select(*keys, "shard", "slot"), keys)
     .sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
