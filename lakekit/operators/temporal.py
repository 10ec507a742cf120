"""Joins by time: the state that held when something happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakekit.session import work_dir


def as_of_join(left: DataFrame, right: DataFrame, on: Sequence[str], left_time: str, right_time: str,
               ties: Sequence[str] = (), found: str = "found") -> DataFrame:
    """Each left row with the newest right row of the same keys at or before its time.

    ``found`` holds that right row as a struct, null where there is none.  Among right rows of the
    same time the one with the greatest ``ties`` counts.  Left rows stay as they are, repeats
    included; null keys and times match nothing.

    Both sides are sorted by keys and time into one table in the shared work folder, cut into
    parts of like size wherever that falls.  Each part is searched by itself, and the newest right
    row of a key in earlier parts is handed on to later ones.  A key with most of the rows
    therefore spreads over as many tasks as its rows need.
    """
    spark = left.sparkSession
    key = lambda: F.struct(*[F.col(name) for name in on]).alias("key")
    asked = left.select(key(), F.col(left_time).alias("time"), F.lit(1).alias("side"),
                        F.struct(*[name for name in left.columns if name != found]).alias("row"))
    known = right.dropna(subset=[*on, right_time]).select(
        key(), F.col(right_time).alias("time"), F.lit(0).alias("side"),
        F.struct(*[F.col(name) for name in ties], F.lit(0).alias("_")).alias("tie"), F.struct(*right.columns).alias("seen"))
    order = ["time", "side", "tie"]
    path = work_dir(spark, "as-of-join")
    (known.unionByName(asked, allowMissingColumns=True).repartitionByRange("key", *order)
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    rows = spark.read.parquet(path)

    before = Window.partitionBy("key", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    newest = rows.withColumn("newest", F.last("seen", ignorenulls=True).over(before)).where("side = 1")
    last = rows.where("side = 0").groupBy("key", "part").agg(F.max_by("seen", F.struct("time", "tie")).alias("seen"))
    parts = rows.groupBy("key", "part").agg(F.count("*").alias("n")).join(last, ["key", "part"], "left")
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (parts.select("key", "part", F.last("seen", ignorenulls=True).over(earlier).alias("carried"))
                 .where("carried is not null"))
    return (newest.join(handed_on, ["key", "part"], "left")
            .select("row.*", F.when(F.col("time").isNotNull(), F.coalesce("newest", "carried")).alias(found)))
