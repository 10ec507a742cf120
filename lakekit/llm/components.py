"""Connected components of a link table, by repeatedly hanging nodes onto smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import work_dir


def _saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b") if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    joined = both.join(least, "a")
    if larger:
        moved = joined.where(F.col("b") > F.col("a")).select("b", "least")
    else:
        moved = joined.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where(F.col("a") != F.col("b")).distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links``.

    ``links`` has two long columns, in either direction; repeated links and links to
    oneself are harmless, and rows with a null are left out.  Each pass shortens all
    paths at once, so the passes grow with the logarithm of a component's length.
    Every pass is written to the shared work folder.  Nothing is gathered on the
    driver but one checksum a pass.
    """
    nodes = links.toDF("a", "b").where("a is not null and b is not null")
    edges = _saved(spark, nodes.where("a != b").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _saved(spark, _hang(_hang(edges, larger=True), larger=False), "links")
    # Now every node hangs directly on the least one of its component.
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b")).distinct()
