"""Joins, sorting, limits and unions.

Join strategy is left to Catalyst and adaptive execution: a side is broadcast only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise
both sides shuffle on the key and skewed partitions are split at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_missing(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Left rows with no matching right row (anti-join; null keys match nothing)."""
    return left.join(right, on, "left_anti")


def join_variants(left: DataFrame, right: DataFrame, on, how: str) -> DataFrame:
    """``left``, ``right``, ``full``, ``left_semi``, ``left_anti`` equi-joins."""
    if how == "cross":
        raise ValueError("cross joins are not offered: they emit all pairs")
    return left.join(right, on, how)


def filter_at_minimum(df: DataFrame, c: str, by: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``c`` equals the minimum (per group when ``by`` is given).

    The minimum is computed by an aggregate and joined back, so a hot group is
    pre-aggregated instead of being sorted in one task.
    """
    if not by:
        lowest = df.agg(F.min(c).alias("_min"))
        return df.join(lowest, F.col(c) == F.col("_min"), "left_semi")
    lowest = df.groupBy(*by).agg(F.min(c).alias("_min"))
    return df.join(lowest, [*by], "inner").where(F.col(c) == F.col("_min")).drop("_min")


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``.  Spark plans this as a distributed
    take-ordered (each task keeps its own top ``k``); the ranking then runs over
    at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    if not rank_name:
        return top
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_all(a: DataFrame, b: DataFrame, by_name: bool = True, allow_missing: bool = False) -> DataFrame:
    """Union that keeps duplicates, by name (default) or by position."""
    return a.unionByName(b, allowMissingColumns=allow_missing) if by_name else a.union(b)
