"""Order-independent comparison of two DataFrames as multisets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _groupable(df: DataFrame) -> DataFrame:
    """Map columns cannot be grouped; they are compared by their sorted entries."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(F.col(f.name))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose multiplicity differs between ``a`` and ``b`` (one shuffle).

    Each side is tagged +1 / -1 and summed per distinct row; partial aggregation
    collapses repeats before the shuffle.
    """
    a = _groupable(a)
    b = _groupable(b.select(*a.columns))
    tagged = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return tagged.groupBy(*a.columns).agg(F.sum("_side").alias("_delta")).where(F.col("_delta") != 0)


def multiset_equal(a: DataFrame, b: DataFrame) -> bool:
    return multiset_difference(a, b).isEmpty()
