"""Projection, filtering, type coercion and data-quality operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


WHOLE_NUMBER = r"^ *[+-]?[0-9]+ *\z"
ANY_NUMBER = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_NUMBERS = {**dict.fromkeys(("tinyint", "smallint", "int", "bigint"), WHOLE_NUMBER),
            **dict.fromkeys(("float", "double", "decimal"), ANY_NUMBER)}


def coerce_columns(df: DataFrame, types: Mapping[str, str],
                   sentinels: Mapping[str, object] | None = None) -> DataFrame:
    """Cast text columns; a sentinel text (e.g. ``'NA'``) maps to a given value.

    A number must be written in digits, with spaces around it at most: a point makes a text
    unfit for a whole number, and words such as ``NaN`` are no numbers.  Text that does not fit
    or is out of the type's range becomes null, never an error.
    """
    sentinels = sentinels or {}
    cols = {}
    for c, t in types.items():
        expr = F.col(c).try_cast(t)
        pattern = _NUMBERS.get(t.lower().replace("long", "bigint").replace("integer", "int").split("(")[0].strip())
        if pattern:
            expr = F.when(F.col(c).rlike(pattern), expr)
        if c in sentinels:
            s, v = sentinels[c] if isinstance(sentinels[c], tuple) else ("NA", sentinels[c])
            expr = F.when(F.col(c) == F.lit(s), F.lit(v).cast(t)).otherwise(expr)
        cols[c] = expr
    return df.withColumns(cols)


def add_provenance(df: DataFrame, file_col: str = "source_file",
                   time_col: str = "ingested_at") -> DataFrame:
    """Adds the source file of each row and the load time (file sources only)."""
    return df.withColumns({file_col: F.col("_metadata.file_path"), time_col: F.current_timestamp()})


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: total rows, non-null and null counts, from one aggregation pass."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `_nn_{i}`" for i, c in enumerate(columns))
    long = wide.selectExpr("_total", f"stack({len(columns)}, {stack}) AS (column_name, non_null)")
    return long.select(
        "column_name",
        F.col("_total").alias("total_rows"),
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("_total") - F.col("non_null")).alias("null_count"),
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Removes exact duplicates (nulls compare equal)."""
    return df.distinct()


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """One whole row per key.

    Without ``order`` any row of the key is kept (right when duplicates are whole-row
    copies).  With ``order`` the row with the greatest ``order`` is kept, using
    ``max_by`` so partial aggregation runs before the shuffle and a hot key never
    has to be sorted in one task.
    """
    if order is None:
        return df.dropDuplicates(list(keys))
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def consolidate_by_key(df: DataFrame, keys: Sequence[str], drop_null_keys: bool = True) -> DataFrame:
    """Per key, each other column's greatest non-null value (values may come from
    different rows, so non-null wins over null)."""
    src = df.where(F.col(keys[0]).isNotNull()) if drop_null_keys else df
    others = [c for c in df.columns if c not in keys]
    return src.groupBy(*keys).agg(*[F.max(c).alias(c) for c in others])


def uniqueness_flag(df: DataFrame, keys: Sequence[str], name: str = "unique") -> DataFrame:
    """One row: true when no key occurs in more than one row; null on empty input."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) \
        .agg((F.max("n") <= 1).alias(name))


def dependency_flag(df: DataFrame, a: str, b: str, name: str = "dependent") -> DataFrame:
    """One row: true when each non-null ``a`` has at most one row with a non-null
    ``b`` (rows, not distinct values, are counted); null on empty input.

    One grouping pass; the null-``a`` group only contributes to the row total.
    """
    per_a = df.groupBy(a).agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(b)).alias("n"))
    return per_a.agg(
        F.when(F.coalesce(F.sum("rows"), F.lit(0)) == 0, F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(F.max(F.when(F.col(a).isNotNull(), F.col("n"))) <= 1, F.lit(True)))
        .alias(name))


def count_distinct_keys(df: DataFrame, cols: Sequence[str]) -> Column:
    """Distinct tuples, where a tuple with null fields still counts (nulls equal)."""
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))
