"""Nested data: JSON text, structs, maps and arrays, with higher-order functions
(``filter``, ``transform``, ``exists``, ``aggregate``) that stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.scalar import col


def decode_payload(df: DataFrame, cols: Mapping[str, str] | list[str]) -> DataFrame:
    """Binary columns as UTF-8 text (``{source: target}`` or a list kept in place)."""
    mapping = cols if isinstance(cols, Mapping) else {c: c for c in cols}
    return df.withColumns({dst: F.col(src).cast("string") for src, dst in mapping.items()})


def json_flatten(df: DataFrame, text_col: str, schema: T.StructType, keep: list[str] | None = None,
                 prefix: str = "") -> DataFrame:
    """Parses JSON text once with a declared schema and lifts its fields to columns.

    Absent or mistyped fields and unparseable text give null fields; the row stays.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != text_col]
    parsed = F.from_json(F.col(text_col), schema)
    return df.select(*keep, parsed.alias("_j")).select(
        *keep, *[F.col(f"_j.{f.name}").alias(prefix + f.name) for f in schema.fields])


def json_infer_schema(sample_json: str) -> str:
    """DDL schema of one JSON document, as Spark infers it (fields in name order,
    whole numbers BIGINT, other numbers DOUBLE, null as STRING)."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    return spark.range(1).select(F.schema_of_json(F.lit(sample_json))).first()[0]


def nested_field(c, path: str) -> Column:
    """``a.b`` on structs (also across arrays of structs); ``m[key]`` on maps is null-safe."""
    out = col(c)
    for part in path.split("."):
        if part.endswith("]") and "[" in part:
            name, key = part[:-1].split("[", 1)
            if name:
                out = out.getField(name)
            out = F.try_element_at(out, F.lit(key.strip("'\"")))
        else:
            out = out.getField(part)
    return out


def explode_items(df: DataFrame, array_col: str, alias: str = "item", min_size: int = 1) -> DataFrame:
    """One row per element for arrays with at least ``min_size`` elements; empty or
    null arrays give no row."""
    return df.where(F.size(F.col(array_col)) >= F.lit(max(min_size, 1))) \
        .withColumn(alias, F.explode(F.col(array_col)))


def array_filter(df: DataFrame, array_col: str, pred: Callable[[Column], Column], out: str) -> DataFrame:
    """Keeps matching elements, then drops rows left with an empty (or null) array."""
    kept = F.filter(F.col(array_col), lambda x: F.coalesce(pred(x), F.lit(False)))
    return df.withColumn(out, kept).where(F.size(F.col(out)) > 0)


def array_transform(c, fn: Callable[[Column], Column]) -> Column:
    return F.transform(col(c), fn)


def array_flags(c, preds: Mapping[str, Callable[[Column], Column]]) -> dict[str, Column]:
    """One boolean per predicate: does any element match (false for an empty array,
    null for a null array; a null predicate counts as no match)."""
    def matcher(p):
        return lambda x: F.coalesce(p(x), F.lit(False))

    return {name: F.exists(col(c), matcher(p)) for name, p in preds.items()}


def array_reduce(c, zero: Column, merge: Callable[[Column, Column], Column],
                 finish: Callable[[Column], Column] | None = None) -> Column:
    """Folds an array to one value; a null array gives null."""
    if finish is None:
        return F.aggregate(col(c), zero, merge)
    return F.aggregate(col(c), zero, merge, finish)
