"""User-defined functions: persistent SQL functions, row-at-a-time Python UDFs
and Arrow-batched pandas UDFs, each registrable for SQL by name.

SQL functions are inlined by the optimizer and stay in whole-stage codegen;
prefer them (or plain Column expressions) over Python where the logic allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def udf_sql(spark: SparkSession, name: str, params: Sequence[tuple[str, str]], returns: str,
            body: str, replace: bool = True) -> str:
    """Persistent typed SQL function.  Arguments are cast to the declared types
    first (a DOUBLE passed to an INT parameter truncates toward zero)."""
    plist = ", ".join(f"{p} {t}" for p, t in params)
    create = "CREATE OR REPLACE FUNCTION" if replace else "CREATE FUNCTION"
    spark.sql(f"{create} {name}({plist}) RETURNS {returns} RETURN {body}")
    return name


def udf_sql_case(spark: SparkSession, name: str, param: tuple[str, str], rules: Sequence[tuple[str, str]],
                 default: str, returns: str = "STRING") -> str:
    """First-match ``CASE`` rules as a persistent SQL function.  ``rules`` are
    (condition SQL, result SQL) pairs tried in order."""
    whens = " ".join(f"WHEN {cond} THEN {res}" for cond, res in rules)
    return udf_sql(spark, name, [param], returns, f"CASE {whens} ELSE {default} END")


def udf_python(spark: SparkSession | None, fn: Callable, return_type: str = "string",
               name: str | None = None):
    """Row-at-a-time Python function (the slow path: one Python call per row)."""
    wrapped = F.udf(fn, return_type)
    if spark is not None and name:
        spark.udf.register(name, wrapped)
    return wrapped


def udf_pandas(spark: SparkSession | None, fn: Callable[[pd.Series], pd.Series],
               return_type: str = "string", name: str | None = None):
    """Series-to-Series function over Arrow batches, optionally registered for SQL."""
    wrapped = F.pandas_udf(fn, return_type)
    if spark is not None and name:
        spark.udf.register(name, wrapped)
    return wrapped


def first_initial(text: str | None) -> str | None:
    """Upper-cased first character; null for null or empty text."""
    if not text:
        return None
    return text[0].upper()


def first_initial_series(s: pd.Series) -> pd.Series:
    """Vectorised :func:`first_initial`."""
    first = s.str[:1].str.upper()
    return first.where(s.notna() & (s.str.len() > 0), None)

