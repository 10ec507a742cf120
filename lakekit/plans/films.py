"""The film list: a table loaded from delimited text, typed for analysis."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lakekit.operators.clean import coerce_columns
from lakekit.session import job, work_dir
from lakekit.sources.tables import read_table

TYPES = {"year": "int", "budget": "int", "rating": "double"}
#: Columns in which a text stands for 0.
ZERO_TEXT = {"year": "NA", "budget": "NA"}


@job
def typed_films(spark: SparkSession, root: str, types: Mapping[str, str] = TYPES,
                zero_text: Mapping[str, str] = ZERO_TEXT, schema: str | None = None) -> DataFrame:
    """The imported film list with numbers instead of text, as a table of another schema.

    ``schema`` is the database to write to, by default a new one.  The import stays as it is."""
    schema = schema or f"typed_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{work_dir(spark, schema)}'")
    films = read_table(spark, root, "film_imports").selectExpr("row_id AS idx", "title", *types)
    coerce_columns(films, types, {name: (text, 0) for name, text in zero_text.items()}).write.saveAsTable(f"{schema}.films")
    return spark.table(f"{schema}.films")


TYPED_FILMS_SQL = r"""
SELECT row_id AS idx, title,
       CASE WHEN "year" = 'NA' THEN 0 WHEN regexp_full_match("year", ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim("year") AS INT) END AS "year",
       CASE WHEN budget = 'NA' THEN 0 WHEN regexp_full_match(budget, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(budget) AS INT) END AS budget,
       CASE WHEN regexp_full_match(rating, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating
FROM film_imports
"""
