"""Calendar days for grouping and labelling reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row for each day from ``start`` to ``end``, to be joined by ``day``.

    ``year``, ``quarter`` and ``month`` (its first day) group by calendar periods.
    ``week`` is the Monday a week begins with, so that weeks around New Year stay whole;
    ``week_label`` names it by the ISO rule, such as 2022-W52 for 1 January 2023.
    ``weekday`` runs from 1 (Monday) to 7.
    """
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    monday = F.trunc("day", "week").cast("date")
    # A week belongs to the year that its Thursday lies in.
    week_year = F.year(F.date_add(monday, 3))
    return spark.range((end - start).days + 1).select(day.alias("day")).select(
        "day", F.year("day").alias("year"), F.quarter("day").alias("quarter"),
        F.trunc("day", "month").alias("month"), monday.alias("week"),
        F.format_string("%d-W%02d", week_year, F.weekofyear("day")).alias("week_label"),
        (F.weekday("day") + 1).alias("weekday"), (F.weekday("day") >= 5).alias("is_weekend"))
