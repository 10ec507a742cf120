"""User ping and patient vitals reports, with masking and per-principal views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.functions.scalar import mask_keep_last
from lakekit.operators import aggregate, privacy
from lakekit.session import job
from lakekit.sources.tables import read_table

PING_TUMBLING_SQL = """
SELECT user_id, time_bucket(INTERVAL 3 MINUTE, time::TIMESTAMP) + INTERVAL 3 MINUTE AS end_time,
       avg(ping) AS avg_ping
FROM user_pings GROUP BY ALL ORDER BY end_time DESC, user_id
"""

PING_SUMMARY_SQL = """
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen, count(*) AS total_records,
       avg(ping) AS total_avg_ping
FROM user_pings GROUP BY user_id ORDER BY user_id
"""

PING_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, count(*) AS total_records
FROM user_pings GROUP BY user_id
"""

VITALS_DAILY_SQL = """
SELECT mrn, name, date_trunc('day', time) AS day, avg(heartrate) AS avg_heartrate
FROM vitals GROUP BY mrn, name, date_trunc('day', time)
"""


@job
def ping_tumbling_average(spark: SparkSession, root: str, width: str = "3 minutes") -> DataFrame:
    """Mean ping per user and epoch-aligned window, labelled by window end."""
    out = aggregate.tumbling_average(read_table(spark, root, "user_pings"), "user_id", "time", "ping", width,
                                     "end_time", "avg_ping")
    return out.orderBy(F.col("end_time").desc(), "user_id")


@job
def ping_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """First and last ping, ping count and mean ping per user."""
    out = aggregate.activity_summary(read_table(spark, root, "user_pings"), "user_id", "time", "ping")
    return out.withColumnRenamed("total_avg_value", "total_avg_ping").orderBy("user_id")


@job
def ping_activity_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Users ranked by number of pings."""
    return aggregate.activity_ranking(read_table(spark, root, "user_pings"), "user_id") \
        .withColumn("rank", F.col("rank").cast("int"))


def vitals_daily(vitals: DataFrame) -> DataFrame:
    return aggregate.daily_average(vitals, ["mrn", "name"], "time", "heartrate", "day", "avg_heartrate")


@job
def vitals_daily_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean heart rate per patient and UTC day."""
    return vitals_daily(read_table(spark, root, "vitals"))


@job
def vitals_masked_mrn(spark: SparkSession, root: str, keep: int = 2, width: int | None = None) -> DataFrame:
    """Vitals with the record number hidden except its last ``keep`` characters."""
    v = read_table(spark, root, "vitals")
    return v.withColumn("mrn", mask_keep_last("mrn", keep, width))


def vitals_redacted_daily(vitals: DataFrame, members: DataFrame, principal: str,
                          group: str = "analysts") -> DataFrame:
    """Daily means on real identities; members of ``group`` see REDACTED identity."""
    return privacy.redact_columns(vitals_daily(vitals), ["mrn", "name"],
                                  privacy.is_member(members, principal, group))


def vitals_row_filter(vitals: DataFrame, members: DataFrame, principal: str, group: str = "analysts",
                      cond=None) -> DataFrame:
    cond = cond if cond is not None else F.col("device_id") < 30
    return privacy.restrict_rows(vitals, cond, privacy.is_member(members, principal, group))


def vitals_protected_view(vitals: DataFrame, members: DataFrame, principal: str, group: str = "analysts",
                          cond=None, keep: int = 2, width: int | None = None, view: str | None = None) -> DataFrame:
    cond = cond if cond is not None else F.col("device_id") < 30
    out = privacy.protected_view(vitals, cond, "mrn", privacy.is_member(members, principal, group), keep, width)
    if view:
        out.createOrReplaceTempView(view)
        return out.sparkSession.table(view)
    return out

VITALS_MASKED_SQL = """
SELECT device_id,
       CASE WHEN mrn IS NULL THEN NULL WHEN length(mrn) <= 2 THEN mrn
            ELSE repeat('*', length(mrn) - 2) || right(mrn, 2) END AS mrn,
       name, time, heartrate
FROM vitals
"""
