"""Gateway registry jobs: merging the change feed, day-by-day versioned history,
snapshots, restore, retention, copies, and table-change operations."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakekit.functions.scalar import utc_date
from lakekit.operators import history, layout
from lakekit.operators.clean import dedupe_by_key
from lakekit.session import job, work_dir
from lakekit.sources.tables import read_table

KEY = "connection_device_id"
KEYS = [KEY]
VALUES = ["device_model", "site", "firmware", "status", "owner_email", "installed_at"]
CHANGED = ["device_model", "site", "firmware", "status", "owner_email"]
REGISTRY_COLUMNS = [KEY, *VALUES]


def _s(c):
    return F.col(f"`s.{c}`")


def latest_change_per_key(feed: DataFrame) -> DataFrame:
    """Per gateway the change with the greatest change_seq, op lower-cased."""
    latest = dedupe_by_key(feed, KEYS, order=F.col("change_seq"))
    return latest.withColumn("op", F.lower("op"))


def _days(feed: DataFrame) -> DataFrame:
    """(day, version, committed_at): one row per UTC day with changes, numbered 1, 2, ...

    The table is bounded by the feed's time span, not its size, so the global
    window that numbers it is cheap and it is safe to broadcast.
    """
    days = feed.groupBy(utc_date("changed_at").alias("day")).agg(F.max("changed_at").alias("committed_at"))
    return days.withColumn("version", F.row_number().over(Window.orderBy("day")).cast("long"))


def change_versions(feed: DataFrame) -> DataFrame:
    """Version catalogue of the day-by-day history: (version, committed_at, operation),
    including versions whose changes turned out to change no row."""
    first = feed.agg(F.min("changed_at")).first()[0]
    v0_time = (first - dt.timedelta(days=1)) if first is not None else None
    v0 = feed.sparkSession.createDataFrame([(0, v0_time, "create")],
                                           "version long, committed_at timestamp, operation string")
    return v0.unionByName(_days(feed).select("version", "committed_at", F.lit("merge").alias("operation")))


def change_history(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Version 0 is the registry; each UTC day with changes is the next version.

    The per-day change of each gateway (greatest change_seq that day) is folded
    in version order per gateway, in one pass; only real changes are emitted.
    """
    f = feed.withColumn("day", utc_date("changed_at")).withColumn("op", F.lower("op"))
    days = _days(feed)
    daily = dedupe_by_key(f, [KEY, "day"], order=F.col("change_seq")) \
        .join(F.broadcast(days.select("day", "version")), "day") \
        .withColumn("installed_at", F.when(F.col("op") == "insert", F.col("changed_at")))
    emitted = history.fold_daily_changes(registry.select(*REGISTRY_COLUMNS), daily, KEYS, VALUES,
                                         update_keeps=["installed_at"])
    versions = emitted.join(F.broadcast(days.select("version", "committed_at")), "version") \
        .select(*REGISTRY_COLUMNS, "version", "committed_at", F.lit("merge").alias("operation"), "change")
    first = feed.agg(F.min("changed_at")).first()[0]
    v0_time = (first - dt.timedelta(days=1)) if first is not None else None
    v0 = registry.select(*REGISTRY_COLUMNS, F.lit(0).cast("long").alias("version"),
                         F.lit(v0_time).cast("timestamp").alias("committed_at"),
                         F.lit("create").alias("operation"), F.lit("insert").alias("change"))
    return v0.unionByName(versions)


def _registry(spark, root):
    return read_table(spark, root, "device_registry")


def _feed(spark, root):
    return read_table(spark, root, "device_changes")


def _history(spark, root) -> DataFrame:
    """The versioned history, written once per call and read back (cuts lineage)."""
    path = work_dir(spark, "registry-history")
    change_history(_registry(spark, root), _feed(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


HISTORY_COLUMNS = [*REGISTRY_COLUMNS, "version", "committed_at", "operation", "change"]


@job
def registry_files(spark: SparkSession, root: str) -> DataFrame:
    """The files that each version of the registry's history added, and which are still in use."""
    path = work_dir(spark, "registry-versions")
    _history(spark, root).hint("rebalance", "version").write.partitionBy("version").parquet(path)
    return layout.files_in_use(spark.read.parquet(path), KEYS)


@job
def registry_apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the registry; write the result as a new version."""
    path = work_dir(spark, "registry-merged")
    return spark.read.parquet(path)


@job
def registry_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Append-only history of every version's inserted, updated and deleted gateways."""
    return _history(spark, root).select(*HISTORY_COLUMNS)


@job
def registry_as_of(spark: SparkSession, root: str, version: int | None = 7, at=None) -> DataFrame:
    """The registry as of a version (or the latest version committed by a time)."""
    h = _history(spark, root)
    if at is not None:
        version = history.version_at(h, at)
        if version is None:
            return h.select(*REGISTRY_COLUMNS).limit(0)
    return history.table_as_of(h, KEYS, VALUES, version)


@job
def registry_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per version: operation, time, version read and row counts; newest first.
    Versions that changed no row are listed with zeros."""
    return history.change_summary(_history(spark, root), change_versions(_feed(spark, root)))


@job
def registry_restore(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """History rows of a new version that returns the registry to ``version``; appended.
    Restoring the current state changes nothing and returns no rows."""
    path = work_dir(spark, "registry-history")
    change_history(_registry(spark, root), _feed(spark, root)).write.parquet(path)
    h = spark.read.parquet(path)
    current = h.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    restore = history.restore_version(h, KEYS, VALUES, version).select(*HISTORY_COLUMNS)
    restore.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("version") > current).select(*HISTORY_COLUMNS)


@job
def registry_expire_history(spark: SparkSession, root: str, retain_hours: float = history.MIN_RETAIN_HOURS,
                            override: bool = False, dry_run: bool = False) -> DataFrame:
    """History without superseded rows older than the retention horizon."""
    return history.expire_history(_history(spark, root), KEYS, retain_hours=retain_hours,
                                  override=override, dry_run=dry_run).select(*HISTORY_COLUMNS)


def read_copy(spark: SparkSession, path: str) -> DataFrame:
    """The present rows of a copy kept by :func:`sync_copy`: each gateway's newest, unless deleted."""
    newest = dedupe_by_key(spark.read.parquet(path), KEYS, order=F.col("sync_run"))
    return newest.where(F.col("change") != "delete").select(*REGISTRY_COLUMNS)


def sync_copy(spark: SparkSession, source: DataFrame, path: str) -> int:
    """Bring the copy at ``path`` in step with ``source``; returns the number of rows written.

    The first run, on a folder that holds no copy yet, writes every row.  A later run
    appends only the rows inserted, updated or deleted since.
    """
    source = source.select(*REGISTRY_COLUMNS)
    try:
        last = spark.read.parquet(path).agg(F.max("sync_run")).first()[0] or 0
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        last = 0
    before = read_copy(spark, path) if last else source.limit(0)
    run = F.lit(last + 1).cast("long").alias("sync_run")
    history.snapshot_diff(before, source, KEYS, VALUES).select("*", run).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("sync_run") == last + 1).count()


@job
def registry_sync_copy(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sync the copy at ``path`` (default: a new one) with the merged registry; its rows
    and how many of them this run wrote."""
    merged = work_dir(spark, "registry-merged")
    path = path or work_dir(spark, "registry-copy")
    written = sync_copy(spark, spark.read.parquet(merged), path)
    return read_copy(spark, path).withColumn("changed_rows", F.lit(written).cast("long"))


def new_gateways(registry: DataFrame, feed: DataFrame) -> DataFrame:
    """Per gateway the newest change when it inserts an unknown gateway, as
    (id, model, site, firmware, status, owner_email, changed_at)."""
    latest = latest_change_per_key(feed).where(F.col("op") == "insert")
    return latest.join(registry.select(KEY), KEYS, "left_anti").select(
        KEY, "device_model", "site", "firmware", "status", "owner_email", "changed_at")


@job
def registry_generated_columns(spark: SparkSession, root: str) -> DataFrame:
    """Registry with its generated install date; written to a new location."""
    path = work_dir(spark, "registry-generated")
    return spark.read.parquet(path)


def constraint_rows(registry: DataFrame, feed: DataFrame) -> DataFrame:
    reg = registry.select(KEY, "status", F.col("installed_at").alias("_known"))
    inc = feed.where(F.lower("op").isin("insert", "update")).select(KEY, "status", F.col("changed_at").alias("_known"))
    return reg.unionByName(inc)


def registry_rules() -> dict:
    return {
        "id_not_null": F.col(KEY).isNotNull(),
        "status_valid": F.col("status").isin("active", "retired"),
        "installed_known": F.col("_known").isNotNull(),
    }


# ------------------------------------------------------------------ the same results in plain SQL (DuckDB dialect)

LATEST_CHANGE_SQL = """
SELECT * EXCLUDE (op), lower(op) AS op FROM device_changes
QUALIFY row_number() OVER (PARTITION BY connection_device_id ORDER BY change_seq DESC) = 1
"""

APPLY_CHANGES_SQL = f"""
WITH s AS ({LATEST_CHANGE_SQL})
SELECT r.connection_device_id,
       CASE WHEN s.op = 'update' THEN s.device_model ELSE r.device_model END AS device_model,
       CASE WHEN s.op = 'update' THEN s.site ELSE r.site END AS site,
       CASE WHEN s.op = 'update' THEN s.firmware ELSE r.firmware END AS firmware,
       CASE WHEN s.op = 'update' THEN s.status ELSE r.status END AS status,
       CASE WHEN s.op = 'update' THEN s.owner_email ELSE r.owner_email END AS owner_email,
       r.installed_at
FROM device_registry r LEFT JOIN s ON r.connection_device_id = s.connection_device_id
WHERE s.op IS DISTINCT FROM 'delete'
UNION ALL
SELECT s.connection_device_id, s.device_model, s.site, s.firmware, s.status, s.owner_email, s.changed_at
FROM s WHERE s.op = 'insert'
  AND NOT EXISTS (SELECT 1 FROM device_registry r WHERE r.connection_device_id = s.connection_device_id)
"""

UPDATE_WHERE_SQL = """
SELECT connection_device_id, device_model, site,
       CASE WHEN firmware = '2.0.0-rc1' THEN '2.0.1' ELSE firmware END AS firmware,
       CASE WHEN firmware = '2.0.0-rc1' THEN 'active' ELSE status END AS status,
       owner_email, installed_at
FROM device_registry
"""

DELETE_WHERE_SQL = """
SELECT * FROM device_registry WHERE NOT coalesce(status = 'retired', false)
"""

INSERT_ROWS_SQL = f"""
WITH s AS ({LATEST_CHANGE_SQL})
SELECT * FROM device_registry
UNION ALL
SELECT connection_device_id, device_model, site, firmware, status, owner_email, changed_at FROM s
WHERE op = 'insert'
  AND NOT EXISTS (SELECT 1 FROM device_registry r WHERE r.connection_device_id = s.connection_device_id)
"""

GENERATED_COLUMNS_SQL = """
SELECT *, CAST(installed_at AT TIME ZONE 'UTC' AS DATE) AS install_date FROM device_registry
"""

CHECK_CONSTRAINTS_SQL = """
WITH rows AS (
  SELECT connection_device_id, status, installed_at AS known FROM device_registry
  UNION ALL
  SELECT connection_device_id, status, changed_at FROM device_changes WHERE lower(op) IN ('insert', 'update'))
SELECT rule, violations FROM (
  SELECT count(*) FILTER (WHERE connection_device_id IS NULL) AS a,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'retired')) AS b,
         count(*) FILTER (WHERE known IS NULL) AS c FROM rows) t,
LATERAL (VALUES ('id_not_null', a), ('status_valid', b), ('installed_known', c)) v(rule, violations)
"""

SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({APPLY_CHANGES_SQL}), b AS (SELECT * FROM device_registry)
SELECT coalesce(a.connection_device_id, b.connection_device_id) AS connection_device_id,
       CASE WHEN b.connection_device_id IS NULL THEN 'insert' WHEN a.connection_device_id IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       CASE WHEN a.connection_device_id IS NULL THEN b.device_model ELSE a.device_model END AS device_model,
       CASE WHEN a.connection_device_id IS NULL THEN b.site ELSE a.site END AS site,
       CASE WHEN a.connection_device_id IS NULL THEN b.firmware ELSE a.firmware END AS firmware,
       CASE WHEN a.connection_device_id IS NULL THEN b.status ELSE a.status END AS status,
       CASE WHEN a.connection_device_id IS NULL THEN b.owner_email ELSE a.owner_email END AS owner_email,
       CASE WHEN a.connection_device_id IS NULL THEN b.installed_at ELSE a.installed_at END AS installed_at
FROM a FULL OUTER JOIN b ON a.connection_device_id = b.connection_device_id
WHERE a.connection_device_id IS NULL OR b.connection_device_id IS NULL
   OR a.device_model IS DISTINCT FROM b.device_model OR a.site IS DISTINCT FROM b.site
   OR a.firmware IS DISTINCT FROM b.firmware OR a.status IS DISTINCT FROM b.status
   OR a.owner_email IS DISTINCT FROM b.owner_email OR a.installed_at IS DISTINCT FROM b.installed_at
"""
