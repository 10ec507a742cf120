"""Change history over a plain append-only table, instead of a table format.

A history row is ``(key, values..., version, committed_at, operation, change)``
with ``change`` one of insert / update / delete.  Snapshots, restores and
retention are queries over it.  Per-key work is done with grouped aggregates
(``max_by``) rather than windows, so a key with many versions is pre-combined
map-side instead of being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakekit.operators.changes import ConstraintViolation

MIN_RETAIN_HOURS = 7 * 24


def _differs(a_cols: Sequence[Column], b_cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for a, b in zip(a_cols, b_cols):
        out = out | ~a.eqNullSafe(b)
    return out


def snapshot_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows one change inserted, updated or deleted (nulls compare equal).

    Value columns come from ``after``, or from ``before`` for deletes.  One full
    outer join on the key; unchanged keys give no row.
    """
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in (*keys, *values)]).withColumn("_b", F.lit(True))
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in (*keys, *values)]).withColumn("_a", F.lit(True))
    cond = None
    for k in keys:
        c = F.col(f"b_{k}") == F.col(f"a_{k}")
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    change = (F.when(F.col("_b").isNull(), F.lit("insert"))
              .when(F.col("_a").isNull(), F.lit("delete"))
              .when(_differs([F.col(f"b_{v}") for v in values], [F.col(f"a_{v}") for v in values]),
                    F.lit("update")))
    deleted = F.col("_a").isNull()
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *[F.when(deleted, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in keys],
        "change",
        *[F.when(deleted, F.col(f"b_{c}")).otherwise(F.col(f"a_{c}")).alias(c) for c in values])


def table_as_of(history: DataFrame, keys: Sequence[str], values: Sequence[str], version: int) -> DataFrame:
    """State at ``version``: per key its newest history row not above ``version``,
    unless that row is a delete."""
    latest = history.where(F.col("version") <= F.lit(version)).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values], F.col("change")), F.col("version")).alias("_r"))
    return latest.where(F.col("_r.change") != "delete").select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def version_at(history: DataFrame, t) -> int | None:
    """Greatest version committed at or before time ``t`` (one scalar)."""
    return history.where(F.col("committed_at") <= F.lit(t)).agg(F.max("version")).first()[0]


def change_summary(history: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Per version, newest first: when, operation, version read, and row counts.

    ``versions`` (version, committed_at, operation) lists merges, so one whose changes
    altered no row still appears, with zeros; other versions come from the history.
    """
    counts = history.groupBy("version").agg(
        F.max("committed_at").alias("committed_at"), F.max("operation").alias("operation"),
        F.count_if(F.col("change") == "insert").alias("num_inserted"),
        F.count_if(F.col("change") == "update").alias("num_updated"),
        F.count_if(F.col("change") == "delete").alias("num_deleted"),
    )
    if versions is not None:
        n = ["num_inserted", "num_updated", "num_deleted"]
        listed = versions.toDF("version", "listed_at", "listed_operation")
        counts = listed.join(counts, "version", "full_outer").select(
            "version", F.coalesce("listed_at", "committed_at").alias("committed_at"),
            F.coalesce("listed_operation", "operation").alias("operation"),
            *[F.coalesce(c, F.lit(0)).alias(c) for c in n])
    return counts.select("version", "committed_at", "operation",
                         F.when(F.col("version") > 0, F.col("version") - 1).alias("read_version"),
                         "num_inserted", "num_updated", "num_deleted").orderBy(F.col("version").desc())


def as_history(diff: DataFrame, keys: Sequence[str], values: Sequence[str], version: int, committed_at,
               operation: str) -> DataFrame:
    """Diff rows tagged as one new history version."""
    return diff.select(*keys, *values, F.lit(version).cast("long").alias("version"),
                       F.lit(committed_at).cast("timestamp").alias("committed_at"),
                       F.lit(operation).alias("operation"), "change")


def restore_version(history: DataFrame, keys: Sequence[str], values: Sequence[str], v: int) -> DataFrame:
    """History rows of a new version that returns the state to version ``v``."""
    last = history.agg(F.max("version").alias("L"), F.max("committed_at").alias("T")).first()
    current = table_as_of(history, keys, values, last["L"])
    target = table_as_of(history, keys, values, v)
    diff = snapshot_diff(current, target, keys, values)
    return as_history(diff, keys, values, last["L"] + 1, last["T"] + _one_second(), "restore")


def _one_second():
    import datetime as dt
    return dt.timedelta(seconds=1)


def expire_history(history: DataFrame, keys: Sequence[str], now=None, retain_hours: float = MIN_RETAIN_HOURS,
                   override: bool = False, dry_run: bool = False) -> DataFrame:
    """Drops superseded rows older than the retention horizon.

    A row goes when a later version of the same key was committed at or before
    the horizon, or when it is a delete committed at or before it.  Retention
    under 7 days needs ``override``.  ``dry_run`` returns the rows that would go.
    """
    import datetime as dt
    if retain_hours < MIN_RETAIN_HOURS and not override:
        raise ConstraintViolation(f"retention {retain_hours}h is under {MIN_RETAIN_HOURS}h; pass override=True")
    if now is None:
        now = history.agg(F.max("committed_at")).first()[0]
    horizon = now - dt.timedelta(hours=retain_hours)
    old = F.col("committed_at") <= F.lit(horizon)
    newest_old = history.where(old).groupBy(*keys).agg(F.max("version").alias("_newest_old"))
    tagged = history.join(newest_old, list(keys), "left")
    gone = (F.coalesce(F.col("version") < F.col("_newest_old"), F.lit(False))
            | ((F.col("change") == "delete") & old))
    out = tagged.where(gone) if dry_run else tagged.where(~gone)
    return out.select(*history.columns)


def fold_daily_changes(initial: DataFrame, daily: DataFrame, keys: Sequence[str], values: Sequence[str],
                       update_keeps: Sequence[str] = ()) -> DataFrame:
    """Applies per-key versioned changes in order and emits what each version changed.

    ``initial`` holds the state before version 1 (keys + values).  ``daily`` holds
    at most one change per (key, version) with columns keys, ``version``, ``op``
    ('insert' / 'update' / 'delete') and the value columns.  Per key the changes
    are folded with a JVM-side ``aggregate``: an update of a present key
    replaces the values (except ``update_keeps``), a delete removes it, an
    insert of an absent key adds it; anything else changes nothing.  The number
    of elements per key is bounded by the number of versions.

    Returns (keys, values, version, change) rows for every real change.
    """
    vals_t = ", ".join(f"`{v}`: {daily.schema[v].dataType.simpleString()}" for v in values)
    change_t = f"struct<version: bigint, op: string, vals: struct<{vals_t}>>"
    out_t = f"struct<version: bigint, change: string, vals: struct<{vals_t}>>"
    state_t = f"struct<present: boolean, vals: struct<{vals_t}>, out: array<{out_t}>>"

    per_key = daily.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("version").cast("long").alias("version"), F.col("op"),
            F.struct(*[F.col(v) for v in values]).alias("vals")))).alias("_changes"))
    init = initial.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_init"), F.lit(True).alias("_p"))
    both = init.join(per_key, list(keys), "full_outer")

    def step(acc, ch):
        present = acc["present"]
        old = acc["vals"]
        new_vals = F.struct(*[(old[v] if v in update_keeps else ch["vals"][v]).alias(v) for v in values])
        is_update = (ch["op"] == "update") & present
        is_delete = (ch["op"] == "delete") & present
        is_insert = (ch["op"] == "insert") & ~present
        changed = F.lit(False)
        for v in values:
            changed = changed | ~old[v].eqNullSafe(new_vals[v])
        emit_update = is_update & changed
        entry = F.when(emit_update, F.struct(ch["version"].alias("version"), F.lit("update").alias("change"),
                                             new_vals.alias("vals"))) \
            .when(is_delete, F.struct(ch["version"].alias("version"), F.lit("delete").alias("change"),
                                      old.alias("vals"))) \
            .when(is_insert, F.struct(ch["version"].alias("version"), F.lit("insert").alias("change"),
                                      ch["vals"].alias("vals")))
        out = F.when(entry.isNotNull(), F.concat(acc["out"], F.array(entry))).otherwise(acc["out"])
        nxt_present = F.when(is_delete, F.lit(False)).when(is_insert, F.lit(True)).otherwise(present)
        nxt_vals = F.when(is_update, new_vals).when(is_insert, ch["vals"]).otherwise(old)
        return F.struct(nxt_present.alias("present"), nxt_vals.alias("vals"), out.alias("out")).cast(state_t)

    start = F.struct(F.coalesce(F.col("_p"), F.lit(False)).alias("present"), F.col("_init").alias("vals"),
                     F.array().cast(f"array<{out_t}>").alias("out")).cast(state_t)
    changes_col = F.coalesce(F.col("_changes"), F.array().cast(f"array<{change_t}>")).cast(f"array<{change_t}>")
    folded = both.select(*keys, F.aggregate(changes_col, start, step)["out"].alias("_out"))
    return folded.select(*keys, F.explode("_out").alias("_o")).select(
        *keys, *[F.col(f"_o.vals.{v}").alias(v) for v in values], F.col("_o.version").alias("version"),
        F.col("_o.change").alias("change"))
