"""Table changes and history on small rows built here, plus the versioned history
checked against applying each day's changes in turn."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakekit.functions.scalar import utc_date
from lakekit.operators import history
from lakekit.operators.compare import multiset_equal
from lakekit.plans import registry
from lakekit.session import work_dir

SCHEMA = "id int, name string, value double"


def s(c):
    return F.col(f"`s.{c}`")


def t(c):
    return F.col(f"`t.{c}`")


def test_restore_equals_as_of(spark, sf01):
    reg = spark.read.parquet(f"{sf01}/device_registry.parquet").select(*registry.REGISTRY_COLUMNS)
    feed = spark.read.parquet(f"{sf01}/device_changes.parquet")
    h = registry.change_history(reg, feed).cache()
    last = h.agg(F.max("version")).first()[0]
    restore = history.restore_version(h, registry.KEYS, registry.VALUES, 1)
    h2 = h.unionByName(restore.select(*h.columns))
    assert multiset_equal(history.table_as_of(h2, registry.KEYS, registry.VALUES, last + 1),
                          history.table_as_of(h, registry.KEYS, registry.VALUES, 1))
    # earlier versions untouched
    assert multiset_equal(history.table_as_of(h2, registry.KEYS, registry.VALUES, last),
                          history.table_as_of(h, registry.KEYS, registry.VALUES, last))


def test_summary_lists_every_day_version(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/device_changes.parquet")
    days = feed.select(utc_date("changed_at")).distinct().count()
    summary = registry.registry_change_summary(spark, sf01)
    assert summary.count() == days + 1
    assert [r["version"] for r in summary.collect()] == list(range(days, -1, -1))


def test_summary_shows_a_restore(spark, sf01):
    feed = spark.read.parquet(f"{sf01}/device_changes.parquet")
    h = registry.registry_change_history(spark, sf01)
    restore = history.restore_version(h, registry.KEYS, registry.VALUES, 1)
    newest = history.change_summary(h.unionByName(restore.select(*h.columns)), registry.change_versions(feed)).first()
    assert newest["operation"] == "restore"
    assert newest["num_inserted"] + newest["num_updated"] + newest["num_deleted"] == restore.count()


def test_copy_writes_only_differences(spark, sf01):
    path = work_dir(spark, "test-copy")
    first = registry.registry_sync_copy(spark, sf01, path)
    source = first.drop("changed_rows")
    assert {r["changed_rows"] for r in first.select("changed_rows").distinct().collect()} == {source.count()}
    assert registry.registry_sync_copy(spark, sf01, path).where("changed_rows != 0").isEmpty()
    gone, moved = [r[0] for r in source.select(registry.KEY).orderBy(registry.KEY).limit(2).collect()]
    later = source.where(F.col(registry.KEY) != gone).withColumn(
        "site", F.when(F.col(registry.KEY) == moved, "elsewhere").otherwise(F.col("site")))
    later.write.parquet(f"{path}-source")
    later = spark.read.parquet(f"{path}-source")
    assert registry.sync_copy(spark, later, path) == 2
    assert multiset_equal(registry.read_copy(spark, path), later)
