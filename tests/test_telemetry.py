"""Telemetry layers against brute-force references computed in Python over the
same rows, and file-layout jobs (compaction, clustering, partitioned export)."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from lakekit.operators import layout
from lakekit.operators.compare import multiset_equal
from lakekit.plans import telemetry
from lakekit.session import work_dir


def _py_float(v):
    try:
        x = float(v)
        return x if math.isfinite(x) else None
    except (TypeError, ValueError):
        return None


def test_silver_keeps_every_row_and_parses_like_python(spark, odd):
    raw = spark.read.parquet(f"{odd}/device_messages.parquet")
    silver = telemetry.to_silver(raw).select("body", "connection_device_id", "device_id", "temperature",
                                             "humidity").collect()
    assert len(silver) == raw.count()
    for r in silver:
        try:
            doc = json.loads(r["body"])
            assert isinstance(doc, dict)
        except (ValueError, AssertionError):
            assert r["connection_device_id"] is None and r["temperature"] is None
            continue
        hub = doc.get("IoTHub") if isinstance(doc.get("IoTHub"), dict) else {}
        assert r["connection_device_id"] == hub.get("ConnectionDeviceId")
        assert r["device_id"] == (None if doc.get("deviceId") is None else str(doc.get("deviceId")))
        assert r["temperature"] == _py_float(doc.get("temperature"))


def test_gold_matches_python_rollup(spark, odd):
    silver_df = telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet"))
    silver = silver_df.collect()
    groups = {}
    for r in silver:
        t = r["event_enqueued_utc_time"]
        key = (r["connection_device_id"], r["device_id"],
               None if t is None else t.astimezone(dt.timezone.utc).date(),
               None if t is None else t.astimezone(dt.timezone.utc).hour)
        groups.setdefault(key, []).append(r["temperature"])
    gold = telemetry.to_gold(silver_df).collect()
    assert len(gold) == len(groups)
    for g in gold:
        vals = [v for v in groups[(g["connection_device_id"], g["device_id"], g["event_date"], g["event_hour"])]
                if v is not None]
        assert g["temperature_max"] == (max(vals) if vals else None)


def test_expectations_partition_every_row(spark, odd):
    silver = telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet"))
    n = silver.count()
    for r in telemetry.expectation_metrics(silver).collect():
        assert r["passed_records"] + r["failed_records"] == n


def test_daily_upsert_equals_counting_at_once(spark, odd):
    got = telemetry.daily_counts_upsert(spark, odd)
    want = telemetry.daily_counts(telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet")))
    assert multiset_equal(got, want)


def test_quantiles_within_rank_tolerance(spark, odd):
    got = telemetry.temperature_quantiles_approx(spark, odd).collect()
    silver = telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet")) \
        .where(F.col("temperature").isNotNull()).collect()
    groups = {}
    for r in silver:
        t = r["event_enqueued_utc_time"]
        d = None if t is None else t.astimezone(dt.timezone.utc).date()
        groups.setdefault((r["connection_device_id"], d), []).append(r["temperature"])
    assert len(got) == len(groups)
    for g in got:
        vals = sorted(groups[(g["connection_device_id"], g["event_date"])])
        n = len(vals)
        assert g["readings"] == n
        for q, col in ((0.5, "temperature_p50"), (0.95, "temperature_p95")):
            exact = math.ceil(q * n)
            tol = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[col]]
            assert any(abs(rk - exact) <= tol for rk in ranks)


def test_compaction_keeps_rows_and_bounds_files(spark, odd):
    src = work_dir(spark, "test-small-files")
    raw = spark.read.parquet(f"{odd}/device_messages.parquet")
    raw.repartition(40).write.parquet(src)
    out = telemetry.compact_table(spark, src, target_bytes=64 * 1024)
    assert multiset_equal(out, raw)
    total = layout.total_bytes(spark, src)
    files = len(out.inputFiles())
    assert files <= math.ceil(total / (64 * 1024)) + spark.sparkContext.defaultParallelism
    assert files < 40


def test_cluster_keeps_rows(spark, odd):
    out = telemetry.cluster_silver(spark, odd)
    want = telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet")).select(*out.columns)
    assert multiset_equal(out, want)


def test_partitioned_export_counts(spark, odd):
    got = telemetry.partitioned_export(spark, odd)
    silver = telemetry.to_silver(spark.read.parquet(f"{odd}/device_messages.parquet"))
    assert got.agg(F.sum("row_count")).first()[0] == silver.count()


def test_gateway_activity_counts_distinct_envelopes(spark, odd):
    got = {r["connection_device_id"]: r for r in telemetry.gateway_activity(spark, odd).collect()}
    reg = spark.read.parquet(f"{odd}/device_registry.parquet")
    assert len(got) == reg.count()
    msgs = spark.read.parquet(f"{odd}/device_messages.parquet").dropDuplicates(["partition", "sequence_number"])
    counts = {}
    for r in msgs.select(F.col("body").cast("string").alias("b")).collect():
        try:
            doc = json.loads(r["b"])
            gw = doc["IoTHub"]["ConnectionDeviceId"]
        except (ValueError, KeyError, TypeError):
            continue
        counts[gw] = counts.get(gw, 0) + 1
    for gw, row in got.items():
        assert row["message_count"] == counts.get(gw, 0)
