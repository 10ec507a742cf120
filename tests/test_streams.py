"""Streams over file sources: restart from a checkpoint without loss or repeats,
start offsets, stream equals batch, and the batched push sink."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakekit.operators.compare import multiset_equal
from lakekit.plans import telemetry
from lakekit.session import work_dir


def test_jobs_resume_on_their_folder(spark, odd):
    """Two runs over a growing table, and a timed one, land every row once."""
    messages = spark.read.parquet(f"{odd}/device_messages.parquet")
    root = work_dir(spark, "test-growing")
    early = F.coalesce(F.col("sequence_number") % 2 == 0, F.lit(False))
    for part in (early, ~early):
        messages.where(part).write.mode("append").parquet(f"{root}/device_messages.parquet")
        bronze = telemetry.bronze_ingest(spark, root, base=f"{root}/landed")
        decoded = telemetry.stream_decode(spark, root, base=f"{root}/decoded", table="resumed_events")
    query = telemetry.stream_decode(spark, root, available_now=False, base=f"{root}/decoded", table="resumed_events")
    query.processAllAvailable()
    query.stop()
    assert multiset_equal(bronze, messages)
    assert multiset_equal(decoded, telemetry.decode_stream_body(messages))
    assert spark.table("resumed_events").count() == messages.count()


def test_stream_decode_equals_batch(spark, odd):
    out = telemetry.stream_decode(spark, odd)
    batch = telemetry.decode_stream_body(spark.read.parquet(f"{odd}/device_messages.parquet"))
    assert multiset_equal(out, batch)


def test_memory_preview_answers_sql(spark, odd):
    out = telemetry.memory_preview(spark, odd, name="events_preview_test")
    batch = telemetry.decode_stream_body(spark.read.parquet(f"{odd}/device_messages.parquet"))
    assert multiset_equal(spark.sql("SELECT * FROM events_preview_test"), batch)
    assert out.count() == batch.count()


def test_push_payloads_are_escaped_arrays_of_strings(spark, odd):
    got = telemetry.push_messages(spark, odd)
    n = spark.read.parquet(f"{odd}/device_messages.parquet").count()
    assert got.count() >= n  # at least once
    assert got.select("message_key").distinct().count() == got.select("message_key", "payload").distinct().count()
    for row in got.limit(200).collect():
        arr = json.loads(row["payload"])
        assert isinstance(arr, list) and len(arr) == 1
        obj = arr[0]
        assert list(obj) == ["DeviceID", "MessageID", "Temperature", "Humidity", "EnqueuedTime"]
        assert all(v is None or isinstance(v, str) for v in obj.values())


def test_a_refusing_sender_stops_the_push(spark, odd):
    base = work_dir(spark, "test-push")

    def refuse(batch):
        assert 0 < len(batch) <= 500 and len(batch[0]) == 2
        raise ConnectionError("endpoint is down")
    with pytest.raises(Exception, match="endpoint is down"):
        telemetry.push_messages(spark, odd, refuse, base)
    sent = telemetry.push_messages(spark, odd, base=base)  # goes on with the events not yet received
    assert sent.count() == spark.read.parquet(f"{odd}/device_messages.parquet").count()


def test_refinement_rebuilds_gold_from_all_envelopes(spark, odd):
    messages = spark.read.parquet(f"{odd}/device_messages.parquet")
    root = work_dir(spark, "test-refinement")
    early = F.coalesce(F.col("sequence_number") % 2 == 0, F.lit(False))
    for part in (early, ~early):
        messages.where(part).write.mode("append").parquet(f"{root}/device_messages.parquet")
        gold = telemetry.refinement_run(spark, root, base=f"{root}/flow")
    whole = telemetry.to_gold(telemetry.to_silver(messages))
    keys = ["connection_device_id", "device_id", "event_date", "event_hour", "temperature_min", "humidity_max"]
    assert multiset_equal(gold.select(keys), whole.select(keys))


def test_camera_stream_equals_batch(spark, odd):
    batch = telemetry.camera_detections(spark.read.parquet(f"{odd}/camera_frames.parquet"))
    stream = telemetry.camera_stream(spark, odd, work_dir(spark, "test-camera") + "/cp")
    assert multiset_equal(stream, batch)


def test_bronze_equals_input(spark, odd):
    bronze = telemetry.bronze_ingest(spark, odd)
    assert multiset_equal(bronze, spark.read.parquet(f"{odd}/device_messages.parquet"))
