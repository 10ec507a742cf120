"""Sensor telemetry refinement: bronze landing stream, silver decoding, hourly gold
statistics, quality rules, reconciliation, file layout jobs and camera detections.

Silver is a pure per-row projection (one JSON parse per body, no shuffle).  Gold and
the other rollups are hash aggregates with partial aggregation, so the hot gateway
(a tenth of all messages) is pre-combined in every task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.scalar import is_json_object, json_field, parse_json, utc_date, utc_hour
from lakekit.operators import changes, layout
from lakekit.operators.temporal import as_of_join
from lakekit.plans import registry
from lakekit.session import job, work_dir
from lakekit.sources import files
from lakekit.sources.tables import CAMERA_FRAME, SENSOR_BODY, SENSOR_STREAM_BODY, read_table, table_path
from lakekit.streaming import files as streams


def expectations_rules() -> dict:
    """Quality rules on silver rows: name -> condition that must hold."""
    return {
        "valid_body": F.col("connection_device_id").isNotNull(),
        "valid_temperature": F.col("temperature").isNotNull(),
        "humidity_in_range": F.col("humidity").between(0, 100),
        "valid_time": F.col("event_enqueued_utc_time").isNotNull(),
    }

DEFAULT_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


# ------------------------------------------------------------------ operators

def to_silver(bronze: DataFrame, keep_envelope_time: bool = False) -> DataFrame:
    """Typed silver rows: body text, eight JSON fields and cast envelope fields.

    Every JSON leaf is read as text and converted with ``try_cast``, so a quoted
    number converts like a bare one and a bad value only nulls its own column.
    No row is dropped.
    """
    body = F.col("body").cast("string")
    j = parse_json(body, SENSOR_BODY)
    out = bronze.select(
        body.alias("body"), j.alias("_j"), "partition_key", "partition", "sequence_number", "offset",
        "publisher", "properties", "system_properties",
        *([F.col("enqueued_time").alias("envelope_enqueued_time")] if keep_envelope_time else []),
    ).select(
        "body",
        json_field("_j", "IoTHub", "ConnectionDeviceId").alias("connection_device_id"),
        json_field("_j", "deviceId").alias("device_id"),
        json_field("_j", "messageId").try_cast("int").alias("message_id"),
        json_field("_j", "temperature").try_cast("double").alias("temperature"),
        json_field("_j", "humidity").try_cast("double").alias("humidity"),
        json_field("_j", "EventProcessedUtcTime").try_cast("timestamp").alias("event_processed_utc_time"),
        json_field("_j", "EventEnqueuedUtcTime").try_cast("timestamp").alias("event_enqueued_utc_time"),
        json_field("_j", "EnqueuedTime").try_cast("timestamp").alias("enqueued_time"),
        F.col("partition_key").try_cast("int").alias("partition_key"),
        F.col("partition").try_cast("int").alias("partition"),
        F.col("sequence_number").cast("long").alias("sequence_number"),
        F.col("offset").try_cast("long").alias("offset"),
        "publisher", "properties", "system_properties",
        *(["envelope_enqueued_time"] if keep_envelope_time else []),
    )
    return out


def to_gold(silver: DataFrame) -> DataFrame:
    """Hourly temperature and humidity statistics per gateway, device, UTC date and hour."""
    t = F.col("event_enqueued_utc_time")
    return silver.groupBy(
        "connection_device_id", "device_id", utc_date(t).alias("event_date"), utc_hour(t).alias("event_hour")
    ).agg(
        F.avg("temperature").alias("temperature_avg"), F.min("temperature").alias("temperature_min"),
        F.max("temperature").alias("temperature_max"), F.avg("humidity").alias("humidity_avg"),
        F.min("humidity").alias("humidity_min"), F.max("humidity").alias("humidity_max"))


def expectation_metrics(df: DataFrame, rules: dict | None = None, dataset: str = "telemetry_silver") -> DataFrame:
    """Passed and failed row counts per rule, in one aggregation pass; no row dropped."""
    rules = rules or expectations_rules()
    aggs = []
    for i, cond in enumerate(rules.values()):
        ok = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(ok).alias(f"_p{i}"), F.count_if(~ok).alias(f"_f{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `_p{i}`, `_f{i}`" for i, n in enumerate(rules))
    return wide.selectExpr(f"stack({len(rules)}, {stack}) AS (expectation, passed_records, failed_records)") \
        .select(F.lit(dataset).alias("dataset"), "expectation",
                F.col("passed_records").cast("long"), F.col("failed_records").cast("long"))


def decode_stream_body(envelopes: DataFrame) -> DataFrame:
    """Four sensor fields plus arrival time and a ``yyyyMMdd`` day key (stream or batch)."""
    j = parse_json(F.col("body").cast("string"), SENSOR_STREAM_BODY)
    return envelopes.select(j.alias("_j"), "enqueued_time").select(
        json_field("_j", "deviceId").alias("device_id"),
        json_field("_j", "messageId").try_cast("int").alias("message_id"),
        json_field("_j", "temperature").try_cast("double").alias("machine_temperature"),
        json_field("_j", "humidity").try_cast("double").alias("ambient_humidity"),
        F.col("enqueued_time"),
        F.date_format("enqueued_time", "yyyyMMdd").alias("enqueued_date"),
    )


def push_payloads(envelopes: DataFrame) -> DataFrame:
    """(message_key, payload): a one-element JSON array of five string fields, keyed
    by ``partition:sequence_number`` so receivers can drop repeats."""
    j = parse_json(F.col("body").cast("string"), SENSOR_STREAM_BODY)
    src = envelopes.select(F.concat(F.col("partition"), F.lit(":"), F.col("sequence_number").cast("string"))
                           .alias("message_key"), j.alias("_j"), "enqueued_time")
    obj = F.struct(
        json_field("_j", "deviceId").alias("DeviceID"),
        json_field("_j", "messageId").try_cast("int").cast("string").alias("MessageID"),
        json_field("_j", "temperature").try_cast("double").cast("string").alias("Temperature"),
        json_field("_j", "humidity").try_cast("double").cast("string").alias("Humidity"),
        F.col("enqueued_time").cast("string").alias("EnqueuedTime"),
    )
    return src.select("message_key",
                      F.to_json(F.array(obj), {"ignoreNullFields": "false"}).alias("payload"))


def unparsed_bodies(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose body is not one readable JSON object, with the raw text."""
    text = F.col("body").cast("string")
    return envelopes.where(~is_json_object(text)).select("partition", "sequence_number", "enqueued_time",
                                                         text.alias("body_text"))


def camera_detections(frames: DataFrame, width: int = 1920, height: int = 1080, grid: int = 10_000,
                      min_conf: float = 0.0) -> DataFrame:
    """One row and one message per detected object, boxes scaled from the 0..grid
    square to ``width`` x ``height``.  Works on batch and streaming frames."""
    j = F.from_json(F.col("body"), CAMERA_FRAME)
    objs = frames.select("camera_id", j.alias("_j")).select(
        "camera_id", F.col("_j.timestamp").alias("_ns"), F.explode(F.col("_j.objects")).alias("o"))
    out = objs.select(
        "camera_id",
        F.timestamp_micros(F.floor(F.col("_ns").try_cast("decimal(38,0)") / 1000).cast("long")).alias("frame_time"),
        F.col("o.id").alias("object_id"), F.col("o.display_name").alias("label"),
        F.col("o.confidence").try_cast("double").alias("confidence"),
        (F.col("o.position.x").try_cast("double") * F.lit(width) / F.lit(grid)).alias("x"),
        (F.col("o.position.y").try_cast("double") * F.lit(height) / F.lit(grid)).alias("y"),
        (F.col("o.position.width").try_cast("double") * F.lit(width) / F.lit(grid)).alias("width"),
        (F.col("o.position.height").try_cast("double") * F.lit(height) / F.lit(grid)).alias("height"),
    )
    if min_conf > 0:
        out = out.where(F.col("confidence") >= F.lit(min_conf))
    msg = F.format_string("%s detected on %s (confidence %s) at x=%s y=%s w=%s h=%s",
                          F.col("label"), F.col("camera_id"),
                          F.coalesce(F.format_number("confidence", 2), F.lit("n/a")),
                          F.format_number("x", 1), F.format_number("y", 1),
                          F.format_number("width", 1), F.format_number("height", 1))
    return out.withColumn("message", msg)


# ------------------------------------------------------------------ jobs

def _messages(spark, root):
    return read_table(spark, root, "device_messages")


def _silver(spark, root, keep_envelope_time=False):
    return to_silver(_messages(spark, root), keep_envelope_time)


def land_bronze(spark: SparkSession, source_path: str, base: str, available_now: bool = True):
    """Stream envelopes unchanged into an append-only bronze folder with a checkpoint.

    A later call with the same ``base`` goes on where the last one stopped.  Returns the
    bronze rows, or the running query when not ``available_now``."""
    schema = spark.read.parquet(source_path).schema
    stream = streams.stream_source(spark, source_path, schema)
    query = streams.stream_land_raw(stream, f"{base}/bronze", f"{base}/_checkpoints/bronze",
                                    available_now=available_now)
    if not available_now:
        return query
    return spark.read.schema(schema).parquet(f"{base}/bronze")


@job
def land_run(spark: SparkSession, source_path: str, schema: T.StructType, base: str) -> DataFrame:
    """One run of a landing job: takes in all envelope files that came since the last run, then stops.

    All runs on one ``base`` folder share a landed table and a checkpoint.  Each lists itself there
    before it starts, and each row carries the number of the run that added it.  What a broken-off
    run left open is added, once, by the next one.  Returns all landed rows."""
    runs = f"{base}/runs"
    spark.createDataFrame([(dt.datetime.now(dt.timezone.utc),)], "started_at timestamp").write.mode("append").parquet(runs)
    number = spark.read.schema("started_at timestamp").parquet(runs).count()
    stream = streams.stream_source(spark, source_path, schema).select(F.lit(number).alias("run"), "*")
    streams.stream_land_raw(stream, f"{base}/landed", f"{base}/_checkpoint", available_now=True)
    return spark.read.schema(stream.schema).parquet(f"{base}/landed")


@job
def bronze_ingest(spark: SparkSession, root: str, base: str | None = None, available_now: bool = True):
    """Land the raw envelope stream into the bronze table below ``base`` (default: a new
    folder), going on where an earlier run on that folder stopped."""
    return land_bronze(spark, table_path(root, "device_messages"), base or work_dir(spark, "telemetry-bronze"),
                       available_now)


@job
def silver(spark: SparkSession, root: str) -> DataFrame:
    """Decode every envelope into a typed silver row; write the silver table."""
    base = work_dir(spark, "telemetry-silver")
    _silver(spark, root).write.parquet(f"{base}/silver")
    return spark.read.parquet(f"{base}/silver")


@job
def gold_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly statistics from the whole silver table; write the gold table."""
    base = work_dir(spark, "telemetry-gold")
    to_gold(_silver(spark, root)).write.parquet(f"{base}/gold")
    return spark.read.parquet(f"{base}/gold")


@job
def stream_decode(spark: SparkSession, root: str, available_now: bool = True, base: str | None = None,
                  table: str | None = None):
    """Decode the envelope stream into a checkpointed Parquet table, registered and refreshed.

    Runs with the same ``base`` folder and ``table`` name continue one table.  Returns its
    rows, or the running query when not ``available_now``."""
    src = table_path(root, "device_messages")
    base = base or work_dir(spark, "telemetry-decoded-stream")
    name = table or f"sensor_events_{uuid.uuid4().hex[:8]}"
    stream = decode_stream_body(streams.stream_source(spark, src, spark.read.parquet(src).schema))
    query = streams.stream_to_table(stream, f"{base}/table", f"{base}/_checkpoint", available_now=available_now,
                                    table=name)
    return spark.table(name) if available_now else query


@job
def memory_preview(spark: SparkSession, root: str, name: str = "events") -> DataFrame:
    """Decoded stream kept under a session view of the given name, for SQL previews."""
    src = table_path(root, "device_messages")
    base = work_dir(spark, "telemetry-preview")
    stream = decode_stream_body(streams.stream_source(spark, src, spark.read.parquet(src).schema))
    return streams.stream_to_view(stream, name, f"{base}/rows", f"{base}/_checkpoint")


def dry_run(batch: list[tuple[str, str]]) -> None:
    """A sender that accepts every batch and sends it nowhere."""


@job
def push_messages(spark: SparkSession, root: str, sender: Callable[[list[tuple[str, str]]], None] = dry_run,
                  base: str | None = None) -> DataFrame:
    """Hand each decoded event to ``sender`` on the executors; return what it received.

    ``sender`` takes a list of (message key, payload).  A later run with the same ``base``
    folder sends only events that came since."""
    src = table_path(root, "device_messages")
    base = base or work_dir(spark, "telemetry-push")
    stream = push_payloads(streams.stream_source(spark, src, spark.read.parquet(src).schema))
    streams.stream_push(stream, "payload", "message_key", sender, f"{base}/sent", f"{base}/_checkpoint",
                        available_now=True)
    return spark.read.schema("message_key string, payload string").parquet(f"{base}/sent")


@job
def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the bronze, silver and gold layers, in one job."""
    bronze = _messages(spark, root)
    s = to_silver(bronze)
    g = to_gold(s)

    def count(df, layer):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")

    return count(bronze, "bronze").unionByName(count(s, "silver")).unionByName(count(g, "gold"))


RUN_LOG_SCHEMA = ("id string, timestamp timestamp, event_type string, level string, message string, "
                  "origin struct<pipeline_id:string, pipeline_name:string, update_id:string, "
                  "flow_name:string, cloud:string, region:string>, details string")


def run_log_event(update_id: str, event_type: str, details: dict, flow: str | None = None,
                  message: str | None = None, pipeline: str = "telemetry_refinement"):
    return (uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc), event_type, "INFO", message,
            (pipeline, pipeline, update_id, flow, None, None), json.dumps({event_type: details}))


def append_run_log(spark: SparkSession, path: str, events: list) -> None:
    spark.createDataFrame(events, RUN_LOG_SCHEMA).write.mode("append").parquet(path)


@job
def expectations(spark: SparkSession, root: str) -> DataFrame:
    """Pass/fail counts of the quality rules on silver, recorded in a run log."""
    metrics = expectation_metrics(_silver(spark, root))
    base = work_dir(spark, "telemetry-expectations")
    metrics.write.parquet(f"{base}/metrics")
    metrics = spark.read.parquet(f"{base}/metrics")
    exp = [r.asDict() for r in metrics.collect()]  # one row per rule
    update = uuid.uuid4().hex
    append_run_log(spark, f"{base}/run_log", [run_log_event(update, "flow_progress", {
        "status": "COMPLETED", "data_quality": {"expectations": [
            {"name": e["expectation"], "dataset": e["dataset"], "passed_records": e["passed_records"],
             "failed_records": e["failed_records"]} for e in exp]}}, flow="telemetry_silver")])
    return metrics


@job
def dedupe_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each hub message (partition, sequence_number) once."""
    return _messages(spark, root).dropDuplicates(["partition", "sequence_number"])


def daily_counts(silver_rows: DataFrame) -> DataFrame:
    return silver_rows.groupBy("connection_device_id",
                               utc_date("event_enqueued_utc_time").alias("event_date")) \
        .agg(F.count(F.lit(1)).alias("message_count"))


@job
def daily_counts_upsert(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Upsert a batch of per-gateway daily counts, adding to existing counts."""
    s = _silver(spark, root, keep_envelope_time=True)
    before = F.col("envelope_enqueued_time") < F.lit(cutoff)
    target = daily_counts(s.where(before))
    source = daily_counts(s.where(~before))
    merged = changes.merge_accumulate(target, source, ["connection_device_id", "event_date"], ["message_count"])
    base = work_dir(spark, "telemetry-daily-counts")
    target.write.parquet(f"{base}/v0")
    merged.write.parquet(f"{base}/v1")
    return spark.read.parquet(f"{base}/v1")


@job
def temperature_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile of temperature per gateway and day."""
    s = _silver(spark, root)
    q = F.percentile_approx("temperature", [0.5, 0.95], accuracy)
    # Groups without a temperature are dropped after aggregating (aggregates skip
    # nulls), so the JSON body is parsed once rather than again for a pre-filter.
    return s.groupBy("connection_device_id", utc_date("event_enqueued_utc_time").alias("event_date")) \
        .agg(F.count("temperature").alias("readings"), q.alias("_q")) \
        .where(F.col("readings") > 0) \
        .select("connection_device_id", "event_date", "readings",
                F.col("_q")[0].alias("temperature_p50"), F.col("_q")[1].alias("temperature_p95"))


@job
def gateway_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per registered gateway: message count, first and last seen, retired-but-active flag."""
    # Repeats are whole-row copies: parse the gateway first, then dedupe the small
    # (envelope key, gateway, time) rows instead of shuffling message bodies.
    gateway = T.StructType([SENSOR_BODY["IoTHub"]])
    msgs = _messages(spark, root).select(
        "partition", "sequence_number", "enqueued_time",
        parse_json(F.col("body").cast("string"), gateway).alias("_j")).select(
        "partition", "sequence_number", "enqueued_time",
        json_field("_j", "IoTHub", "ConnectionDeviceId").alias("connection_device_id")).distinct()
    # No null filter here: it would be pushed below the projection and parse every
    # body twice; the join to the registry drops the null gateway group anyway.
    per_gw = msgs.groupBy("connection_device_id").agg(F.count(F.lit(1)).alias("_n"),
                                                      F.min("enqueued_time").alias("first_seen"),
                                                      F.max("enqueued_time").alias("last_seen"))
    reg = read_table(spark, root, "device_registry")
    return reg.join(per_gw, "connection_device_id", "left").select(
        "connection_device_id", "site", "device_model", "status",
        F.coalesce("_n", F.lit(0)).cast("long").alias("message_count"), "first_seen", "last_seen",
        ((F.col("status") == "retired") & (F.coalesce("_n", F.lit(0)) > 0)).alias("retired_but_active"))


@job
def by_firmware(spark: SparkSession, root: str) -> DataFrame:
    """Messages, gateways and temperatures per firmware that the gateway ran when it sent them.

    The firmware is that of the newest registry version at the message's arrival, so a later
    change of the registry never moves an earlier message."""
    body = T.StructType([SENSOR_BODY["IoTHub"], SENSOR_BODY["temperature"]])
    messages = _messages(spark, root).select(
        "partition", "sequence_number", "enqueued_time", parse_json(F.col("body").cast("string"), body).alias("_j")).select(
        "partition", "sequence_number", "enqueued_time",
        json_field("_j", "IoTHub", "ConnectionDeviceId").alias("connection_device_id"),
        json_field("_j", "temperature").try_cast("double").alias("temperature")).distinct()
    history = registry.registry_change_history(spark, root).select(
        "connection_device_id", "committed_at", "version", "change", "firmware")
    state = F.when(F.col("found.change") != "delete", F.col("found"))
    dated = as_of_join(messages, history, ["connection_device_id"], "enqueued_time", "committed_at", ["version"])
    per_gateway = dated.select("connection_device_id", "temperature", state.isNotNull().alias("registered"),
                               state["firmware"].alias("firmware")).groupBy(
        "registered", "firmware", "connection_device_id").agg(
        F.count("*").alias("messages"), F.count("temperature").alias("known"), F.sum("temperature").alias("total"))
    return per_gateway.groupBy("registered", "firmware").agg(
        F.sum("messages").alias("messages"), F.count("connection_device_id").alias("gateways"),
        F.sum(F.col("messages") - F.col("known")).alias("missing_temperature"),
        F.try_divide(F.sum("total"), F.sum("known")).alias("temperature_avg"))


def compact_table(spark: SparkSession, src: str, target_bytes: int = layout.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Compact a bronze folder of small files into a new folder."""
    return layout.compact_files(spark, src, work_dir(spark, "telemetry-compacted"), target_bytes)


@job
def cluster_silver(spark: SparkSession, root: str, column: str = "connection_device_id",
                   target_bytes: int = layout.DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite silver rows clustered by gateway, sorted within files."""
    cols = ["connection_device_id", "device_id", "message_id", "temperature", "humidity",
            "event_enqueued_utc_time"]
    size = layout.total_bytes(spark, table_path(root, "device_messages"))
    out = layout.cluster_files(_silver(spark, root).select(*cols), work_dir(spark, "telemetry-clustered"),
                               [column], target_bytes, size_hint_bytes=size)
    return out.select(*cols)


@job
def two_way_layout(spark: SparkSession, root: str, files: int = 64) -> DataFrame:
    """Store silver rows for lookups by gateway and by day; how many files each lookup opens."""
    base = work_dir(spark, "telemetry-two-way")
    _silver(spark, root).withColumn("event_date", F.to_date("event_enqueued_utc_time")).write.parquet(f"{base}/silver")
    stored = layout.two_way_files(spark.read.parquet(f"{base}/silver"), f"{base}/files",
                                  "connection_device_id", "event_date", files)
    return layout.files_by_value(stored, ["connection_device_id", "event_date"])


@job
def layout_report(spark: SparkSession, root: str) -> DataFrame:
    """File count and sizes of the written silver and gold tables."""
    base = work_dir(spark, "telemetry-layout")
    s = _silver(spark, root)
    s.write.parquet(f"{base}/silver")
    to_gold(spark.read.parquet(f"{base}/silver")).write.parquet(f"{base}/gold")
    return layout.layout_report(spark, f"{base}/silver", "telemetry_silver") \
        .unionByName(layout.layout_report(spark, f"{base}/gold", "telemetry_gold"))


@job
def partitioned_export(spark: SparkSession, root: str) -> DataFrame:
    """Export silver partitioned by event date; read the partitions back with counts."""
    path = work_dir(spark, "telemetry-by-date")
    name = f"telemetry_by_date_{uuid.uuid4().hex[:8]}"
    s = _silver(spark, root).withColumn("event_date", utc_date("event_enqueued_utc_time"))
    files.partitioned_table(spark, s, path, ["event_date"], name=name)
    return spark.table(name).groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))


@job
def unparsed(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine envelopes whose body is not a readable JSON object."""
    path = work_dir(spark, "telemetry-quarantine")
    unparsed_bodies(_messages(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


@job
def refinement_run(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Whole refinement: bronze stream, silver, gold, expectations, layer counts, run log.

    A later run with the same ``base`` folder lands only new envelopes, then builds silver
    and gold anew from the whole bronze table, in a folder of that run."""
    base = base or work_dir(spark, "telemetry-refinement")
    name = uuid.uuid4().hex[:8]
    update = uuid.uuid4().hex
    log_path = f"{base}/run_log"
    paths = {"bronze": f"{base}/bronze"} | {x: f"{base}/runs/{update}/{x}" for x in ("silver", "gold")}
    append_run_log(spark, log_path, [run_log_event(update, "create_update", {"cause": "job"})] + [
        run_log_event(update, "flow_definition", {"output_dataset": out, "input_datasets": ins,
                                                  "flow_type": "COMPLETE" if out != "bronze" else "APPEND"},
                      flow=out)
        for out, ins in (("bronze", []), ("silver", ["bronze"]), ("gold", ["silver"]))])
    bronze = land_bronze(spark, table_path(root, "device_messages"), base)
    to_silver(bronze).write.parquet(paths["silver"])
    silver_df = spark.read.parquet(paths["silver"])
    to_gold(silver_df).write.parquet(paths["gold"])
    gold = spark.read.parquet(paths["gold"])
    for layer, path in paths.items():
        files.external_table(spark, f"{layer}_{name}", path)
        files.tag_table(spark, f"{layer}_{name}", quality=layer)
    metrics = [r.asDict() for r in expectation_metrics(silver_df).collect()]  # one row per rule
    counts = {r["layer"]: r["row_count"] for r in
              layer_counts_of({"bronze": bronze, "silver": silver_df, "gold": gold}).collect()}
    if counts["bronze"] != counts["silver"]:
        raise RuntimeError(f"silver lost rows: {counts}")
    append_run_log(spark, log_path, [
        run_log_event(update, "flow_progress", {"status": "COMPLETED", "metrics": {"num_output_rows": counts[x]},
                                                "data_quality": {"expectations": [
                                                    {"name": m["expectation"], "dataset": m["dataset"],
                                                     "passed_records": m["passed_records"],
                                                     "failed_records": m["failed_records"]}
                                                    for m in metrics]} if x == "silver" else {}}, flow=x)
        for x in ("bronze", "silver", "gold")] + [run_log_event(update, "update_progress", {"state": "COMPLETED"})])
    return gold


def layer_counts_of(layers: dict) -> DataFrame:
    out = None
    for layer, df in layers.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


@job
def outages(spark: SparkSession, root: str, silence: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Stretches longer than ``silence`` in which a gateway sent nothing; one that still
    lasts at the latest time of all gateways has no end."""
    width = silence // dt.timedelta(microseconds=1)
    at = F.unix_micros("enqueued_time")
    # Times in one slot of this width are never too far apart, so its first and last suffice.
    slots = _silver(spark, root).groupBy("connection_device_id", F.floor(at / width).alias("slot")) \
        .agg(F.min(at).alias("first"), F.max(at).alias("last")) \
        .where(F.col("connection_device_id").isNotNull() & F.col("slot").isNotNull())
    following = F.lead("first").over(Window.partitionBy("connection_device_id").orderBy("slot"))
    until = F.coalesce("next", slots.agg(F.max("last")).scalar())
    sites = read_table(spark, root, "device_registry").select("connection_device_id", "site")
    return slots.withColumn("next", following).withColumn("length", until - F.col("last")) \
        .where(F.col("length") > width).join(sites, "connection_device_id", "left") \
        .select("connection_device_id", "site", F.timestamp_micros("last").alias("silent_from"),
                F.timestamp_micros("next").alias("silent_until"), (F.col("length") / 3.6e9).alias("hours"))


@job
def camera(spark: SparkSession, root: str, min_conf: float = 0.0) -> DataFrame:
    """Camera frames to one row and message per detected object."""
    return camera_detections(read_table(spark, root, "camera_frames"), min_conf=min_conf)


def camera_stream(spark: SparkSession, root: str, checkpoint: str, min_conf: float = 0.0):
    """The same detections over the frames read as a stream, under a session view."""
    src = table_path(root, "camera_frames")
    stream = streams.stream_source(spark, src, spark.read.parquet(src).schema)
    return streams.stream_to_view(camera_detections(stream, min_conf=min_conf), f"detections_{uuid.uuid4().hex[:8]}",
                                  work_dir(spark, "camera-detections"), checkpoint)


# ------------------------------------------------------------------ the same results in plain SQL (DuckDB dialect)

GOLD_HOURLY_SQL = """
WITH m AS (SELECT TRY(decode(body)) AS b FROM device_messages),
j AS (SELECT CASE WHEN json_valid(b) AND json_type(b) = 'OBJECT' THEN b END AS b FROM m),
s AS (SELECT json_extract_string(b, '$.IoTHub.ConnectionDeviceId') AS connection_device_id,
             json_extract_string(b, '$.deviceId') AS device_id,
             TRY_CAST(json_extract_string(b, '$.temperature') AS DOUBLE) AS temperature,
             TRY_CAST(json_extract_string(b, '$.humidity') AS DOUBLE) AS humidity,
             TRY_CAST(json_extract_string(b, '$.EventEnqueuedUtcTime') AS TIMESTAMPTZ) AS t
      FROM j)
SELECT connection_device_id, device_id, CAST(timezone('UTC', t) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', t)) AS INTEGER) AS event_hour,
       avg(temperature) AS temperature_avg, min(temperature) AS temperature_min,
       max(temperature) AS temperature_max, avg(humidity) AS humidity_avg,
       min(humidity) AS humidity_min, max(humidity) AS humidity_max
FROM s GROUP BY ALL
"""

SILVER_SQL = """
WITH m AS (SELECT *, TRY(decode(body)) AS b0 FROM device_messages),
j AS (SELECT *, CASE WHEN json_valid(b0) AND json_type(b0) = 'OBJECT' THEN b0 END AS b FROM m)
SELECT b0 AS body,
       json_extract_string(b, '$.IoTHub.ConnectionDeviceId') AS connection_device_id,
       json_extract_string(b, '$.deviceId') AS device_id,
       TRY_CAST(json_extract_string(b, '$.messageId') AS INTEGER) AS message_id,
       TRY_CAST(json_extract_string(b, '$.temperature') AS DOUBLE) AS temperature,
       TRY_CAST(json_extract_string(b, '$.humidity') AS DOUBLE) AS humidity,
       TRY_CAST(json_extract_string(b, '$.EventProcessedUtcTime') AS TIMESTAMPTZ) AS event_processed_utc_time,
       TRY_CAST(json_extract_string(b, '$.EventEnqueuedUtcTime') AS TIMESTAMPTZ) AS event_enqueued_utc_time,
       TRY_CAST(json_extract_string(b, '$.EnqueuedTime') AS TIMESTAMPTZ) AS enqueued_time,
       TRY_CAST(partition_key AS INTEGER) AS partition_key, TRY_CAST(partition AS INTEGER) AS partition,
       sequence_number, TRY_CAST("offset" AS BIGINT) AS "offset", publisher, properties, system_properties
FROM j
"""

STREAM_DECODE_SQL = """
WITH m AS (SELECT *, TRY(decode(body)) AS b0 FROM device_messages),
j AS (SELECT *, CASE WHEN json_valid(b0) AND json_type(b0) = 'OBJECT' THEN b0 END AS b FROM m)
SELECT json_extract_string(b, '$.deviceId') AS device_id,
       TRY_CAST(json_extract_string(b, '$.messageId') AS INTEGER) AS message_id,
       TRY_CAST(json_extract_string(b, '$.temperature') AS DOUBLE) AS machine_temperature,
       TRY_CAST(json_extract_string(b, '$.humidity') AS DOUBLE) AS ambient_humidity,
       enqueued_time, strftime(timezone('UTC', enqueued_time), '%Y%m%d') AS enqueued_date
FROM j
"""

EXPECTATIONS_SQL = f"""
WITH s AS ({SILVER_SQL})
SELECT 'telemetry_silver' AS dataset, rule AS expectation, passed AS passed_records, failed AS failed_records
FROM (SELECT count(*) FILTER (WHERE connection_device_id IS NOT NULL) AS p1,
             count(*) FILTER (WHERE connection_device_id IS NULL) AS f1,
             count(*) FILTER (WHERE temperature IS NOT NULL) AS p2,
             count(*) FILTER (WHERE temperature IS NULL) AS f2,
             count(*) FILTER (WHERE coalesce(humidity BETWEEN 0 AND 100, false)) AS p3,
             count(*) FILTER (WHERE NOT coalesce(humidity BETWEEN 0 AND 100, false)) AS f3,
             count(*) FILTER (WHERE event_enqueued_utc_time IS NOT NULL) AS p4,
             count(*) FILTER (WHERE event_enqueued_utc_time IS NULL) AS f4 FROM s) t,
LATERAL (VALUES ('valid_body', p1, f1), ('valid_temperature', p2, f2), ('humidity_in_range', p3, f3),
                ('valid_time', p4, f4)) v(rule, passed, failed)
"""

DEDUPE_SQL = """
SELECT DISTINCT ON (partition, sequence_number) * FROM device_messages
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS row_count FROM device_messages
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_SQL})
UNION ALL SELECT 'gold', count(*) FROM ({GOLD_HOURLY_SQL})
"""

GATEWAY_ACTIVITY_SQL = """
WITH m AS (SELECT DISTINCT "partition", sequence_number, enqueued_time,
                  CASE WHEN json_valid(TRY(decode(body))) AND json_type(TRY(decode(body))) = 'OBJECT'
                       THEN json_extract_string(TRY(decode(body)), '$.IoTHub.ConnectionDeviceId') END AS gw
           FROM device_messages),
g AS (SELECT gw, count(*) AS n, min(enqueued_time) AS first_seen, max(enqueued_time) AS last_seen
      FROM m WHERE gw IS NOT NULL GROUP BY gw)
SELECT r.connection_device_id, r.site, r.device_model, r.status, coalesce(g.n, 0) AS message_count,
       g.first_seen, g.last_seen, r.status = 'retired' AND coalesce(g.n, 0) > 0 AS retired_but_active
FROM device_registry r LEFT JOIN g ON g.gw = r.connection_device_id
"""

UNPARSED_BODIES_SQL = """
SELECT "partition", sequence_number, enqueued_time, decode(body) AS body_text FROM device_messages
WHERE NOT CASE WHEN json_valid(decode(body)) THEN json_type(decode(body)) = 'OBJECT' ELSE false END
"""

OUTAGES_SQL = f"""
WITH t AS (SELECT connection_device_id, enqueued_time AS a,
                  lead(enqueued_time) OVER (PARTITION BY connection_device_id ORDER BY enqueued_time) AS b,
                  max(enqueued_time) OVER () AS latest
           FROM ({SILVER_SQL}) WHERE connection_device_id IS NOT NULL AND enqueued_time IS NOT NULL)
SELECT t.connection_device_id, site, a AS silent_from, b AS silent_until,
       (epoch_us(coalesce(b, latest)) - epoch_us(a)) / 3.6e9 AS hours
FROM t LEFT JOIN device_registry r ON r.connection_device_id = t.connection_device_id
WHERE epoch_us(coalesce(b, latest)) - epoch_us(a) > 86400000000
"""
