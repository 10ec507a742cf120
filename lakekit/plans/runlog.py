"""Pipeline run-log analytics: latest run, audit trail, lineage (direct and
transitive), data-quality totals and run outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.session import job
from lakekit.sources.tables import read_table

FLOW_DEFINITION = "flow_definition struct<output_dataset: string, input_datasets: array<string>, flow_type: string>"
FLOW_PROGRESS = ("flow_progress struct<status: string, metrics: struct<num_output_rows: bigint>, "
                 "data_quality: struct<dropped_records: bigint, expectations: array<struct<"
                 "name: string, dataset: string, passed_records: bigint, failed_records: bigint>>>>")


def _events(spark, root) -> DataFrame:
    """Run events, each distinct id once.  Repeats are identical copies, so a hash
    ``distinct`` over whole rows removes them without sorting."""
    return read_table(spark, root, "run_events").distinct()


def latest_update(log: DataFrame) -> DataFrame:
    """One row (update_id, timestamp) of the newest create_update event; none if absent.
    Ties on time go to the greater update id."""
    cu = log.where(F.col("event_type") == "create_update")
    return cu.agg(F.max_by(F.struct(F.col("timestamp"), F.col("origin.update_id").alias("update_id")),
                           F.struct(F.col("timestamp"), F.col("origin.update_id"))).alias("_r")) \
        .where(F.col("_r").isNotNull()).select("_r.update_id", "_r.timestamp")


def _in_run(events: DataFrame, log: DataFrame, update_id: str | None) -> DataFrame:
    """``events`` of one run; by default the latest run of ``log``, found by a
    semi-join with the one-row result, not a collect."""
    if update_id is not None:
        return events.where(F.col("origin.update_id") == update_id)
    latest = latest_update(log).select(F.col("update_id").alias("_run"))
    return events.join(F.broadcast(latest), F.col("origin.update_id") == F.col("_run"), "left_semi")


def lineage(log: DataFrame, update_id: str | None = None) -> DataFrame:
    """Each output dataset of a run with its direct inputs (latest definition wins)."""
    defs = _in_run(log.where(F.col("event_type") == "flow_definition"), log, update_id)
    parsed = defs.select("timestamp", F.from_json("details", FLOW_DEFINITION).alias("d")) \
        .select("timestamp", F.col("d.flow_definition.output_dataset").alias("output_dataset"),
                F.col("d.flow_definition.input_datasets").alias("input_datasets")) \
        .where(F.col("output_dataset").isNotNull())
    return parsed.groupBy("output_dataset").agg(
        F.max_by(F.coalesce("input_datasets", F.array().cast("array<string>")), "timestamp").alias("input_datasets"))


def transitive_lineage(edges: DataFrame) -> DataFrame:
    """Every (dataset, upstream, depth) reachable through one or more edges, with the
    shortest path length.  Breadth-first, one join per level; a pair is expanded
    only the first time it is reached, so the search ends by itself, also on cycles.  Each level is
    checkpointed to keep the plan short."""
    e = edges.select(F.col("output_dataset").alias("mid"), F.explode("input_datasets").alias("up")).distinct()
    frontier = e.select(F.col("mid").alias("dataset"), F.col("up").alias("upstream"),
                        F.lit(1).alias("depth")).distinct()
    seen = frontier
    depth = 1
    while True:
        nxt = frontier.join(e, F.col("upstream") == F.col("mid")).select(
            "dataset", F.col("up").alias("upstream"), F.lit(depth + 1).alias("depth")).distinct()
        nxt = nxt.join(seen, ["dataset", "upstream"], "left_anti").checkpoint()
        if nxt.isEmpty():
            break
        seen = seen.unionByName(nxt).checkpoint()
        frontier = nxt
        depth += 1
    return seen.select("dataset", "upstream", F.col("depth").cast("int"))


def quality_totals(log: DataFrame, update_id: str | None = None, all_runs: bool = False) -> DataFrame:
    """Passed and failed records per (dataset, expectation) from flow progress events."""
    fp = log.where(F.col("event_type") == "flow_progress")
    if not all_runs:
        fp = _in_run(fp, log, update_id)
    exps = fp.select(F.explode(F.from_json("details", FLOW_PROGRESS)["flow_progress"]["data_quality"]
                               ["expectations"]).alias("x"))
    return exps.groupBy(F.col("x.dataset").alias("dataset"), F.col("x.name").alias("expectation")).agg(
        F.sum("x.passed_records").cast("long").alias("passing_records"),
        F.sum("x.failed_records").cast("long").alias("failing_records"))


def run_outcomes(log: DataFrame) -> DataFrame:
    """Per run: pipeline, start, end, final state and number of failed flows, in one aggregation."""
    state = F.get_json_object("details", "$.update_progress.state")
    status = F.get_json_object("details", "$.flow_progress.status")
    is_state = (F.col("event_type") == "update_progress") & state.isNotNull()
    failed = (F.col("event_type") == "flow_progress") & (status == "FAILED")
    return log.groupBy(F.col("origin.update_id").alias("update_id")).agg(
        F.max("origin.pipeline_name").alias("pipeline_name"),
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"),
        F.max_by(F.when(is_state, state), F.when(is_state, F.col("timestamp"))).alias("final_state"),
        F.count_distinct(F.when(failed, F.col("origin.flow_name"))).alias("failed_flows"))


# ------------------------------------------------------------------ jobs

@job
def runlog_latest_update(spark: SparkSession, root: str) -> DataFrame:
    """Run id and time of the newest pipeline update."""
    return latest_update(_events(spark, root))


@job
def runlog_audit(spark: SparkSession, root: str) -> DataFrame:
    """Who started or stopped runs, and when."""
    ua = _events(spark, root).where(F.col("event_type") == "user_action")
    return ua.select("id", "timestamp", F.col("origin.update_id").alias("update_id"),
                     F.get_json_object("details", "$.user_action.action").alias("action"),
                     F.get_json_object("details", "$.user_action.user_name").alias("user_name"))


@job
def runlog_lineage(spark: SparkSession, root: str, update_id: str | None = None) -> DataFrame:
    """Each dataset of a run with its direct inputs."""
    return lineage(_events(spark, root), update_id)


@job
def runlog_lineage_transitive(spark: SparkSession, root: str, update_id: str | None = None) -> DataFrame:
    """Every upstream dataset of each dataset of a run, with its distance."""
    return transitive_lineage(lineage(_events(spark, root), update_id))


@job
def runlog_quality(spark: SparkSession, root: str, update_id: str | None = None,
                   all_runs: bool = False) -> DataFrame:
    """Passed and failed totals per dataset and expectation for a run (or all runs)."""
    return quality_totals(_events(spark, root), update_id, all_runs)


@job
def runlog_run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per run: pipeline, start and end, final state and failed flows."""
    return run_outcomes(_events(spark, root))


# ------------------------------------------------------------------ the same results in plain SQL (DuckDB dialect)

LATEST_UPDATE_SQL = """
SELECT origin.update_id AS update_id, "timestamp" FROM run_events WHERE event_type = 'create_update'
ORDER BY "timestamp" DESC, origin.update_id DESC LIMIT 1
"""

AUDIT_SQL = """
SELECT DISTINCT ON (id) id, "timestamp", origin.update_id AS update_id,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.user_action.action') END AS action,
       CASE WHEN json_valid(details) THEN json_extract_string(details, '$.user_action.user_name') END AS user_name
FROM run_events WHERE event_type = 'user_action'
"""

RUN_OUTCOMES_SQL = """
WITH e AS (SELECT DISTINCT ON (id) *, CASE WHEN json_valid(details) THEN details END AS d FROM run_events)
SELECT origin.update_id AS update_id, max(origin.pipeline_name) AS pipeline_name,
       min("timestamp") AS started_at, max("timestamp") AS ended_at,
       arg_max(json_extract_string(d, '$.update_progress.state'), "timestamp")
         FILTER (WHERE event_type = 'update_progress' AND json_extract_string(d, '$.update_progress.state') IS NOT NULL)
         AS final_state,
       count(DISTINCT origin.flow_name) FILTER (WHERE event_type = 'flow_progress'
         AND json_extract_string(d, '$.flow_progress.status') = 'FAILED') AS failed_flows
FROM e GROUP BY origin.update_id
"""

QUALITY_SQL = f"""
WITH latest AS ({LATEST_UPDATE_SQL}),
e AS (SELECT DISTINCT ON (id) * FROM run_events WHERE event_type = 'flow_progress'),
x AS (SELECT unnest(from_json(json_extract(details, '$.flow_progress.data_quality.expectations'),
         '[{{"name":"VARCHAR","dataset":"VARCHAR","passed_records":"BIGINT","failed_records":"BIGINT"}}]')) AS x
      FROM e WHERE json_valid(details) AND origin.update_id = (SELECT update_id FROM latest))
SELECT x.dataset AS dataset, x.name AS expectation, sum(x.passed_records) AS passing_records,
       sum(x.failed_records) AS failing_records
FROM x GROUP BY ALL
"""

LINEAGE_SQL = f"""
WITH latest AS ({LATEST_UPDATE_SQL}),
e AS (SELECT DISTINCT ON (id) * FROM run_events WHERE event_type = 'flow_definition'),
d AS (SELECT "timestamp", json_extract_string(details, '$.flow_definition.output_dataset') AS output_dataset,
             from_json(json_extract(details, '$.flow_definition.input_datasets'), '["VARCHAR"]') AS inputs
      FROM e WHERE json_valid(details) AND origin.update_id = (SELECT update_id FROM latest))
SELECT output_dataset, arg_max(coalesce(inputs, []), "timestamp") AS input_datasets
FROM d WHERE output_dataset IS NOT NULL GROUP BY output_dataset
"""

LINEAGE_TRANSITIVE_SQL = f"""
WITH RECURSIVE l AS ({LINEAGE_SQL}),
edges AS (SELECT output_dataset AS ds, unnest(input_datasets) AS up FROM l),
paths(dataset, upstream, depth) AS (
  SELECT ds, up, 1 FROM edges
  UNION
  SELECT p.dataset, e.up, p.depth + 1 FROM paths p JOIN edges e ON e.ds = p.upstream
  WHERE p.depth < (SELECT count(*) FROM edges))
SELECT dataset, upstream, CAST(min(depth) AS INTEGER) AS depth FROM paths GROUP BY dataset, upstream
"""
