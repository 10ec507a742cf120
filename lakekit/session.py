"""Session settings and the shared work folder jobs write their tables to.

Jobs that persist intermediate tables (bronze/silver/gold layers, histories,
exports) write them below the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir`` (or ``SparkContext.getCheckpointDir()``).  Each call
to :func:`work_dir` returns a fresh, never reused sub-folder, so no job ever
overwrites a path another job is reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Calendar fields (dates, hours, formatted times) are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and work tables."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, local runs): a private folder is the
        # shared folder.  Cluster sessions must name one.
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; lakekit jobs write their tables "
            "below this shared folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/lakekit/{name}-{uuid.uuid4().hex[:12]}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def job(fn):
    """Marks a plan entry point ``fn(spark, root, ...)``: calendar fields in UTC."""
    import functools

    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        ensure_utc(spark)
        return fn(spark, *args, **kwargs)

    return run
