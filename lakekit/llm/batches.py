"""How much text tasks and their Python workers take in at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: A worker's tables of words grow with its batches, and so do Spark's copies of them.
MOST_BYTES = 4 << 20
#: Shuffled texts wait in memory outside the heap until their task has read them.
MOST_SHUFFLED = 16 << 20


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bounds the bytes that tasks read from a shuffle, and hand to workers at once, in all jobs that run inside.

    A longer text is still taken in whole.
    """
    bounds = {BATCH_BYTES: MOST_BYTES, SHUFFLE_BYTES: MOST_SHUFFLED}
    before = {name: spark.conf.get(name) for name in bounds}
    for name, most in bounds.items():
        spark.conf.set(name, str(most))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
