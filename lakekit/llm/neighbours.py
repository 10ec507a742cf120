"""Pairs every document with the next one in a total order, without a global sort task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema


def map_with_next(spark: SparkSession, docs: DataFrame, prepare: Callable[[str], Any],
                  combine: Callable[[Any, Any], tuple], schema: pa.Schema) -> DataFrame:
    """``doc_id`` and what ``combine`` makes of each text and that of the next lower ``doc_id``.

    ``prepare`` is called once for every text, and ``combine`` with its results; it returns
    the values of ``schema``.  The lowest document is followed by the highest.  Null texts
    read as empty ones.  Rows that share a doc_id follow each other in the order of their
    texts; rows without one come last.  A single document is followed by itself.

    Documents are dealt into ranges of ``doc_id`` of about equal size.  Each range
    also gets a copy of the first document of the range after it, so each text is
    shuffled once and every pair meets in one task.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    ranged = (Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep")
              .transform(docs.withColumn("_key", F.col("doc_id").cast("double")))
              # Ranges are numbered in reading order: descending ids, rows without an id last.
              .withColumn("_part", F.when(F.col("doc_id").isNull(), len(splits) - 1)
                          .otherwise(len(splits) - 2 - F.col("_range")).cast("int")))
    firsts = (ranged.groupBy("_part").agg(F.max("doc_id").alias("first"))
              .orderBy("_part").collect())  # one row a range
    # The first document of each range also goes to the range before it.
    before = {row["_part"]: firsts[i - 1]["_part"] for i, row in enumerate(firsts)}
    copies = spark.createDataFrame(
        [(row["_part"], row["first"], before[row["_part"]]) for row in firsts],
        "_part int, first long, _to int")
    dealt = (ranged.join(F.broadcast(copies), "_part")
             .withColumn("_to", F.when(F.col("doc_id").eqNullSafe(F.col("first")), F.col("_to")))
             .select("doc_id", "text", F.posexplode(
                 F.when(F.col("_to").isNull(), F.array("_part"))
                 .otherwise(F.array("_part", "_to"))).alias("copied", "part"))
             .repartitionById(len(splits), "part")
             .sortWithinPartitions("part", "copied", F.desc_nulls_last("doc_id"), "text"))

    schema = pa.schema([("doc_id", pa.int64()), *schema])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for its next one
        for batch in batches:
            out = []
            for doc_id, text, copied in zip(*(batch.column(i) for i in range(3))):
                own = prepare(text.as_py())
                if held is not None:
                    out.append((held[0], *combine(held[1], own)))
                held = None if copied.as_py() else (doc_id.as_py(), own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in out], field.type) for i, field in enumerate(schema)], schema=schema)

    return dealt.select("doc_id", "text", "copied").mapInArrow(pairs, from_arrow_schema(schema))
