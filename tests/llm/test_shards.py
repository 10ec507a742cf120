"""Shards: contiguous in table order, near equal bytes, gapless slots."""

import zlib

import pytest
from pyspark.sql import functions as F

from lakekit.llm import queries, shards


def check(rows, count, key):
    rows = sorted(rows, key=lambda r: (r["shard"], r["slot"]))
    assert [key(r) for r in rows] == sorted(key(r) for r in rows)
    total, largest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        own = [r for r in rows if r["shard"] == shard]
        assert [r["slot"] for r in own] == list(range(len(own)))
    for shard in range(count):
        assert abs(sum(r["size"] for r in rows if r["shard"] == shard) - total / count) <= largest


def test_ties_nulls_repeats_and_clashing_names(spark):
    rows = [(i % 7 or None, 1 + i % 5, "x", 9) for i in range(400)] + [(3, 50, None, None)] * 40
    table = spark.createDataFrame(rows, "doc_id long, size long, shard string, slot long").repartition(5)
    out = shards.assign_shards(spark, table, 6, F.col("size"), ["doc_id"]).collect()
    assert len(out) == len(rows)
    check(out, 6, lambda r: r["doc_id"] or -1)


@pytest.mark.parametrize("rows", [[], [(1, 5)]])
def test_tiny_tables(spark, rows):
    table = spark.createDataFrame(rows, "doc_id long, size long")
    out = shards.assign_shards(spark, table, 4, F.col("size"), ["doc_id"]).collect()
    assert [(r["doc_id"], r["slot"]) for r in out] == [(i, 0) for i, _ in rows]


def test_all_documents_and_written_files(spark, sf01, tmp_path):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    plan = queries.document_shards(spark, sf01)
    out = plan.collect()
    check(out, 8, lambda r: r["doc_id"])
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in out} == {
        i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    shards.write_shards(docs, plan, ["doc_id"], str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == len(out) and written.select("shard").distinct().count() == 8
