"""Fingerprints against exact shingle sets, and the neighbour order they are tested on."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakekit.llm import fingerprints as fp
from lakekit.llm import neighbours, queries


def char_shingles(text, width=fp.SHINGLE_CHARS):
    return {text[i:i + width] for i in range(len(text) - width + 1)}


def test_estimates_follow_exact_sets():
    rng = random.Random(1)
    draw = lambda n: "".join(rng.choice("abcdefghij ") for _ in range(n))
    errors = []
    for _ in range(60):
        a = draw(3000)
        b = a[:rng.randrange(300, 3000)] + draw(rng.randrange(1, 2000))
        x, y, s, t = char_shingles(a), char_shingles(b), fp.sketch_text(a), fp.sketch_text(b)
        errors.append(fp.resemblance(s, t) - len(x & y) / len(x | y))
        assert abs(fp.containment(s, t) - len(x & y) / len(x)) < 0.35
        assert 0.7 < fp.distinct_shingles(s) / len(x) < 1.4
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.07


def test_parts_merge_into_the_whole(monkeypatch):
    text = "".join(random.Random(2).choice("abcdef") for _ in range(5000))
    whole = fp.sketch_text(text)
    parts = fp.merge(fp.sketch_text(text[:2500]), fp.sketch_text(text[2500 - fp.SHINGLE_CHARS + 1:]))
    assert np.array_equal(parts, whole)
    monkeypatch.setattr(fp, "BLOCK_CHARS", 700)
    assert np.array_equal(fp.sketch_text(text), whole)


def test_columns_and_merging_aggregate(spark, documents, odd_rows):
    docs = documents(odd_rows).withColumn("f", fp.fingerprint(F.col("text")))
    by_text = {}
    for r in docs.collect():
        assert by_text.setdefault(r.text or "", bytes(r.f)) == bytes(r.f)
    merged = docs.agg(fp.merged_fingerprint(F.col("f"))).first()[0]
    want = np.zeros(0, np.uint64)
    for one in by_text.values():
        want = fp.merge(want, fp.from_bytes(one))
    assert bytes(merged) == fp.to_bytes(want)
    row = docs.where("doc_id = 8").select(fp.fingerprint_distinct(F.col("f")),
                                          fp.fingerprint_containment(F.col("f"), F.col("f"))).first()
    assert tuple(row) == (5.0, 1.0)


def next_texts(spark, docs):
    """Rows of a doc_id, its text and the next one's."""
    return neighbours.map_with_next(spark, docs, str, lambda a, b: (a, b),
                                    pa.schema([("text", pa.string()), ("next_text", pa.string())]))


def test_next_text_in_descending_order(spark, documents, odd_rows):
    rng = random.Random(4)
    rows = [(i * i, f"text {i}") for i in range(300)]
    rng.shuffle(rows)
    out = {r.doc_id: r.next_text for r in next_texts(spark, documents(rows).repartition(7)).collect()}
    order = sorted(rows, reverse=True)
    assert out == {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}
    assert next_texts(spark, documents(odd_rows)).count() == len(odd_rows)
    assert next_texts(spark, documents([])).count() == 0
    assert next_texts(spark, documents([(1, "a")])).collect()[0].next_text == "a"


def test_all_documents(spark, sf01):
    docs = sorted(((r.doc_id, r.text or "") for r in
                   spark.read.parquet(f"{sf01}/documents.parquet").collect()), reverse=True)
    out = {r.doc_id: r for r in queries.document_fingerprints(spark, sf01).collect()}
    assert len(out) == len(docs)
    closer = 0
    for k, (i, text) in enumerate(docs):
        after, cut = docs[(k + 1) % len(docs)][1], len(text) // 2
        edited = text[:len(text) - cut] + after[:cut]
        assert out[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert base64.b64decode(out[i].fingerprint) == fp.to_bytes(fp.sketch_text(text))
        closer += out[i].near_edited > out[i].near_next
    assert closer > 0.98 * len(docs)
