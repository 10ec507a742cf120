"""Text statistics against plain counting, robust estimates, and verdicts on labelled documents."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm import quality, queries


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    triples = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(repeated))


def test_counts_and_verdicts(spark, sf01):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    out = queries.document_quality(spark, sf01).collect()
    assert len(out) == len(docs)
    for r in out:
        n, *_, repeated = want = counted(docs[r.doc_id].text)
        assert tuple(r[name] for name in quality.COUNTS) == want
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n) and not (r.base_failed and r.kept)
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    judged = [(good[r.doc_id], r.kept) for r in out if r.doc_id in good and not r.base_failed]
    assert np.mean([kept for label, kept in judged if label == 1]) >= 0.98
    assert np.mean([kept for label, kept in judged if label == 0]) <= 0.1


def test_estimate_ignores_a_quarter_of_bad_rows(spark):
    random = np.random.default_rng(5)
    usual = random.normal(300, [5, 10, 20, 40, 60, 80], (3000, 6))
    bad = random.normal(900, 10, (900, 6))
    rows = [("g", [int(x) for x in row]) for row in np.clip(np.concatenate([usual, bad]), 0, 1000)]
    found = quality.robust_estimates(spark, spark.createDataFrame(rows, "group string, shares array<long>")).first()
    assert np.allclose(found.usual.centre, 300, atol=8)
    spread = np.sqrt(np.diag(np.linalg.inv(np.reshape(found.usual.inverse, (6, 6)))))
    assert np.allclose(spread, np.hypot([5, 10, 20, 40, 60, 80], quality.TOLERANCE), rtol=0.12)


def test_settled_groups_leave_the_steps(spark, monkeypatch):
    paths, work_dir = [], quality.work_dir
    monkeypatch.setattr(quality, "work_dir", lambda *args: paths.append(work_dir(*args)) or paths[-1])
    random = np.random.default_rng(5)
    spread = random.normal(300, 15, (3000, 6)) + random.exponential(120, (3000, 1)) * [1, 1, -1, 1, -1, 1]
    rows = [("equal", [500] * 6)] * 200 + [("wide", [int(x) for x in row]) for row in np.clip(spread, 0, 1000)]
    found = quality.robust_estimates(spark, spark.createDataFrame(rows, "group string, shares array<long>"))
    assert {r.group for r in found.collect()} == {"equal", "wide"}
    steps = [path for path in paths if "/estimates-" in path]
    assert len(steps) < quality.MOST_STEPS
    assert {r.group for r in spark.read.parquet(steps[-1]).collect()} == {"wide"}


def test_chi_square():
    assert abs(quality.chi_square_share(5.348, 6) - 0.5) < 1e-4
    assert abs(quality.chi_square_bound(0.95, 6) - 12.592) < 1e-3


def test_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows).withColumn("kept", F.lit("old")).withColumn("names", F.lit(1)).withColumn("row", F.lit(2))
    out = quality.judge_quality(spark, docs)
    assert set(docs.columns) - {"text"} < set(out.columns) and len(set(out.columns)) == len(out.columns)
    for r in out.collect():
        text = next(text for doc_id, text in odd_rows if doc_id == r.doc_id)
        assert tuple(r[name] for name in quality.COUNTS) == counted(text) and r.base_failed and not r.kept
    made_up = documents([(i, f"{' '.join(f'w{i}x{k}' for k in range(60))}") for i in range(20)])
    assert all(r.kept for r in quality.judge_quality(spark, made_up).collect())  # too few for an estimate
    assert quality.judge_quality(spark, documents([])).count() == 0
