"""Periodic runs against a search that tries every period at every place."""

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm import periodic_runs


def brute_force(words):
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end - start + q >= max(6, 4 * q):
                runs.setdefault((start, end + q), q)
            start = max(end, start) + 1
    return sorted((start, end - start, q) for (start, end), q in runs.items())


def test_equals_brute_force():
    random = np.random.default_rng(3)
    for trial in range(400):
        parts = []
        for _ in range(random.integers(1, 6)):
            root = random.integers(0, random.choice([2, 3, 50]), random.integers(1, 60))
            if random.random() < 0.3:  # a period that holds short runs of its own
                root = np.concatenate([np.repeat(root[:3], 9), root])
            parts += [np.resize(root, int(len(root) * random.uniform(1, 7))), random.integers(0, 9, random.integers(0, 9))]
        words = np.concatenate(parts)
        assert periodic_runs.find_runs(words) == brute_force(words.tolist()), trial


def test_long_periods():
    random = np.random.default_rng(4)
    root = random.integers(0, 1000, 5_000)
    words = np.concatenate([root[::-1], np.resize(root, 20_000), root[:7]])
    assert periodic_runs.find_runs(words) == brute_force_of_one(words, 5_000)


def brute_force_of_one(words, period):
    same = np.flatnonzero(words[period:] != words[:-period])
    edges = np.concatenate([[-1], same, [len(words) - period]])
    longest = int(np.argmax(np.diff(edges)))
    start, end = int(edges[longest]) + 1, int(edges[longest + 1])
    return [(start, end - start + period, period)]


def test_odd_rows(spark, documents, odd_rows):
    made_up = [(40, "a b a b a b a b a c"), (41, "x x x x x"), (42, "x\tx\nx x x  x y")]
    out = (documents([*odd_rows, *made_up]).select("doc_id", "text", periodic_runs.periodic_runs(F.col("text")).alias("r"))
           .select("doc_id", "text", "r.*").collect())
    assert len(out) == len(odd_rows) + 3
    for r in out:
        words = (r.text or "").encode().split()
        assert [tuple(run) for run in r.runs] == brute_force(words) if len(words) < 100 else r.runs[0].length == 30_000
    kept = {r.doc_id: r.collapsed for r in out}
    assert kept[1] == kept[2] == kept[3] == "" and kept[8] == "word"
    assert (kept[40], kept[41], kept[42]) == ("a b c", "x x x x x", "x y")
    assert documents([]).select(periodic_runs.periodic_runs(F.col("text"))).count() == 0
