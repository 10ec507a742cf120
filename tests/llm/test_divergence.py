"""Source differences against plain counting, and the perfect hash behind them."""

import re
from collections import Counter, defaultdict

import pytest

from lakekit.llm import divergence, queries
from lakekit.llm.perfect_hash import PerfectHash


def brute_force(rows, least=30, top=50):
    """Rows of (lang, source, text) compared with plain dictionaries."""
    texts = defaultdict(list)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        texts[lang or "", source or ""].append(["".join(c.lower() if c.isascii() else c for c in w) for w in found])
    out = set()
    for lang in {lang for lang, _ in texts}:
        own = {source: docs for (other, source), docs in texts.items() if other == lang}
        documents = Counter(w for docs in own.values() for doc in docs for w in set(doc))
        kept = [w for w, n in documents.items() if n >= least]

        def shares(docs):
            counts = Counter(w for doc in docs for w in doc)
            total = sum(counts[w] for w in kept)
            return counts, {w: 1 + 10**9 * (counts[w] + 5) // (total + 5 * len(kept)) for w in kept}

        _, usual = shares([doc for docs in own.values() for doc in docs])
        found = {source: shares(docs) for source, docs in own.items()}
        for source, (counts, p) in found.items():
            pairs = [(-sum(abs(p[w] - q[w]) for w in kept), other) for other, (_, q) in found.items() if other != source]
            above = [(usual[w] - p[w], w) for w in kept if counts[w] and p[w] > usual[w]]
            for part, items, last in (("pair", pairs, None), ("term", above, top)):
                items.sort(key=lambda x: (x[0], x[1].encode()))
                out |= {(lang, source, part, item, -value, i) for i, (value, item) in enumerate(items[:last], 1)}
    return out


def test_equals_brute_force(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("lang", "source", "text").collect()
    out = queries.document_divergence(spark, sf01).collect()
    assert len(out) == len(set(out)) and set(map(tuple, out)) == brute_force(docs)


def test_parts_shards_and_small_memory(spark, sf01, monkeypatch):
    """The result does not depend on how the terms are split up."""
    for name, value in (("SHARD_CELLS", 200), ("TASK_ENTRIES", 500), ("TASK_COUNTERS", 100)):
        monkeypatch.setattr(divergence, name, value)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id < 300")
    out = divergence.source_divergence(spark, docs, least=3, pass_bytes=30_000).collect()
    assert set(map(tuple, out)) == brute_force(docs.select("lang", "source", "text").collect(), least=3)


def test_odd_rows(spark, documents, odd_rows):
    made_up = [(50, "Élan ÉLAN élan B b 漢字 x2y"), (51, "b B. b"), (None, None)]
    rows = [*odd_rows, *made_up]
    docs = spark.createDataFrame([(text, "l" if i % 2 else None, "ab"[i % 4 // 2] if i % 3 else None)
                                  for i, (_, text) in enumerate(rows)], "text string, lang string, source string")
    for least in (1, 2, 100):
        out = divergence.source_divergence(spark, docs, least=least).collect()
        assert set(map(tuple, out)) == brute_force([(r.lang, r.source, r.text) for r in docs.collect()], least)
    assert divergence.source_divergence(spark, documents([])).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash(count):
    words = [f"word {i}".encode() for i in range(count)]
    table = PerfectHash.of(words)
    assert sorted(table.find(words)) == list(range(count))
    assert set(table.find([f"other {i}".encode() for i in range(1000)]).tolist()) == {-1}
