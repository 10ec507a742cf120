"""Near-duplicate groups against a brute-force comparison of full shingle sets."""

import random

import numpy as np

from lakekit.llm import near_duplicates, queries
from lakekit.llm.components import connected_components


def shingles(text):
    found = [w for w in _ascii_lower(text or "").split() if w]
    if not found:
        return set()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))}


def _ascii_lower(text):
    return text.encode().translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def brute_force(rows):
    """Component by doc_id, comparing every pair with a common shingle."""
    sets, parent, first = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}, {}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for k, (i, own) in enumerate(sets):
        for j in {j for s in own for j in first.get(s, ())}:
            other = sets[j][1]
            both = len(own & other)
            if 100 * both >= 75 * (len(own) + len(other) - both):
                a, b = sorted((find(i), find(sets[j][0])))
                parent[b] = a
        for s in own:
            first.setdefault(s, []).append(k)
    return {i: find(i) for i, _ in rows}


def compare(out, rows):
    want = brute_force(rows)
    assert len(out) == len(rows)
    for r in out:
        assert r.component_id == want[r.doc_id], r.doc_id
        assert r.kept == (r.doc_id == r.component_id)
    sizes = {(i, len(shingles(t))) for i, t in rows}
    assert {(r.doc_id, r.n_shingles) for r in out} == sizes


def edited(rng, words, share):
    return " ".join(rng.choice("abcdefgh") * 3 + str(rng.random()) if rng.random() < share else w
                    for w in words)


def test_chains_hot_groups_and_shared_passages(spark, documents):
    rng = random.Random(3)
    word = lambda: "w" + str(rng.randrange(5000))
    base, passage = [word() for _ in range(200)], [word() for _ in range(80)]
    texts = [edited(rng, base, 0.02) for _ in range(60)] + [" ".join(base)] * 30
    chain = [word() for _ in range(120)]
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = chain[9:] + [word() for _ in range(9)]
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(15, 60))]) for _ in range(60)]
    texts += [" ".join(word() for _ in range(50)) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    compare(near_duplicates.near_duplicates(spark, documents(rows)).collect(), rows)


def test_odd_rows(spark, documents, odd_rows):
    out = near_duplicates.near_duplicates(spark, documents(odd_rows)).collect()
    named = [r for r in out if r.doc_id is not None]
    assert len(out) == len(odd_rows) and all(r.kept for r in out)
    assert [r.component_id for r in out if r.doc_id is None] == [None]
    assert {r.doc_id: r.n_shingles for r in named}[1] == 0
    assert near_duplicates.near_duplicates(spark, documents([])).count() == 0


def test_texts_under_one_doc_id_are_one_document(spark, documents):
    one, two = "a b c d e f", "g h i j k l"
    out = near_duplicates.near_duplicates(spark, documents(
        [(1, one), (2, two), (3, one), (3, two), (4, "m n")])).collect()
    assert {r.doc_id: r.component_id for r in out} == {1: 1, 2: 1, 3: 1, 4: 4}


def test_all_documents(spark, sf01):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    compare(queries.document_near_duplicates(spark, sf01).collect(), rows)


def test_sketch_distance_follows_similarity():
    rng = np.random.default_rng(1)
    bits = []
    for _ in range(300):
        values = rng.integers(0, 1 << 63, 700, np.uint64)
        a, b = (near_duplicates.odd_sketch(near_duplicates.minhashes(part))
                for part in (values[:600], values[100:]))  # similarity 5/7
        bits.append(int(np.bitwise_count((a ^ b).view(np.uint64)).sum()))
    assert 90 < np.mean(bits) < 115 and max(bits) <= near_duplicates.MOST_BITS


def test_set_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(2)
    for size, words in ((40, 1), (400, near_duplicates.SET_WORDS), (4000, near_duplicates.SET_WORDS)):
        for other in range(0, size, size // 10):
            values = rng.integers(0, 1 << 63, size + other, np.uint64)
            a, b = (near_duplicates.parities(part, words) for part in (values[:size], values[other:]))
            assert int(np.bitwise_count((a ^ b).view(np.uint64)).sum()) <= 2 * other


def test_components_of_long_chains(spark):
    links = [(i + 1, i) for i in range(50)] + [(100, 90), (90, 100), (7, 7), (200, None)]
    found = connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(51)}, 90: 90, 100: 90}


def test_a_very_common_text_is_not_gathered_in_one_task(spark, documents):
    common = " ".join(f"w{i}" for i in range(30))
    rows = [(i, common if i % 10 == 0 else f"text {i} of its own with number {i * 7}") for i in range(1, 3000)]
    rows += [(i, "") for i in range(3000, 3100)]
    labels = near_duplicates.near_duplicates(spark, documents(rows))
    compare(labels.collect(), rows)
    broadcasts = labels._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in broadcasts
