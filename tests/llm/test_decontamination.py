"""Benchmark passages: planted ones with replaced words are found, clean texts are not."""

import random

import pytest
from pyspark.sql import functions as F

from lakekit.llm import decontamination as dc
from lakekit.llm import queries


@pytest.fixture
def benchmark(spark):
    rng = random.Random(5)
    items = [(i, " ".join("w" + str(rng.randrange(3000)) for _ in range(rng.randrange(13, 50)))) for i in range(40)]
    rows = [*items, items[0], (97, None), (98, ""), (99, "too short to tell"), (None, "no id " * 8)]
    return items, spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("block_chars", [dc.BLOCK_CHARS, 2000])
def test_planted_passages(spark, documents, odd_rows, benchmark, block_chars):
    items, table = benchmark
    rng = random.Random(6)
    filler = lambda n: ["v" + str(rng.randrange(300)) for _ in range(n)]
    rows, planted = [*odd_rows], {}
    for i, (item, text) in enumerate(items, 100):
        words = text.upper().split()
        for at in range(4, len(words), 10):  # one word in ten replaced
            words[at] = "other"
        place = rng.randrange(200)
        rows.append((i, " ".join([*filler(place), *words, *filler(50)]).replace(" v", ", v")))
        rows.append((i + 1000, " ".join(filler(400))))
        planted[i] = item
    found = dc.benchmark_matches(spark, F.col("text"), table, block_chars)
    out = documents(rows).select("doc_id", F.inline(found)).collect()
    assert {r.doc_id: r.item_id for r in out} == planted
    kept = dc.without_benchmark(spark, documents(rows), table)
    assert kept.columns == documents([]).columns
    assert kept.count() == len(rows) - len(planted)


def test_one_changed_word_in_short_items():
    """A change at any place leaves the item in the text; half of an item is no match."""
    for length in range(8, 20):
        item = [f"w{i}" for i in range(length)]
        index = dc.SeedIndex([(1, " ".join(item))])
        for at in range(length):
            changed = [*item[:at], "other", *item[at + 1:]]
            for around in (["x"] * 5, []):
                assert index.matches(" ".join([*around, *changed, *around])), (length, at)
        assert not index.matches(" ".join(["x", *item[:length // 2], *["y"] * length]))


def test_empty_tables(spark, documents, benchmark):
    none = benchmark[1].limit(0)
    assert dc.without_benchmark(spark, documents([(1, "a b c " * 9)]), none).count() == 1
    assert dc.without_benchmark(spark, documents([]), benchmark[1]).count() == 0


def test_all_documents(spark, sf01):
    bench = [" ".join(r.text.split()) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{sf01}/documents.parquet").collect()
    want = {r.doc_id for r in docs if any(b in " ".join((r.text or "").split()) for b in bench)}
    assert {r.doc_id for r in queries.document_benchmark_passages(spark, sf01).collect()} == want
