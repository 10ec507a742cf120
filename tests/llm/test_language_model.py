"""Language-model scores against counts kept in dictionaries, and the laws of probabilities."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakekit.llm import elias_fano, queries
from lakekit.llm import language_model as lm
from lakekit.llm.text import words


@pytest.mark.parametrize("universe,count", [(10, 10), (1, 1), (5_000, 40), (1 << 40, 3_000), (400, 390), (9, 0)])
def test_elias_fano_finds_exactly_its_values(universe, count):
    rng = np.random.default_rng(count)
    values = np.unique(rng.integers(0, universe, 3 * count))[:count] if universe > count else np.arange(count)
    if count == 3_000:  # long runs of neighbours beside wide gaps
        values = np.unique(np.concatenate([values, np.arange(1 << 20, (1 << 20) + 2_000)]))
    code = elias_fano.encode(values, universe)
    asked = np.unique(np.concatenate([values, rng.integers(0, universe, 500)]))
    want = {int(v): i for i, v in enumerate(values)}
    assert elias_fano.find(code, asked).tolist() == [want.get(int(v), -1) for v in asked]


@pytest.mark.parametrize("keys", [[7], [0, 2**64 - 1], [5, 6, 300, 2**40, 2**63 + 9]])
def test_packed_keys(keys):
    assert lm.unpack_keys(lm.pack_keys(np.array(keys, np.uint64)), len(keys)).tolist() == keys


def base_scores(rows, training):
    tokens = lambda text: [*words(text), b"\n"]
    counts = Counter(t for i, text in rows if training(i) for t in tokens(text))
    total = sum(counts.values())
    below = total + 0.1 * (len(counts) + 1)
    return total, [(i, len(tokens(text)), sum(t in counts for t in tokens(text)),
                    sum(math.log10((counts[t] + 0.1) / below) for t in tokens(text))) for i, text in rows]


def in_training(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 10 != 0


def check(out, rows, training=in_training):
    total, want = base_scores(rows, training)
    got = sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.base_score) for r in out)
    for a, b in zip(got, sorted((i or -1, *rest) for i, *rest in want), strict=True):
        assert a == pytest.approx(b)
    assert all(r.train_tokens == total and r.score <= 0 for r in out)


def model_scores(rows, training):
    """The score of each text, from counts of all its n-grams in dictionaries."""
    tokens = lambda text: [*words(text), b"\n"]
    counts = Counter(tuple(t[i - n:i]) for k, text in rows if training(k) for t in [tokens(text)]
                     for n in (1, 2, 3) for i in range(n, len(t) + 1))
    single = {gram: n for gram, n in counts.items() if len(gram) == 1}
    below = sum(single.values()) + 0.1 * (len(single) + 1)

    def probability(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / below
        return (counts[gram] + lm.PRIOR * probability(gram[1:])) / (counts[gram[:-1]] + lm.PRIOR)
    return [sum(math.log10(probability(tuple(t[max(0, i - 3):i]))) for i in range(1, len(t) + 1))
            for _, text in rows for t in [tokens(text)]]


@pytest.mark.parametrize("chunk_tokens,ranges", [(lm.CHUNK_TOKENS, lm.LEAST_RANGES), (20_000, 7)])
def test_all_documents(spark, sf01, monkeypatch, chunk_tokens, ranges):
    monkeypatch.setattr(lm, "LEAST_RANGES", ranges)
    monkeypatch.setattr(lm, "CHUNK_TOKENS", chunk_tokens)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()]
    out = queries.document_scores(spark, sf01).collect()
    check(out, rows)
    assert all(r.held_out != in_training(r.doc_id) for r in out)
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_every_ngram_counts(spark, sf01):
    """Also one that occurs once, of words that occur once."""
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf01}/documents.parquet").limit(300).collect()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = lm.score_documents(spark, docs, queries.fold("doc_id", 10) != 0).collect()
    assert sorted(r.score for r in out) == pytest.approx(sorted(model_scores(rows, in_training)))


def test_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows)
    check(lm.score_documents(spark, docs, F.lit(True)).collect(), odd_rows, lambda i: True)
    check(lm.score_documents(spark, docs, F.lit(False)).collect(), odd_rows, lambda i: False)
    assert lm.score_documents(spark, documents([]), F.lit(True)).count() == 0


def test_probabilities_add_up():
    texts = [np.append(lm.word_hashes(t), lm.END) for t in ["a b c a b c a b d", "a b c", "b c a b", "a b c d e"] * 3]
    keys, inside = lm.gram_keys(np.concatenate(texts), np.array([len(t) for t in texts]))
    seen = Counter(keys[inside].tolist())
    vocabulary = [*map(lm.word_hashes, "abcde"), np.array([lm.END])]
    for context in ("", "a", "a b", "b c", "e d", "c a b"):
        total = 0.0
        for word in vocabulary:
            tokens = np.concatenate([lm.word_hashes(context), word])
            keys, inside = lm.gram_keys(tokens, np.array([len(tokens)]))
            counts = np.array([[seen[key] for key in row] for row in keys.tolist()])
            total += lm.probabilities(counts, inside, sum(map(len, texts)), len(vocabulary))[1][-1]
        assert 0.99 < total <= 1 + 1e-9
