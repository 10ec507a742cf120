"""An n-gram language model of a whole corpus, and the scores it gives.

Every n-gram of every training text counts, however rare it is and however large the corpus.
No process holds the model: the keys of all n-grams are dealt out in ranges, and a task adds
up one range at a time.

1. The texts are written as chunks of word numbers.
2. A chunk sends each of its distinct keys once, with its count in the chunk's training
   texts, to the range of the key.  A common n-gram therefore weighs no more than a rare one.
3. The range answers each chunk with the counts in the whole corpus.
4. The chunk's texts are scored with these counts.

A word's probability after n - 1 others is its frequency there, smoothed with its probability
after n - 2 of them (a Dirichlet prior): it needs exact counts and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakekit.llm.text import mix, odd_multipliers, word_hashes
from lakekit.session import work_dir

ORDER = 3
#: How many words the shorter context's estimate counts for.
PRIOR = 8.0
ADDED = 0.1
CHUNK_TOKENS = 1 << 19
#: The ranges are counted in so many parts, one after the other, so that only a part of all keys is on disk at once.
RANGE_PARTS = 4
LEAST_RANGES = 1 << 10
RANGE_TOKENS = 1 << 24
#: Lets Spark free what a step has shuffled as soon as its result is written.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The token after the last word of a text; no word has a line break.
END = np.uint64(xxh3_64_intdigest(b"\n"))

_CONTEXT = odd_multipliers(1, seed=9)[0]
_WORD_BIT = np.uint64(1)

CHUNKS = "chunk long, doc_ids array<long>, training binary, lengths binary, words binary, ids binary, trained long"
COUNTS = "chunk long, range long, size long, keys binary, n binary"
ANSWERS = "chunk long, range long, n binary, words long"
SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``CHUNKS`` from rows of id, training flag and text; a text is never split."""
    chunk = TaskContext.get().partitionId() << 32
    doc_ids, training, held, size = [], [], [], 0

    def encoded() -> pa.RecordBatch:
        words, ids = np.unique(np.concatenate(held), return_inverse=True)
        lengths, flags = np.array([len(x) for x in held]), np.array(training)
        values = [chunk, doc_ids, flags.tobytes(), lengths.tobytes(), words.tobytes(),
                  ids.astype(np.uint32).tobytes(), int(lengths[flags].sum())]
        kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds)],
                                          [field.split()[0] for field in CHUNKS.split(", ")])

    for batch in batches:
        for doc_id, flag, text in zip(*batch.columns):
            doc_ids.append(doc_id.as_py())
            training.append(bool(flag.as_py()))
            held.append(np.append(word_hashes(text.as_py()), END))
            size += len(held[-1])
            if size >= CHUNK_TOKENS:
                yield encoded()
                doc_ids, training, held, size = [], [], [], 0
                chunk += 1
    if held:
        yield encoded()


def gram_keys(tokens: np.ndarray, lengths: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """A row for each n: the keys of the n-grams that end at each token, and whether the text has one there.

    Only the keys of single words are odd.
    """
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.zeros((order, len(tokens)), np.uint64)
    keys[0] = mix(tokens) | _WORD_BIT
    for n in range(1, order):
        keys[n, 1:] = mix(keys[n - 1, :-1] * _CONTEXT + tokens[1:]) & ~_WORD_BIT
    inside = place >= np.arange(order)[:, None]
    return keys, inside


def chunk_keys(words: bytes, ids: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of a chunk, which of them each n-gram has, where n-grams are, and the lengths."""
    sizes = np.frombuffer(lengths, np.int64)
    keys, inside = gram_keys(np.frombuffer(words, np.uint64)[np.frombuffer(ids, np.uint32)], sizes)
    distinct, places = np.unique(keys[inside], return_inverse=True)
    return distinct, places, inside, sizes


def range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    """The range, of so many of equal width, that each key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


def range_bounds(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins among sorted keys, and the end."""
    return np.searchsorted(range_of(keys, ranges), np.arange(ranges + 1).astype(np.uint64))


def narrow(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the greatest one needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def widen(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // count}").astype(np.int64)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the first one and the steps between them, in as few bytes each as the greatest step needs."""
    steps = np.diff(keys)
    width = (int(steps.max(initial=0)).bit_length() + 7) // 8
    return keys[:1].tobytes() + steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_keys(data: bytes, count: int) -> np.ndarray:
    steps = np.zeros((count, 8), np.uint8)
    steps[0] = np.frombuffer(data, np.uint8, 8)
    if count > 1:
        packed = np.frombuffer(data, np.uint8, offset=8).reshape(count - 1, -1)
        steps[1:, :packed.shape[1]] = packed
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def count_keys(ranges: int, part: int):
    """Rows of ``COUNTS`` from chunks: each distinct key once, with its count in training texts.

    Only ranges whose number leaves the remainder ``part`` are counted."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, training, lengths, words, ids in zip(*(column.to_pylist() for column in batch.columns)):
                sizes = np.frombuffer(lengths, np.int64)
                keys, inside = gram_keys(np.frombuffer(words, np.uint64)[np.frombuffer(ids, np.uint32)], sizes)
                inside &= range_of(keys, ranges) % np.uint64(RANGE_PARTS) == part
                trained = np.broadcast_to(np.repeat(np.frombuffer(training, bool), sizes), inside.shape)[inside]
                keys, places = np.unique(keys[inside], return_inverse=True)
                n = np.bincount(places[trained], minlength=len(keys))
                bounds = range_bounds(keys, ranges)
                full = np.flatnonzero(np.diff(bounds))
                parts = [slice(bounds[i], bounds[i + 1]) for i in full]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk] * len(full), pa.int64()), pa.array(full),
                     pa.array(np.diff(bounds)[full]),
                     pa.array([pack_keys(keys[part]) for part in parts], pa.binary()),
                     pa.array([narrow(n[part]) for part in parts], pa.binary())],
                    ["chunk", "range", "size", "keys", "n"])
    return count


def add_up(rows: pa.Table) -> pa.Table:
    """The answers of one range to all chunks: counts in the whole corpus, in the order of their keys.

    The first row also has the number of distinct words in the range.
    """
    asked = [unpack_keys(*row) for row in zip(rows["keys"].to_pylist(), rows["size"].to_pylist())]
    own = np.concatenate([widen(n, len(keys)) for n, keys in zip(rows["n"].to_pylist(), asked)])
    keys, places = np.unique(np.concatenate(asked), return_inverse=True)
    n = np.zeros(len(keys), np.int64)
    np.add.at(n, places, own)
    words = np.count_nonzero(n[(keys & _WORD_BIT) > 0])
    answers = np.split(n[places], np.cumsum([len(x) for x in asked])[:-1])
    return pa.table({"chunk": rows["chunk"], "range": rows["range"],
                     "n": pa.array([narrow(x) for x in answers], pa.binary()),
                     "words": pa.array([words] + [0] * (len(asked) - 1), pa.int64())})


def probabilities(counts: np.ndarray, inside: np.ndarray, tokens: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each token by itself and after the words before it, from the counts of its n-grams."""
    single = (counts[0] + ADDED) / (tokens + ADDED * (words + 1))
    mixed = single.copy()
    for shorter, longer, here in zip(counts, counts[1:], inside[1:]):
        at = np.flatnonzero(here)
        mixed[at] = (longer[at] + PRIOR * mixed[at]) / (shorter[at - 1] + PRIOR)
    return single, mixed


def score_chunks(tokens: int, words: int, ranges: int):
    """Rows of ``SCORES`` from a chunk and the answers of all ranges to it."""
    def score(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        row = chunk.to_pylist()[0]
        keys, places, inside, sizes = chunk_keys(row["words"], row["ids"], row["lengths"])
        bounds = range_bounds(keys, ranges)
        n = np.zeros(len(keys), np.int64)
        for number, found in zip(answers["range"].to_pylist(), answers["n"].to_pylist()):
            first, last = bounds[number], bounds[number + 1]
            n[first:last] = widen(found, last - first)
        counts = np.zeros(inside.shape, np.int64)
        counts[inside] = n[places]
        single, mixed = probabilities(counts, inside, tokens, words)
        starts = np.cumsum(sizes) - sizes
        sums = [np.add.reduceat(x, starts) for x in
                ((counts[0] > 0).astype(np.int64), np.log10(single), np.log10(mixed))]
        return pa.table([pa.array(row["doc_ids"], pa.int64()), pa.array(sizes), *map(pa.array, sums)],
                        [field.split()[0] for field in SCORES.split(", ")])
    return score


def score_documents(spark: SparkSession, docs: DataFrame, training: Column, text: str = "text") -> DataFrame:
    """Scores all documents with a model of those for which ``training`` holds.

    A row for each document: ``doc_id``, ``n_tokens`` words and the end of the text, ``n_known``
    of them seen in training, ``train_tokens`` of the whole model, ``base_score`` and ``score``,
    the log10 probabilities of the whole text by single words and by the model.  A null or
    empty text is just an end.  Repeated rows stay.
    """
    def stored(rows: DataFrame, name: str) -> DataFrame:
        path, before = work_dir(spark, name), spark.conf.get(FREE_SHUFFLES)
        spark.conf.set(FREE_SHUFFLES, "true")
        try:
            rows.write.option("compression", "zstd").parquet(path)
        finally:
            spark.conf.set(FREE_SHUFFLES, before)
        return spark.read.schema(rows.schema).parquet(path)

    chunks = stored(docs.select(F.col("doc_id").cast("long"), training.alias("training"), F.col(text).cast("binary"))
                    .mapInArrow(encode_texts, CHUNKS), "encoded-texts")
    tokens, size = chunks.agg(F.coalesce(F.sum("trained"), F.lit(0)),
                              F.coalesce(F.sum(F.octet_length("ids") / 4), F.lit(0)).cast("long")).first()
    ranges = max(LEAST_RANGES, -(-size // RANGE_TOKENS))
    counted = [stored(chunks.select("chunk", "training", "lengths", "words", "ids")
                      .mapInArrow(count_keys(ranges, part), COUNTS)
                      .groupBy("range").applyInArrow(add_up, ANSWERS), "corpus-counts") for part in range(RANGE_PARTS)]
    answers = reduce(DataFrame.unionByName, counted)
    words = answers.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    scores = (chunks.drop("training", "trained").groupBy("chunk")
              .cogroup(answers.drop("words").groupBy("chunk"))
              .applyInArrow(score_chunks(tokens, words, ranges), SCORES))
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
