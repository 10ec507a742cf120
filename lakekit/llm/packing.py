"""Cost-balanced packing of tokenised documents into fixed-length training sequences.

Attention within a packed sequence stays inside each document, so a piece of n
tokens costs about ``LINEAR * n + QUADRATIC * n * n``.  Documents are placed in
descending length, each into the cheapest open sequence that has room for it.
The number of sequences is the least that holds all tokens; what fits nowhere
whole fills the emptiest one, and its rest is placed as a shorter document, so hardly any padding stays.

A task packs its own documents, a bounded window of tokens at a time: nothing is
shuffled, and memory does not grow with the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
END_ID = 1
WINDOW_TOKENS = 1 << 22
LINEAR, QUADRATIC = 1.0, 1.0 / 4096
CACHED_WORDS = 1_600_000
GROUPED_WORDS = 200_000
ID_BYTES = 4

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def piece_cost(length: int) -> float:
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[Piece]:
    """Places documents of the given lengths into sequences of ``capacity`` tokens.

    Every token lies in exactly one piece; offsets in a sequence have no gaps.
    The sequences are as few as the total allows.  Equal lengths keep their order.
    """
    pieces, tails, sequence = [], [], 0
    for document, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            pieces.append(Piece(document, start, capacity, sequence, 0))
            sequence += 1
        if length > whole:
            tails.append((whole - length, document, whole))
    open_count = -(sum(tail[0] for tail in tails) // capacity)
    # (cost, sequence, tokens in it), the cheapest first; and those too full for the document at hand, the emptiest first.
    queue, full = [(0.0, sequence + i, 0) for i in range(open_count)], []
    heapq.heapify(tails)
    while tails:
        negative, document, start = heapq.heappop(tails)
        left = -negative
        while full and capacity - full[0][0] >= left:
            used, target, cost = heapq.heappop(full)
            heapq.heappush(queue, (cost, target, used))
        while queue and capacity - queue[0][2] < left:
            cost, target, used = heapq.heappop(queue)
            heapq.heappush(full, (used, target, cost))
        if queue:
            cost, target, used = heapq.heappop(queue)
        else:
            used, target, cost = heapq.heappop(full)
        taken = min(left, capacity - used)
        pieces.append(Piece(document, start, taken, target, used))
        if taken < left:
            heapq.heappush(tails, (taken - left, document, start + taken))
        if used + taken < capacity:
            heapq.heappush(queue, (cost + piece_cost(taken), target, used + taken))
    return pieces


class WordIds(dict):
    """Token ids of words as little-endian 32-bit integers, kept while there is room."""

    def __init__(self, tokenizer, capacity: int = CACHED_WORDS):
        super().__init__()
        self._encode = lambda text: tokenizer.encode(text, add_special_tokens=False)
        self._capacity = capacity

    def __missing__(self, word: bytes) -> bytes:
        return id_bytes(self._encode(word.decode("utf-8")).ids)

    def learn(self, words: set[bytes]) -> None:
        """Encodes new words all at once; very long ones are left to be encoded when used.

        Words that differ only by A-Z or by a full stop or comma after letters are encoded once.
        """
        new = [word for word in words if len(word) <= 64 and word not in self]
        if len(self) + len(new) > self._capacity:
            self.clear()
            new = [word for word in words if len(word) <= 64]
        stems = [self.stem(word) for word in new]
        marks = {b",", b"."}
        self._encode_together([stem.decode("utf-8") for stem in marks.union(stems) if stem not in self])
        for word, stem in zip(new, stems):
            if word is not stem:
                ended = word[-1:] if len(stem) < len(word) else b""
                self[word] = self[stem] + self[ended] if ended else self[stem]

    @staticmethod
    def stem(word: bytes) -> bytes:
        if b"<|" in word:  # may be a special token, which is spelled exactly
            return word
        return (word[:-1] if word.endswith((b",", b".")) and word[:-1].isalpha() else word).lower()

    def _encode_together(self, words: list[str]) -> None:
        encoding = self._encode(" ".join(words))
        data = id_bytes(encoding.ids)
        begins = np.cumsum([0, *(len(word) + 1 for word in words)])
        firsts = np.searchsorted(np.array([start for start, _ in encoding.offsets], np.int64), begins) * ID_BYTES
        for word, first, last in zip(words, firsts.tolist(), firsts[1:].tolist()):
            self[word.encode("utf-8")] = data[first:last]

    def encode_all(self, texts: Iterator[bytes]) -> Iterator[bytes]:
        """The ids of each text, in groups small enough to be held as lists of words."""
        held, size = [], 0
        for text in texts:
            held.append(text.split())
            size += len(held[-1])
            if size >= GROUPED_WORDS:
                yield from self._group(held)
                held, size = [], 0
        yield from self._group(held)

    def _group(self, held: list[list[bytes]]) -> Iterator[bytes]:
        self.learn(set().union(*held))
        for words in held:
            yield b"".join(map(self.__getitem__, words))


def id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def text_encoder(tokenizer):
    """A function from many UTF-8 texts to the ids of each, by words if the tokenizer allows it."""
    ids = lambda text: id_bytes(tokenizer.encode(text.decode("utf-8"), add_special_tokens=False).ids)
    by_words = WordIds(tokenizer).encode_all
    probe = " One  two,\tthree's 45, -- x.\n\nÉtÉ! a.b, end. ".encode()
    return by_words if [ids(probe)] == list(by_words([probe])) else lambda texts: map(ids, texts)


class SharedEncoder:
    """The encoder of a tokenizer that is broadcast by its definition.

    A worker builds it once and keeps the words it has met from one task to the next.  All of it
    goes with the broadcast, as soon as the worker turns to other work.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def encode(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return text_encoder(tokenizer)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                   text: str = "text", capacity: int = SEQUENCE_TOKENS,
                   end_id: int = END_ID, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is just
    ``end_id``.  Returns a row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian 32-bit integers, ready to be written to
    a token file.  Repeated rows are packed each on their own; other columns are
    left out.  An empty table gives no pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(SharedEncoder(file.read()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                        ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64()), ("ids", pa.binary())])

    def packed(doc_ids: list, ids: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        lengths = [len(x) // ID_BYTES for x in ids]
        pieces = pack(lengths, capacity)
        pieces.sort(key=lambda p: (p.sequence, p.offset))
        rows = [[doc_ids[p.document] for p in pieces], [p.start for p in pieces],
                [p.length for p in pieces], [lengths[p.document] for p in pieces],
                [first + p.sequence for p in pieces], [p.offset for p in pieces],
                [ids[p.document][p.start * ID_BYTES:(p.start + p.length) * ID_BYTES]
                 for p in pieces]]
        columns = [pa.array(values, field.type) for values, field in zip(rows, schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema), first + pieces[-1].sequence + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        end = id_bytes([end_id])
        # Unique for each task's sequences, and the same when a task is run again.
        first = TaskContext.get().partitionId() << 32
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            texts = (value.as_py() or b"" for value in batch.column(1))
            for doc_id, found in zip(batch.column(0), encode(texts)):
                doc_ids.append(doc_id.as_py())
                ids.append(found + end)
                held += len(found) // ID_BYTES + 1
                if held >= window_tokens:
                    out, first = packed(doc_ids, ids, first)
                    yield out
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield packed(doc_ids, ids, first)[0]

    narrow = docs.select(F.col("doc_id").cast("long"), F.col(text).cast("binary"))
    return narrow.mapInArrow(run, PIECE_SCHEMA)
