"""Packing: every id lies in one piece, sequences have no gaps and hardly any padding."""

import gc
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakekit.llm import packing, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_layout(pieces, capacity):
    """Pieces are (document, start, length, sequence, offset)."""
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for document, start, length, sequence, offset in pieces:
        assert length > 0
        by_document[document].append((start, length))
        by_sequence[sequence].append((offset, length))
    for spans in (*by_document.values(), *by_sequence.values()):
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
    assert all(sum(n for _, n in spans) <= capacity for spans in by_sequence.values())
    return {d: sum(n for _, n in s) for d, s in by_document.items()}, len(by_sequence)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=60))
def test_pack_keeps_all_tokens_in_the_fewest_sequences(lengths):
    totals, sequences = check_layout(packing.pack(lengths, 16), 16)
    assert totals == dict(enumerate(lengths))
    assert sequences == -(-sum(lengths) // 16)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 63), min_size=1, max_size=300))
def test_each_document_goes_to_the_cheapest_sequence_with_room(lengths):
    """It is cut only while no open sequence has room for all of it."""
    pieces = packing.pack(lengths, 64)
    room, cost = dict.fromkeys((p.sequence for p in pieces), 64), defaultdict(float)
    for p in pieces:
        left = lengths[p.document] - p.start
        fitting = [(cost[s], s) for s, free in room.items() if free >= left]
        assert p.sequence == min(fitting)[1] if fitting else p.length < left
        room[p.sequence] -= p.length
        cost[p.sequence] += packing.piece_cost(p.length)


def test_costs_are_balanced():
    pieces = packing.pack([9] * 4 + [1] * 28, 16)
    cost = defaultdict(float)
    for piece in pieces:
        cost[piece.sequence] += packing.piece_cost(piece.length)
    assert max(cost.values()) - min(cost.values()) < 1


def test_ids_are_the_tokenizers(spark, documents, odd_rows):
    rows = [(i, text) for i, (_, text) in enumerate(odd_rows)]
    tokenizer = Tokenizer.from_file(PATH)
    out = packing.pack_documents(spark, documents(rows).withColumnRenamed("source", "start"), PATH,
                                 window_tokens=500).collect()
    check_layout([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in out], 2048)
    ids = defaultdict(bytes)
    for r in sorted(out, key=lambda r: (r.doc_id, r.start)):
        ids[r.doc_id] += bytes(r.ids)
        assert len(r.ids) == 4 * r.length
    for i, text in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert ids[i] == np.array(want, "<u4").tobytes()


def test_all_documents(spark, sf01):
    tokenizer = Tokenizer.from_file(PATH)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    out = queries.document_packing(spark, sf01).collect()
    totals, sequences = check_layout(
        [(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in out], 2048)
    assert totals.keys() == texts.keys()
    assert sequences * 2048 < 1.02 * sum(totals.values())
    for r in out[::7]:
        ids = tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def test_empty_table(spark, documents):
    assert packing.pack_documents(spark, documents([]), PATH).count() == 0


def test_workers_let_go_of_the_words_they_met(spark, documents, odd_rows):
    assert packing.pack_documents(spark, documents(odd_rows), PATH).count() > 0

    def kept(batches):
        gc.collect()
        found = sum(type(x).__name__ == "WordIds" for x in gc.get_objects())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([found] * len(batch), pa.int64())], ["kept"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    assert {row.kept for row in spark.range(0, tasks, 1, tasks).mapInArrow(kept, "kept long").collect()} == {0}
