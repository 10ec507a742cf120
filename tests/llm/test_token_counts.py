"""Token counts against the tokenizer's own encoding of whole texts."""

import os

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakekit.llm import queries, token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PROCESSOR = sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_counts_equal_whole_text_encoding(spark, documents, odd_rows):
    docs = documents(odd_rows).withColumnRenamed("source", "n_tokens")
    out = token_counts.with_token_counts(spark, docs, MODEL, limit=100).collect()
    assert len(out) == len(odd_rows)
    for row in out:
        text = row["text"] or ""
        assert row["n_tokens"] == len(PROCESSOR.encode(text))
        assert row["n_bytes"] == len(text.encode())
        assert row["over_limit"] == (row["n_tokens"] > 100)


def test_empty_table(spark, documents):
    assert token_counts.with_token_counts(spark, documents([]), MODEL).count() == 0


def test_all_documents(spark, sf01):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    for row in queries.document_token_counts(spark, sf01).collect():
        assert row["n_tokens"] == len(PROCESSOR.encode(texts[row["doc_id"]] or ""))


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \n\t▁ab.1é漢\x00<s>/' ")), max_size=30))
def test_runs_add_up_with_a_full_cache(text):
    lengths = token_counts.RunLengths({" a": 1}, PROCESSOR.encode, capacity=2)
    assert lengths.count(text) == len(PROCESSOR.encode(text))
