"""Jobs over a folder of ``<table>.parquet`` files that apply the text operators to whole tables."""

from __future__ import annotations

import os
from base64 import b64encode
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm import (decontamination, divergence, fingerprints, html_text, language_model, languages, licenses,
                         near_duplicates, neighbours, packing, quality, shards, token_counts)
from lakekit.sources.tables import read_table

SHARD_COUNT = 8


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Size, token count and length flag of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(spark, docs, tokenizer_file("piece_bpe_32k.model", tokenizers))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_shards(spark: SparkSession, root: str, count: int = SHARD_COUNT) -> DataFrame:
    """A plan that puts all documents, in the order of their ids, into shards of equal bytes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    plan = shards.assign_shards(spark, docs, count, F.col("size"), ["doc_id", "text_crc32"])
    return plan.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_packing(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences, with checksums of their ids."""
    docs = read_table(spark, root, "documents")
    pieces = packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json", tokenizers))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    return near_duplicates.near_duplicates(spark, read_table(spark, root, "documents"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, tested against a half-replaced copy and a neighbour.

    The edited text keeps the first half of a document and continues with the start
    of the next one, so its likeness should lie well above that of the next document.
    """
    def sketched(text: str) -> tuple[str, np.ndarray]:
        return text, fingerprints.sketch_text(text)

    def compared(own: tuple[str, np.ndarray], after: tuple[str, np.ndarray]) -> tuple:
        text, sketch = own
        cut = len(text) // 2
        edited = text[:len(text) - cut] + after[0][:cut]
        changed = fingerprints.sketch_text(edited)
        printed = (b64encode(fingerprints.to_bytes(x)).decode() for x in (sketch, changed))
        return (len(text), sha256(edited.encode("utf-8")).hexdigest(), *printed,
                fingerprints.resemblance(sketch, changed), fingerprints.resemblance(sketch, after[1]))

    return neighbours.map_with_next(
        spark, read_table(spark, root, "documents"), sketched, compared,
        pa.schema([("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                   ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                   ("near_next", pa.float64())]))


def document_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and its number of equal words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(spark, F.col("text"), read_table(spark, root, "benchmark"))
    return docs.select("doc_id", F.inline(found))


def fold(doc_id: str, count: int) -> Column:
    """The fold of a document: the checksum of its id's digits, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % count


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two of three folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    found = languages.language(spark, F.col("text"), languages.train(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document, learned from nine of ten folds."""
    held_out = F.coalesce(fold("doc_id", 10) == 0, F.lit(False))
    scores = language_model.score_documents(spark, read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, root, "pages")
    return (pages.select("page_id", "url", html_text.article_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice found in a document, with its place and coverage."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", F.inline(licenses.license_notices(F.col("text"))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether it is usual for its language and source."""
    return quality.judge_quality(spark, read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
                                 ).select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the word use of each source differs from other sources of its language, over all documents."""
    return divergence.source_divergence(spark, read_table(spark, root, "documents"))
