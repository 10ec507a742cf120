"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, whole, and its result is
written as Parquet before the next one reads it:

1. ``language_id``: drops documents without letters or without a clear language;
2. ``near_duplicates``: keeps one document of each group of near copies;
3. ``decontamination``: drops documents that contain a benchmark passage;
4. ``packing``: tokenises the rest and packs it into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakekit.llm import decontamination, languages, near_duplicates, packing
from lakekit.llm.batches import small_batches
from lakekit.llm.queries import tokenizer_file
from lakekit.session import work_dir
from lakekit.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters and a clear language, by a model of the labelled ones."""
    with small_batches(spark):
        model = languages.train(docs)
    return languages.with_known_language(spark, docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the least doc_id."""
    return near_duplicates.without_near_duplicates(spark, docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark table."""
    return decontamination.without_benchmark(spark, docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, with their token ids, in sequences of at most 2048 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    base = work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(base, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
