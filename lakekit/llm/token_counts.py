"""Exact token counts of whole texts without encoding every word again.

A sentencepiece BPE model whose pieces never continue across a space or a line
break encodes each run "spaces + word" on its own.  The number of tokens of a
text is then the sum of the lengths of its runs.  Lengths come from two tiers:

* a table of frequent runs, sent once to every worker.  A BPE vocabulary is a
  ranking of the most frequent pieces of text, so the table is made from it: it
  is bounded by the vocabulary and needs no pass over the corpus;
* a bounded cache in each worker for the runs that the table lacks, each encoded
  once by the tokenizer.

No run is shuffled, and a lost task is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE_MARK = "▁"
CACHED_RUNS = 400_000
CACHED_LENGTH = 64

_RUN = re.compile(r" *[^ \n]+| +|\n")


class RunLengths(dict):
    """Token counts by run: the frequent ones given, others encoded when first seen."""

    def __init__(self, frequent: dict[str, int], encode: Callable, capacity: int = CACHED_RUNS):
        super().__init__(frequent)
        self._frequent, self._encode = frequent, encode
        self._capacity = capacity + len(frequent)
        self._break_length = len(encode("\n"))

    def __missing__(self, run: str) -> int:
        # The leading line break keeps the model's own start-of-text space apart.
        length = len(self._encode("\n" + run)) - self._break_length
        if len(run) <= CACHED_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
                self.update(self._frequent)
            self[run] = length
        return length

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        runs = _RUN.findall(" " + text.replace(SPACE_MARK, " "))
        return sum(map(self.__getitem__, runs))


def has_separate_runs(processor) -> bool:
    """Whether the model encodes each run of spaces and a word on its own."""
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        if SPACE_MARK in piece.lstrip(SPACE_MARK) or ("\n" in piece and piece != "\n"):
            return False
    # Also no normalisation of spaces: each one must show up in the result.
    return processor.encode(" a  b\n ", out_type=str)[0].startswith(SPACE_MARK) and \
        processor.decode(processor.encode("a  b\n c ")) == "a  b\n c "


def frequent_runs(processor) -> dict[str, int]:
    """The length of every vocabulary piece taken as a run of a text."""
    lengths = RunLengths({}, processor.encode)
    pieces = (processor.id_to_piece(i).replace(SPACE_MARK, " ")
              for i in range(processor.get_piece_size())
              if not processor.is_byte(i) and not processor.is_control(i))
    return {run: lengths[run] for run in pieces if _RUN.fullmatch(run)}


def token_count(spark: SparkSession, text: Column, model_path: str) -> Column:
    """The number of tokens of each whole text under a sentencepiece model.

    Equals the length of the library's own encoding without begin or end tokens.
    A null or empty text has 0 tokens.  Texts of any length are counted whole.
    A model whose pieces cross spaces is applied to whole texts instead of runs.
    """
    import sentencepiece

    with open(model_path, "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    frequent = frequent_runs(processor) if has_separate_runs(processor) else None
    shared = spark.sparkContext.broadcast((model, frequent))

    def counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        model, frequent = shared.value
        encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        if frequent is None:
            count = lambda text: len(encode(text)) if text else 0
        else:
            count = RunLengths(frequent, encode).count
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return F.arrow_udf(counts, "long")(text)


def with_token_counts(spark: SparkSession, docs: DataFrame, model_path: str,
                      text: str = "text", limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of its text column.

    Every row is kept, repeated ones too; existing columns of these names are
    replaced.  A null text counts as an empty one.
    """
    return (docs
            .withColumn("n_tokens", token_count(spark, F.col(text), model_path))
            .withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
