"""Small document tables with odd rows, built by the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) rows; other columns are null."""
    def build(rows):
        return spark.createDataFrame([(i, text, None, None, None) for i, text in rows], DOCS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: nulls, blanks, other scripts, marks, repeats, a long one."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "the  cat\n\n sat <s> on ▁the▁ mat "),
            (5, "the  cat\n\n sat <s> on ▁the▁ mat "), (None, "no id here at all"), (6, "Ünïcödé ΣΑΣ é x\x00y"),
            (7, "<|endoftext|> it's 2024 <|ENDOFTEXT|>"), (8, "word " * 30_000), (9, "x" * 5_000),
            (10, "a\u0085b\x1cc d ﬁ 漢字かな 😀😀")]
