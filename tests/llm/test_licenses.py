"""Licence notices: alignment laws, changed words, repeats, and all documents."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakekit.llm import licenses, queries

WORDS = st.lists(st.sampled_from("a b c d e f g".split()), max_size=12)


@given(WORDS, WORDS)
def test_alignment_pairs_equal_words_in_order(a, b):
    pairs = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(x < y and p < q for (x, p), (y, q) in zip(pairs, pairs[1:]))
    assert len(licenses.align(a, a)) == len(a)


def test_changed_words_repeats_and_odd_rows(spark, documents, odd_rows):
    grant = licenses.NOTICES["MIT"][1].replace("associated", "related")
    text = f"code under the license. {grant}. more text. Licensed under CC BY-NC 4.0. x Licensed under CC BY-NC 3.0."
    docs = documents([*odd_rows, (20, text), (21, "released under the BSD License")])
    out = docs.select("doc_id", F.inline(licenses.license_notices(F.col("text")))).collect()
    assert [(r.doc_id, r.license) for r in out] == [(20, "MIT"), (20, "CC-BY-NC"), (20, "CC-BY-NC")]
    assert 0.9 < out[0].coverage < 1 and out[0].start == 4 and out[1].coverage == 1
    assert documents([]).select(licenses.license_notices(F.col("text"))).count() == 0


def test_all_documents(spark, sf01):
    notice = re.compile("MIT License|Apache License|GNU General Public|CC BY-NC")
    want = sorted(r.doc_id for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()
                  for _ in notice.findall(r.text or ""))
    assert sorted(r.doc_id for r in queries.document_licenses(spark, sf01).collect()) == want
