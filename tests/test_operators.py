"""Generic operators on small rows built here (nulls, ties, repeats included)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakekit.functions import scalar
from lakekit.operators import clean, nested, relational


def test_coerce_with_sentinel(spark):
    # Made up for the test: text numbers with an 'NA' sentinel and junk.
    df = spark.createDataFrame([("1",), ("NA",), ("x",), (None,), ("28.5",)], "budget string")
    out = clean.coerce_columns(df, {"budget": "int"}, {"budget": 0})
    assert [r[0] for r in out.collect()] == [1, 0, None, None, None]


def test_consolidate_prefers_non_null_values(spark):
    df = spark.createDataFrame([("u1", None, 5), ("u1", "a@x", None), (None, "b@x", 1)], "id string, email string, n int")
    out = {r["id"]: (r["email"], r["n"]) for r in clean.consolidate_by_key(df, ["id"]).collect()}
    assert out == {"u1": ("a@x", 5)}


def test_dedupe_by_key_with_order(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("j", 2, "only")], "k string, v int, s string")
    out = {r["k"]: r["s"] for r in clean.dedupe_by_key(df, ["k"], order=F.col("v")).collect()}
    assert out == {"k": "new", "j": "only"}


def test_filter_at_minimum_keeps_ties(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("a", 2.0), ("b", 5.0)], "g string, c double")
    per_group = sorted(tuple(r) for r in relational.filter_at_minimum(df, "c", by=["g"]).collect())
    assert per_group == [("a", 1.0), ("a", 1.0), ("b", 5.0)]
    overall = relational.filter_at_minimum(df, "c").count()
    assert overall == 2


def test_price_label_column(spark):
    df = spark.createDataFrame([("Large Oak Sofa", 999), ("Lamp", 5), (None, 3)], "name string, price int")
    got = [r[0] for r in df.select(scalar.format_price_label("name", "price")).collect()]
    assert got == ["Large Oak Sofa: now $799", "Lamp: now $4", None]


def test_nested_field_paths(spark):
    df = spark.createDataFrame([({"a": {"b": 1}}, [{"x": 1}, {"x": 2}], {"k": "v"})],
                               "s struct<a: struct<b: int>>, arr array<struct<x: int>>, m map<string,string>")
    r = df.select(nested.nested_field("s", "a.b"), nested.nested_field("arr", "x"),
                  nested.nested_field("m", "[k]"), nested.nested_field("m", "[missing]")).first()
    assert tuple(r) == (1, [1, 2], "v", None)


def test_join_variants_refuse_cross(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    assert relational.join_variants(a, b, "k", "full").count() == 3
    assert relational.join_variants(a, b, "k", "left_anti").count() == 1
    with pytest.raises(ValueError):
        relational.join_variants(a, b, "k", "cross")


def test_top_k_ranks_with_tie_break(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 9.0), (3, 9.0), (4, None)], "id int, v double")
    out = relational.top_k(df.where(F.col("v").isNotNull()), [F.col("v").desc(), F.col("id")], 2).collect()
    assert [(r["rank"], r["id"]) for r in out] == [(1, 2), (2, 3)]


def test_explode_items_skips_small_and_empty(spark):
    df = spark.createDataFrame([(1, [1, 2]), (2, []), (3, None), (4, [7])], "id int, a array<int>")
    got = sorted((r["id"], r["item"]) for r in nested.explode_items(df, "a", min_size=2).collect())
    assert got == [(1, 1), (1, 2)]


def test_null_profile_counts(spark):
    df = spark.createDataFrame([(None, None), ("a", None), (None, None)], "x string, y string")
    got = {r["column_name"]: (r["total_rows"], r["non_null"], r["null_count"]) for r in clean.null_profile(df).collect()}
    assert got == {"x": (3, 1, 2), "y": (3, 0, 3)}
