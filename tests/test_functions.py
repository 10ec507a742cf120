"""Column helpers and UDFs on small hand-made rows, including nulls and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import scalar, udfs


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"v {ddl}")


def test_mask_keep_last(spark):
    df = one_col(spark, ["12345678", "ab", "a", "", None, "çé€12"], "string")
    got = [r[0] for r in df.select(scalar.mask_keep_last("v")).collect()]
    assert got == ["******78", "ab", "a", "", None, "***12"]
    fixed = [r[0] for r in df.select(scalar.mask_keep_last("v", 2, width=6)).collect()]
    assert fixed == ["******78", "ab", "a", "", None, "******12"]


def test_extract_after_first_at(spark):
    df = one_col(spark, ["a@b.com", "x@y@z", "no-at", None, " A@ B.Com "], "string")
    got = [r[0] for r in df.select(scalar.extract_after("v", "@")).collect()]
    assert got == ["b.com", "y@z", "", None, " B.Com "]


def test_to_minor_units_truncates(spark):
    df = one_col(spark, [0.29, 1.005, -0.29, None], "double")
    got = [r[0] for r in df.select(scalar.to_minor_units("v")).collect()]
    assert got == [28, 100, -28, None]


def test_is_json_object(spark):
    # Made up for the test: complete, truncated and non-object JSON texts.
    good = ['{"a": 1}', ' {"a": {"b": [1, 2]}}', '{"a": 1, "a": 1}', '{"a": 1}\n', '{"a": "},{"}']
    bad = ['{"a": 1', "[1, 2]", "42", "", " ", None, "null", '{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}}', "{'a': 1}",
           '{"a":1},"b":2', '{"a":1},"value":{"a":9}', '{"a":1},"record":[{"a":9}', '{"a":1},{"a":2}', '{"a":1},', '{"a":1,}',
           '{"a":1}]', '[{"a":1}]', '{"a":NaN}', ',{"a":1}', "}", "{"]
    df = one_col(spark, good + bad, "string")
    got = [r[0] for r in df.select(scalar.is_json_object("v")).collect()]
    assert got == [True] * len(good) + [False] * len(bad)
    schema = T.StructType([T.StructField("a", T.StringType())])
    fields = df.select(scalar.parse_json("v", schema).alias("p")).select(scalar.json_field("p", "a"))
    assert [r[0] is not None for r in fields.collect()] == got  # decoded or quarantined, never both


def test_mistyped_json_fields_only_null_themselves(spark):
    schema = T.StructType.fromDDL("a string, n long, o struct<x: long, y: string>, l array<struct<z: double, w: string>>")
    text = '{"a": "t", "n": "no", "o": {"x": "no", "y": "u"}, "l": [{"z": 1.5, "w": "v"}]}'
    r = one_col(spark, [text, '{"n": 3}'], "string").select(scalar.parse_json("v", schema).alias("p")).select(
        *[scalar.json_field("p", name).alias(name) for name in schema.names], scalar.json_field("p", "o", "y").alias("y")).collect()
    assert (r[0].a, r[0].n, r[0].o.x, r[0].y, r[0].l[0].z, r[1].n) == ("t", None, None, "u", 1.5, 3)


def test_utc_date_and_hour_ignore_session_zone(spark):
    ts = dt.datetime(2026, 3, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(scalar.utc_date("t").alias("d"), scalar.utc_hour("t").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r["d"] == dt.date(2026, 3, 2) and r["h"] == 23


def test_first_initial_row_and_batch(spark):
    values = ["alice@x", " bob@x", "", None, "ñandu@x"]
    df = one_col(spark, values, "string")
    row = udfs.udf_python(None, udfs.first_initial, "string")
    batch = udfs.udf_pandas(None, udfs.first_initial_series, "string")
    got = df.select(row("v").alias("a"), batch("v").alias("b")).collect()
    assert [r["a"] for r in got] == ["A", " ", None, None, "Ñ"]
    assert [r["b"] for r in got] == ["A", " ", None, None, "Ñ"]


def test_sql_function_truncates_argument(spark):
    udfs.udf_sql(spark, "times_two_int", [("x", "INT")], "INT", "x * 2")
    assert spark.sql("SELECT times_two_int(2.9D)").first()[0] == 4


def test_case_function_first_match(spark):
    udfs.udf_sql_case(spark, "size_word", ("n", "INT"), [("n > 10", "'big'"), ("n > 5", "'mid'")], "'small'")
    got = [r[0] for r in spark.sql("SELECT size_word(x) FROM VALUES (11), (6), (1), (NULL) AS t(x)").collect()]
    assert got == ["big", "mid", "small", "small"]


def test_json_path(spark):
    df = one_col(spark, ['{"a": {"b": "x"}}', "not json", None], "string")
    got = [r[0] for r in df.select(scalar.json_path("v", "a:b")).collect()]
    assert got == ["x", None, None]


def test_epoch_units(spark):
    df = spark.createDataFrame([(1_700_000_000_123_456,)], "v long")
    r = df.select(scalar.epoch_to_time("v", "micros").alias("t"),
                  scalar.epoch_to_time(F.col("v") * 1000, "nanos").alias("n")).first()
    assert r["t"] == r["n"]


def test_date_dimension(spark):
    from lakekit.operators.calendar import date_dimension
    rows = {r.day: r for r in date_dimension(spark, dt.date(2020, 12, 28), dt.date(2023, 1, 4)).collect()}
    assert len(rows) == 738
    for day, r in rows.items():
        year, week, weekday = day.isocalendar()
        assert (r.week_label, r.weekday) == (f"{year}-W{week:02d}", weekday)
        assert r.week == day - dt.timedelta(days=weekday - 1) and r.month == day.replace(day=1)
        assert r.is_weekend == (weekday > 5) and r.quarter == (day.month + 2) // 3



def test_parse_time_parts_and_shift(spark):
    df = one_col(spark, ["2026-03-02T23:10:00Z", "garbage", None], "string")
    parts = scalar.parse_time_parts("v")
    got = df.select(parts["date"].alias("d"), parts["hour"].alias("h")).collect()
    assert [(r["d"], r["h"]) for r in got] == [(dt.date(2026, 3, 2), 23), (None, None), (None, None)]
    d = spark.createDataFrame([(dt.date(2026, 1, 31),)], "d date")
    assert d.select(scalar.shift_date("d", months=1)).first()[0] == dt.date(2026, 2, 28)
