"""Clickstream jobs that parse only the fields they need equal the same
computations over fully decoded records; plus brute-force checks in Python."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakekit.functions.scalar import utc_date
from lakekit.operators.compare import multiset_equal
from lakekit.plans import shop


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, sf01, odd):
    return sf01 if request.param == "sf0.01" else odd


def decoded(spark, root):
    return shop.decode_shop_events(spark.read.parquet(f"{root}/shop_event_log.parquet"), provenance=False)


def test_event_pivot_matches_decoded(spark, root):
    assert multiset_equal(shop.user_event_pivot(spark, root), shop.user_event_pivot_of(decoded(spark, root)))


def test_daily_revenue_matches_decoded(spark, root):
    d = decoded(spark, root).where((F.col("event_name") == "order_placed") & F.col("event_timestamp").isNotNull())
    d = shop.decoded_unique(d, "event_timestamp", "traffic_source", "ecommerce", "user_id")
    want = d.groupBy(utc_date(F.timestamp_micros("event_timestamp")).alias("day"), "traffic_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"))
    assert multiset_equal(shop.daily_revenue(spark, root), want)


def test_approx_users_within_bound(spark, root):
    got = {r["day"]: r for r in shop.daily_unique_users_approx(spark, root).collect()}
    d = decoded(spark, root).where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    exact = d.groupBy(utc_date(F.timestamp_micros("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["day"]]
        assert g["events"] == r["events"]
        assert abs(g["approx_users"] - r["users"]) <= 0.05 * r["users"]


def test_damaged_records_match_python(spark, odd):
    log = spark.read.parquet(f"{odd}/shop_event_log.parquet")
    got = shop.damaged_records(log).count()
    want = 0
    for r in log.select(F.col("value").cast("string").alias("v")).collect():
        try:
            ok = isinstance(json.loads(r["v"]), dict)
        except (TypeError, ValueError):
            ok = False
        want += 0 if ok else 1
    assert got == want
