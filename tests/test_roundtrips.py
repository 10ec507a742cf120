"""Sources and sinks write and read back the same rows, odd text included."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakekit.operators.compare import multiset_equal
from lakekit.plans import shop
from lakekit.session import work_dir
from lakekit.sources import files


def test_csv_round_trip_keeps_text_exactly(spark, odd):
    flat = shop.flatten_orders(spark.read.parquet(f"{odd}/shop_orders.parquet"))
    # Made up for the test: text with separators, quotes, newlines, spaces and empty strings.
    tricky = spark.createDataFrame(
        [(1, ' lead', 'a,b "q"\\nline', 1, 1, 1.5, 1, ''), (2, None, '', 2, 2, 0.1 + 0.2, 2, None)],
        flat.schema)
    src = flat.unionByName(tricky)
    path = work_dir(spark, "test-csv")
    files.write_csv(src, path)
    back = files.read_csv_exact(spark, path, shop.FLAT_ORDER_SCHEMA)
    assert multiset_equal(back, src)
    assert multiset_equal(shop.orders_csv_roundtrip(spark, odd), flat)


def test_jdbc_round_trip(spark, odd):
    flat = shop.flatten_orders(spark.read.parquet(f"{odd}/shop_orders.parquet"))
    assert multiset_equal(shop.orders_jdbc_copy(spark, odd), flat)


def test_external_table_sees_appended_files(spark, odd):
    r = shop.orders_external_refresh(spark, odd).first()
    assert r["rows_after"] == spark.read.parquet(f"{odd}/shop_orders.parquet").count() >= r["rows_before"]


def test_incremental_load_is_idempotent(spark, odd):
    out = shop.orders_incremental_load(spark, odd)
    assert out.count() == out.select("order_id").distinct().count()
    assert out.select("order_id").distinct().count() == \
        spark.read.parquet(f"{odd}/shop_orders.parquet").select("order_id").distinct().count()
    assert out.where(F.col("load_batch").isNotNull() & (F.col("load_batch") != 2)).count() == 0


def test_partitioned_parquet_and_codecs(spark, odd):
    df = spark.read.parquet(f"{odd}/orders.parquet")
    for codec in ("none", "gzip", "snappy"):
        path = work_dir(spark, f"test-{codec}")
        files.write_parquet(df, path, codec)
        assert multiset_equal(spark.read.parquet(path), df)
