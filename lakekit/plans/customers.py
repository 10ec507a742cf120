"""What the shop keeps about its customers: a view for everyone, and erasure on request."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions.scalar import json_field, parse_json
from lakekit.plans.shop import SPLIT_CUTOFF
from lakekit.session import ensure_utc, job, work_dir
from lakekit.sources.tables import SHOP_EVENT_PAYLOAD, read_table

CUSTOMER_VIEW = """
SELECT user_id, count(*) AS orders, sum(purchase_revenue_in_usd) AS revenue,
       timestamp_micros(min(transaction_timestamp)) AS first_order,
       timestamp_micros(max(transaction_timestamp)) AS last_order
FROM (SELECT DISTINCT order_id, user_id, purchase_revenue_in_usd, transaction_timestamp FROM {table})
GROUP BY user_id
"""

CUSTOMER_VIEW_SQL = CUSTOMER_VIEW.format(table="shop_orders").replace("timestamp_micros", "make_timestamp")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Makes a view that all sessions of the catalog can read; it stores its query and no rows."""
    spark.sql(f"CREATE VIEW {name} AS {query}")


@job
def customer_view(spark: SparkSession, root: str, cutoff: dt.datetime = SPLIT_CUTOFF, database: str | None = None) -> DataFrame:
    """Each customer's orders and revenue, from a permanent view over the stored orders.

    The view is published when the orders before ``cutoff`` are stored.  The others are appended
    later, and another session reads the view with all of them."""
    database = database or f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{work_dir(spark, database)}'")
    orders = read_table(spark, root, "shop_orders")
    early = F.timestamp_micros("transaction_timestamp") < F.lit(cutoff)
    orders.where(early).write.saveAsTable(f"{database}.orders")
    publish_view(spark, f"{database}.customers", CUSTOMER_VIEW.format(table=f"{database}.orders"))
    orders.where(~early).write.mode("append").saveAsTable(f"{database}.orders")
    other = spark.newSession()
    ensure_utc(other)
    return other.table(f"{database}.customers")


def mark_listed(rows: DataFrame, ids: DataFrame, places: list[Column]) -> DataFrame:
    """Adds ``erased``: whether any of the ``places`` of a row holds one of the distinct ``ids``."""
    found = F.lit(False)
    for i, place in enumerate(places):
        listed = ids.select(F.col("user_id").alias(f"listed_{i}"))
        rows = rows.withColumn(f"place_{i}", place).join(listed, F.col(f"place_{i}") == F.col(f"listed_{i}"), "left")
        found = found | F.col(f"listed_{i}").isNotNull()
    return rows.withColumn("erased", found).drop(*[f"{kind}_{i}" for i in range(len(places)) for kind in ("place", "listed")])


def store_without(spark: SparkSession, rows: DataFrame, ids: DataFrame, places: list[Column]) -> tuple[DataFrame, int, int]:
    """Stores a table without the rows that hold a listed id; returns it with the rows kept and removed.

    The rows to erase are first set apart in a folder of their own, counted, and deleted with it.
    No file with such a row is left, and a failure before that loses nothing."""
    path = work_dir(spark, "erasure")
    marked = mark_listed(rows, ids, places)
    marked.write.partitionBy("erased").parquet(path)
    stored = lambda: spark.read.schema(marked.schema).parquet(path)
    counts = {r.erased: r["count"] for r in stored().groupBy("erased").count().collect()}
    apart = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/erased=true")
    apart.getFileSystem(spark._jsc.hadoopConfiguration()).delete(apart, True)
    kept = stored().drop("erased")
    if not mark_listed(kept, ids, places).where("erased").isEmpty():
        raise RuntimeError("a listed id is still stored")
    return kept, counts.get(False, 0), counts.get(True, 0)


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The shop's tables, stored anew without the users that ``requests`` lists, and the account of it.

    ``tables`` has ``shop_users``, ``shop_orders`` and ``shop_event_log``; an event is a user's if its
    key or its payload names them.  Ids are compared exactly, and rows without an id stay.  The
    account has ``table_name``, ``rows_before``, ``rows_removed`` and ``rows_left``."""
    path = work_dir(spark, "erasure-requests")
    requests.select("user_id").where("user_id is not null").distinct().write.parquet(path)
    ids = spark.read.schema("user_id string").parquet(path)
    payload = parse_json(F.col("value").cast("string"), T.StructType([SHOP_EVENT_PAYLOAD["user_id"]]))
    places = {"shop_users": [F.col("user_id")], "shop_orders": [F.col("user_id")],
              "shop_event_log": [F.col("key").cast("string"), json_field(payload, "user_id")]}
    stored, account = {}, []
    for name, rows in tables.items():
        stored[name], left, removed = store_without(spark, rows, ids, places[name])
        account.append((name, left + removed, removed, left))
    return stored, spark.createDataFrame(
        account, "table_name string, rows_before long, rows_removed long, rows_left long")
