"""Web-shop jobs: decoding broker records, cleaning users, reshaping events and
orders, SQL and Python functions, loads, exports and the end-to-end flow."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.functions import udfs
from lakekit.functions.scalar import (extract_after, is_json_object, json_field, parse_json, to_minor_units,
                                      utc_date)
from lakekit.operators import aggregate, changes, clean, nested, relational
from lakekit.operators.temporal import as_of_join
from lakekit.session import job, work_dir
from lakekit.sources import files
from lakekit.sources.tables import SHOP_EVENT_PAYLOAD, read_table, table_path
from lakekit.streaming import files as streams

EVENT_NAMES = (
    "home", "search", "product_view", "add_item", "remove_item", "cart", "checkout",
    "shipping_info", "payment_info", "order_placed", "review", "register", "login", "logout",
    "promo_view", "newsletter", "wishlist", "compare", "support_chat", "returns",
)
# Product categories: the part of an item id before its first '_'.
CATEGORIES = ("SOFA", "LAMP", "RUG", "DESK", "CHAIR", "SHELF")
PAYLOAD_COLUMNS = [f.name for f in SHOP_EVENT_PAYLOAD.fields]
SPLIT_CUTOFF = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


def _micros(ts: dt.datetime) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


# ------------------------------------------------------------------ operators

def decode_shop_events(log: DataFrame, provenance: bool = True) -> DataFrame:
    """Broker records to typed clickstream rows (one per record, repeats kept).

    Key and value become text; the payload is parsed once with the declared schema
    and flattened.  An unparseable value nulls every payload column but keeps the row.
    """
    base = log.select(
        F.col("key").cast("string").alias("key"), "offset", "partition",
        F.timestamp_millis(F.col("timestamp")).alias("broker_time"), "topic",
        parse_json(F.col("value").cast("string"), SHOP_EVENT_PAYLOAD).alias("_p"),
        *([F.col("_metadata.file_path").alias("source_file")] if provenance else []),
    )
    out = base.select("key", "offset", "partition", "broker_time", "topic",
                      *[json_field("_p", c).alias(c) for c in PAYLOAD_COLUMNS],
                      *(["source_file"] if provenance else []))
    if provenance:
        out = out.withColumn("ingested_at", F.current_timestamp())
    return out


def damaged_records(log: DataFrame) -> DataFrame:
    """Records whose value is not one complete JSON object, with the raw text."""
    text = F.col("value").cast("string")
    return log.where(~is_json_object(text)).select("partition", "offset", "timestamp",
                                                   text.alias("raw_text"))


def clean_users(users: DataFrame) -> DataFrame:
    """Drops rows without id, merges records per (user, first touch), adds readable
    first-touch date and time and the email domain."""
    merged = users.where(F.col("user_id").isNotNull()) \
        .groupBy("user_id", "user_first_touch_timestamp") \
        .agg(F.max("email").alias("email"), F.max("updated").alias("updated"))
    first_touch = F.timestamp_micros(F.col("user_first_touch_timestamp"))
    return merged.select(
        "user_id", "user_first_touch_timestamp", "email", "updated",
        first_touch.alias("first_touch"),
        F.date_format(first_touch, "MMM d, yyyy").alias("first_touch_date"),
        F.date_format(first_touch, "HH:mm:ss").alias("first_touch_time"),
        extract_after("email", "@").alias("email_domain"),
    )


def unique_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """Each distinct order id once.  Repeated rows are whole-row copies, so a
    hash ``distinct`` over the needed columns is enough (no sort, no ``first``)."""
    keep = ["order_id", *[c for c in cols if c != "order_id"]] if cols else orders.columns
    return orders.select(*keep).distinct()


def decoded_unique(decoded: DataFrame, *cols: str) -> DataFrame:
    """Each broker record (partition, offset) once, with the needed columns."""
    keep = ["partition", "offset", *[c for c in cols if c not in ("partition", "offset")]]
    return decoded.select(*keep).distinct()


# ------------------------------------------------------------------ jobs

def _log(spark, root):
    return read_table(spark, root, "shop_event_log")


def _decoded(spark, root, provenance=False):
    return decode_shop_events(_log(spark, root), provenance=provenance)


def payload_fields(log: DataFrame, fields: list[str], keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Broker records with only the named payload fields, parsed once.

    The parse runs inside a one-element ``inline`` generator, so a later filter on
    a payload field stays above it instead of being pushed down into a second
    parse of the same text.  Every record keeps its row (unparseable: nulls).
    """
    schema = T.StructType([SHOP_EVENT_PAYLOAD[f] for f in fields])
    parsed = log.select(*keep, F.inline(F.array(F.struct(
        parse_json(F.col("value").cast("string"), schema).alias("_p")))))
    return parsed.select(*keep, *[json_field("_p", f).alias(f) for f in fields])


@job
def events_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode broker records, write the decoded table and return it."""
    path = work_dir(spark, "shop-decoded")
    decode_shop_events(_log(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


@job
def events_damaged_records(spark: SparkSession, root: str) -> DataFrame:
    """Broker records whose payload is not a complete JSON object."""
    return damaged_records(_log(spark, root))


def json_kind(data_type: T.DataType) -> str:
    """How a JSON value of this type shows in :func:`schema_of_variant`; numbers with a point are DOUBLE."""
    if isinstance(data_type, T.StructType):
        fields = sorted(data_type.fields, key=lambda f: f.name)
        return f"OBJECT<{', '.join(f'{f.name}: {json_kind(f.dataType)}' for f in fields)}>"
    return data_type.simpleString().upper()


def has_types(text: Column, schema: T.StructType) -> Column:
    """Whether a JSON document has exactly the fields of ``schema``, with values that show their types.

    An array shows the type of its first element, and null stands for text."""
    document = F.try_parse_json(text)
    names = F.array_sort(F.json_object_keys(text))
    fits = names == F.array(*[F.lit(name) for name in sorted(schema.names)])
    for field in schema.fields:
        kind, place = field.dataType, f"$.{field.name}"
        if isinstance(kind, T.ArrayType):
            kind, place = kind.elementType, f"{place}[0]"
        found = F.schema_of_variant(F.try_variant_get(document, place, "variant"))
        found = F.regexp_replace(F.regexp_replace(found, r"DECIMAL\(\d+,\d+\)", "DOUBLE"), r"\bVOID\b", "STRING")
        fits = fits & (found == json_kind(kind))
    return F.coalesce(fits, F.lit(False))


def default_sample(log: DataFrame) -> str | None:
    """Value text of the first (partition, offset) record that shows the whole payload schema, if any does."""
    text = F.col("value").cast("string")
    whole = log.select("partition", "offset", text.alias("v")).where(
        is_json_object(F.col("v")) & has_types(F.col("v"), SHOP_EVENT_PAYLOAD))
    return whole.agg(F.min_by("v", F.struct("partition", "offset"))).first()[0]


@job
def events_infer_schema(spark: SparkSession, root: str, sample: str | None = None) -> DataFrame:
    """Parse payloads with the schema of one sample document.

    Without a sample, the first record that shows all declared fields and types is taken, or the
    declared schema itself if no record does."""
    log = _log(spark, root)
    sample = sample or default_sample(log)
    schema = (T._parse_datatype_string(nested.json_infer_schema(sample)) if sample else
              T.StructType(sorted(SHOP_EVENT_PAYLOAD.fields, key=lambda f: f.name)))
    parsed = log.select(parse_json(F.col("value").cast("string"), schema).alias("_p"))
    return parsed.select(*[json_field("_p", name).alias(name) for name in schema.names])


@job
def users_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean and merge user records; write and return the cleaned table."""
    path = work_dir(spark, "shop-users-clean")
    clean_users(read_table(spark, root, "shop_users")).write.parquet(path)
    return spark.read.parquet(path)


@job
def users_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the raw user table: rows, non-null and null counts."""
    return clean.null_profile(read_table(spark, root, "shop_users"))


@job
def users_checks(spark: SparkSession, root: str) -> DataFrame:
    """Key and email-ownership invariants of the cleaned users."""
    cleaned = clean_users(read_table(spark, root, "shop_users"))
    ids = clean.uniqueness_flag(cleaned, ["user_id"], "user_id_unique")
    emails = clean.dependency_flag(cleaned.where(F.col("user_id").isNotNull()), "email", "user_id",
                                   "email_single_user")
    # Two one-row results combined without a join.
    return ids.unionByName(emails, allowMissingColumns=True) \
        .agg(F.max("user_id_unique").alias("user_id_unique"), F.max("email_single_user").alias("email_single_user"))


@job
def users_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, distinct ids and distinct (id, email) pairs of raw users."""
    users = read_table(spark, root, "shop_users")
    return users.agg(
        F.count(F.lit(1)).alias("row_count"),
        clean.count_distinct_keys(users, users.columns).alias("distinct_rows"),
        F.count_distinct("user_id").alias("distinct_user_ids"),
        clean.count_distinct_keys(users, ["user_id", "email"]).alias("distinct_pairs"),
    )


@job
def cart_history(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the sorted sets of event names and of item ids in their events."""
    d = payload_fields(_log(spark, root), ["user_id", "event_name", "items"]).where(F.col("user_id").isNotNull())
    return aggregate.collect_history(d, "user_id", "event_name", "items", "item_id",
                                     "event_history", "cart_history")


def user_event_pivot_of(decoded: DataFrame) -> DataFrame:
    d = decoded_unique(decoded.where(F.col("user_id").isNotNull()), "user_id", "event_name")
    return aggregate.pivot_count(d.select("user_id", "event_name"), ["user_id"], "event_name", EVENT_NAMES)


@job
def user_event_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Per user, one count column per event name (null when none)."""
    return user_event_pivot_of(payload_fields(_log(spark, root), ["user_id", "event_name"]))


def _orders(spark, root, *cols):
    return unique_orders(read_table(spark, root, "shop_orders"), *cols)


def _catalog(spark, root):
    return read_table(spark, root, "product_catalog")


@job
def order_lines_enriched(spark: SparkSession, root: str, min_items: int = 1) -> DataFrame:
    """Order item lines with the catalog name and list price of each item."""
    lines = nested.explode_items(_orders(spark, root, "user_id", "transaction_timestamp", "items"),
                                 "items", "item", min_items)
    cat = _catalog(spark, root).select(F.col("item_id").alias("_cid"), F.col("name").alias("catalog_name"),
                                       F.col("price").alias("catalog_price"))
    return lines.join(cat, F.col("item.item_id") == F.col("_cid"), "inner").select(
        "order_id", "user_id", "transaction_timestamp", F.col("item.item_id").alias("item_id"),
        F.col("item.quantity").alias("quantity"), F.col("item.item_revenue_in_usd").alias("item_revenue_in_usd"),
        F.col("item.coupon").alias("coupon"), "catalog_name", "catalog_price")


@job
def order_item_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per order, one quantity column per catalog item id."""
    # The catalog is a small fixed dimension; its ids (in catalog order) become columns.
    return order_item_quantities(read_table(spark, root, "shop_orders"), catalog_ids(_catalog(spark, root)))


def _category_is(category: str):
    return lambda item: F.substring_index(item["item_id"], "_", 1) == F.lit(category)


@job
def order_category_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per order, whether it holds any item of each product category."""
    flags = nested.array_flags("items", {
        f"has_{c.lower()}": _category_is(c) for c in CATEGORIES})
    return _orders(spark, root, "items").select("order_id", *[e.alias(n) for n, e in flags.items()])


@job
def order_item_cents(spark: SparkSession, root: str, word: str = "Oak") -> DataFrame:
    """Per order, revenue in whole cents of the items whose name contains ``word``."""
    o = _orders(spark, root, "items")
    kept = nested.array_filter(o, "items", lambda x: x["item_name"].contains(word), "_m")
    return kept.select("order_id", nested.array_transform(
        "_m", lambda x: to_minor_units(x["item_revenue_in_usd"])).alias("matched_cents"))


@job
def order_quantity_fold(spark: SparkSession, root: str) -> DataFrame:
    """Fold item arrays into totals and compare with the stated order totals."""
    o = _orders(spark, root, "items", "total_item_quantity", "purchase_revenue_in_usd")
    qty = nested.array_reduce("items", F.lit(0).cast("long"),
                              lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0).cast("long")))
    rev = nested.array_reduce("items", F.lit(0.0).cast("double"),
                              lambda acc, x: acc + F.coalesce(x["item_revenue_in_usd"], F.lit(0.0)),
                              lambda acc: F.round(acc, 2))
    return o.select("order_id", qty.alias("item_quantity_sum"), rev.alias("item_revenue_sum"),
                    "total_item_quantity", "purchase_revenue_in_usd") \
        .select("order_id", "item_quantity_sum", "item_revenue_sum",
                (F.col("item_quantity_sum") == F.col("total_item_quantity")).alias("quantity_matches"),
                (F.col("item_revenue_sum") == F.round("purchase_revenue_in_usd", 2)).alias("revenue_matches"))


def register_price_functions(spark: SparkSession) -> tuple[str, str]:
    """Persistent SQL functions: sale price (integer price times 0.8, halves away
    from zero) and the sale announcement built from it."""
    udfs.udf_sql(spark, "sale_price", [("price", "INT")], "BIGINT",
                 "CAST(round(price * 0.8BD, 0) AS BIGINT)")
    udfs.udf_sql(spark, "sale_label", [("name", "STRING"), ("price", "INT")], "STRING",
                 "concat(name, ': now $', CAST(sale_price(price) AS STRING))")
    return "sale_price", "sale_label"


@job
def price_labels(spark: SparkSession, root: str) -> DataFrame:
    """Sale announcement per catalog item through persistent SQL functions."""
    register_price_functions(spark)
    _catalog(spark, root).createOrReplaceTempView("_catalog_for_labels")
    return spark.sql("SELECT item_id, name, price, sale_price(price) AS sale_price, "
                     "sale_label(name, price) AS label FROM _catalog_for_labels")


def register_tier_function(spark: SparkSession, name: str = "item_tier") -> str:
    """First-match size-tier rules on the item id suffix, as a SQL function."""
    return udfs.udf_sql_case(spark, name, ("item_id", "STRING"), [
        ("endswith(item_id, '_L')", "'large'"),
        ("endswith(item_id, '_M')", "'standard'"),
        ("endswith(item_id, '_S')", "'compact'"),
    ], "'other'")


@job
def item_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Size tier of every catalog item from a SQL rule function."""
    fn = register_tier_function(spark)
    return _catalog(spark, root).select("item_id", "name", F.call_function(fn, F.col("item_id")).alias("tier"))


@job
def email_initial(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased first email character per cleaned user, by a row-at-a-time UDF."""
    initial = udfs.udf_python(spark, udfs.first_initial, "string", "email_initial_row")
    return clean_users(read_table(spark, root, "shop_users")).select(
        "user_id", "email", initial(F.col("email")).alias("initial"))


@job
def email_initial_vectorised(spark: SparkSession, root: str) -> DataFrame:
    """Same initials from an Arrow-batched pandas UDF, also registered for SQL."""
    initial = udfs.udf_pandas(spark, udfs.first_initial_series, "string", "email_initial")
    return clean_users(read_table(spark, root, "shop_users")).select(
        "user_id", "email", initial(F.col("email")).alias("initial"))


@job
def top_orders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue orders (a top-k report: the limit is the feature)."""
    o = _orders(spark, root, "user_id", "transaction_timestamp", "purchase_revenue_in_usd", "unique_items") \
        .where(F.col("purchase_revenue_in_usd").isNotNull())
    top = relational.top_k(o, [F.col("purchase_revenue_in_usd").desc(), F.col("order_id").asc()], k)
    return top.select("rank", "order_id", "user_id", "transaction_timestamp", "purchase_revenue_in_usd",
                      "unique_items")


@job
def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, revenue and buyers per traffic source from order_placed events."""
    d = payload_fields(_log(spark, root), ["event_name", "event_timestamp", "traffic_source", "ecommerce",
                                           "user_id"]) \
        .where((F.col("event_name") == "order_placed") & F.col("event_timestamp").isNotNull())
    d = decoded_unique(d, "event_timestamp", "traffic_source", "ecommerce", "user_id")
    return d.groupBy(utc_date(F.timestamp_micros("event_timestamp")).alias("day"), "traffic_source").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.count_distinct("user_id").alias("buyers"))


@job
def daily_unique_users_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Events and approximate distinct users (HyperLogLog++) per UTC day."""
    d = payload_fields(_log(spark, root), ["user_id", "event_timestamp"], keep=()) \
        .where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return d.groupBy(utc_date(F.timestamp_micros("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"))


@job
def orders_incremental_load(spark: SparkSession, root: str, cutoff: dt.datetime = SPLIT_CUTOFF,
                            evolve: bool = True) -> DataFrame:
    """Insert-only load of a new order batch (overlapping the target by a day)."""
    orders = read_table(spark, root, "shop_orders")
    c = _micros(cutoff)
    target = unique_orders(orders.where(F.col("transaction_timestamp") < c))
    batch = orders.where(F.col("transaction_timestamp") >= c - 86_400_000_000) \
        .withColumn("load_batch", F.lit(2).cast("int"))
    merged = changes.merge_insert_only(target, batch, ["order_id"], evolve=evolve)
    path = work_dir(spark, "shop-orders-loaded")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def flatten_orders(orders: DataFrame) -> DataFrame:
    """Orders with the items array as JSON text (element order kept)."""
    return orders.select("order_id", "user_id", "email", "transaction_timestamp", "total_item_quantity",
                         "purchase_revenue_in_usd", "unique_items", F.to_json("items").alias("items_json"))


FLAT_ORDER_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("email", T.StringType()), T.StructField("transaction_timestamp", T.LongType()),
    T.StructField("total_item_quantity", T.LongType()), T.StructField("purchase_revenue_in_usd", T.DoubleType()),
    T.StructField("unique_items", T.LongType()), T.StructField("items_json", T.StringType()),
])


@job
def orders_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Export orders as CSV with a header and read them back with a declared schema."""
    flat = flatten_orders(read_table(spark, root, "shop_orders"))
    path = work_dir(spark, "shop-orders-csv")
    files.write_csv(flat, path)
    return files.read_csv_exact(spark, path, FLAT_ORDER_SCHEMA)


@job
def orders_external_refresh(spark: SparkSession, root: str, cutoff: dt.datetime = SPLIT_CUTOFF) -> DataFrame:
    """External table over an orders folder; append files behind it, then refresh."""
    orders = read_table(spark, root, "shop_orders")
    c = _micros(cutoff)
    path = work_dir(spark, "shop-orders-external")
    name = f"shop_orders_ext_{uuid.uuid4().hex[:8]}"
    orders.where(F.col("transaction_timestamp") < c).write.parquet(path)
    files.external_table(spark, name, path)
    before = spark.table(name).count()
    files.append_and_refresh(spark, orders.where(F.col("transaction_timestamp") >= c), name, path)
    after = spark.table(name).count()
    spark.sql(f"DROP TABLE {name}")
    files.external_table(spark, name, path)
    if spark.table(name).count() != after:
        raise RuntimeError("re-created external table lost rows")
    return spark.createDataFrame([(before, after)], "rows_before long, rows_after long")


@job
def orders_jdbc_copy(spark: SparkSession, root: str, partitions: int = 8) -> DataFrame:
    """Copy flattened orders into an in-process SQL database and read them back in
    parallel order-id ranges."""
    flat = flatten_orders(read_table(spark, root, "shop_orders"))
    url = f"jdbc:derby:memory:lakekit_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    files.jdbc_write(flat, url, "ORDERS_FLAT", driver=driver)
    bounds = flat.agg(F.min("order_id").alias("lo"), F.max("order_id").alias("hi")).first()
    back = files.jdbc_read_ranges(spark, url, "ORDERS_FLAT", "order_id", int(bounds["lo"] or 0),
                                  int(bounds["hi"] or 0) + 1, partitions, driver=driver)
    return back.select(*[F.col(c.upper()).cast(f.dataType).alias(c) if c.upper() in back.columns
                         else F.col(c).cast(f.dataType).alias(c)
                         for c, f in zip(FLAT_ORDER_SCHEMA.names, FLAT_ORDER_SCHEMA.fields)])


@job
def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose user id matches no user record."""
    users = read_table(spark, root, "shop_users").where(F.col("user_id").isNotNull()).select("user_id")
    return relational.join_missing(_orders(spark, root, "user_id"), users, "user_id") \
        .select("order_id", "user_id")


@job
def user_order_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Users and ordering ids matched both ways, with each user's order count."""
    users = read_table(spark, root, "shop_users").where(F.col("user_id").isNotNull()) \
        .select("user_id").distinct().withColumn("_known", F.lit(True))
    counts = read_table(spark, root, "shop_orders").groupBy("user_id") \
        .agg(F.count_distinct("order_id").alias("_n"))
    return users.join(counts, "user_id", "full_outer").select(
        "user_id", F.coalesce("_known", F.lit(False)).alias("known_user"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("order_count"))


@job
def events_land_raw(spark: SparkSession, root: str, start: dict | None = None,
                    available_now: bool = True, base: str | None = None):
    """Land broker records undecoded into a raw table from a checkpointed stream.

    A later run with the same ``base`` folder goes on where the last one stopped.  Returns
    the landed rows, or the running query when not ``available_now``."""
    src_path = table_path(root, "shop_event_log")
    schema = spark.read.parquet(src_path).schema
    base = base or work_dir(spark, "shop-raw")
    stream = streams.stream_source(spark, src_path, schema, start=start)
    query = streams.stream_land_raw(stream, f"{base}/table", f"{base}/_checkpoint", available_now=available_now)
    if not available_now:
        return query
    return spark.read.schema(schema).parquet(f"{base}/table")


@job
def sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Visits of each user, split by pauses longer than ``gap``, with their orders and revenue."""
    width = gap // dt.timedelta(microseconds=1)
    events = decode_shop_events(read_table(spark, root, "shop_event_log"), provenance=False).select(
        "partition", "offset", "user_id", F.col("event_timestamp").alias("at"),
        (F.col("event_name") == "order_placed").alias("ordered"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("usd")).dropDuplicates(["partition", "offset"])
    # Events in one slot of this width always belong together, so users with many events shrink first.
    slots = events.groupBy("user_id", F.floor(F.col("at") / width).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if("ordered").alias("orders"), F.sum(F.when(F.col("ordered"), F.col("usd"))).alias("revenue")) \
        .where(F.col("user_id").isNotNull() & F.col("slot").isNotNull())
    user = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(user) > width, F.lit(True))
    return slots.withColumn("begins", begins).withColumn("visit", F.count_if("begins").over(user)) \
        .groupBy("user_id", "visit").agg(
            F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("events").alias("events"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")) \
        .drop("visit")


def clickpaths(pivot: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per (user, order) for users with both events and orders."""
    return pivot.join(unique_orders(orders), "user_id", "inner")


def order_item_quantities(orders: DataFrame, item_ids: list[str]) -> DataFrame:
    """One row per order with one quantity column per listed item id."""
    lines = unique_orders(orders, "user_id", "items").select(
        "order_id", "user_id", F.explode_outer("items").alias("it")) \
        .select("order_id", "user_id", F.col("it.item_id").alias("item_id"), F.col("it.quantity").alias("q"))
    return aggregate.pivot_sum(lines, ["order_id", "user_id"], "item_id", item_ids, "q")


def catalog_ids(catalog: DataFrame) -> list[str]:
    """Catalog item ids in catalog order (a small fixed dimension)."""
    cat = catalog.withColumn("_pos", F.monotonically_increasing_id())
    return [r["item_id"] for r in cat.orderBy("_pos").select("item_id").collect()]


@job
def clickpaths_full(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, order): the order's totals, the user's count of each event name and
    the order's quantity of each catalog item, for users with events and orders."""
    orders = read_table(spark, root, "shop_orders")
    pivot = user_event_pivot_of(payload_fields(_log(spark, root), ["user_id", "event_name"]))
    items = order_item_quantities(orders, catalog_ids(_catalog(spark, root)))
    totals = unique_orders(orders, "transaction_timestamp", "total_item_quantity", "purchase_revenue_in_usd",
                           "unique_items")
    return pivot.join(items, "user_id").join(totals, "order_id").select(
        "user_id", "order_id", "transaction_timestamp", "total_item_quantity", "purchase_revenue_in_usd",
        "unique_items", *EVENT_NAMES, *[c for c in items.columns if c not in ("order_id", "user_id")])


@job
def clickstream_refinement(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """End-to-end web-shop flow: land, decode, quarantine, clean users, check them,
    pivot events and join them to orders.  Every layer is written.

    A later run with the same ``base`` folder lands only new records, then builds the other
    layers anew from all raw records, in a folder of that run."""
    base = base or work_dir(spark, "shop-flow")
    raw = events_land_raw(spark, root, base=f"{base}/raw")
    base = f"{base}/runs/{uuid.uuid4().hex}"
    damaged_records(raw).write.parquet(f"{base}/quarantine")
    decode_shop_events(raw).write.parquet(f"{base}/decoded")
    decoded = spark.read.parquet(f"{base}/decoded")
    clean_users(read_table(spark, root, "shop_users")).write.parquet(f"{base}/users_clean")
    users = spark.read.parquet(f"{base}/users_clean")
    ids = clean.uniqueness_flag(users, ["user_id"], "ok_ids").first()["ok_ids"]
    emails = clean.dependency_flag(users, "email", "user_id", "ok_emails").first()["ok_emails"]
    if ids is False or emails is False:
        raise changes.ConstraintViolation("cleaned users fail the user key checks")
    pivot = user_event_pivot_of(decoded)
    clickpaths(pivot, read_table(spark, root, "shop_orders")).write.parquet(f"{base}/clickpaths")
    return spark.read.parquet(f"{base}/clickpaths").select(
        "user_id", "order_id", "transaction_timestamp", "purchase_revenue_in_usd")


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines payload files (folder or glob) with the declared schema; damaged
    lines keep their raw text in ``corrupt_record``."""
    return files.scan_json(spark, path, SHOP_EVENT_PAYLOAD, corrupt_column="corrupt_record")


#: A field as damaged text shows it: its name, a colon, and a value whose end is still there.
_TEXT_FIELD = r'"{name}"\s*:\s*"([^"\\]*)"'
_NUMBER_FIELD = r'"{name}"\s*:\s*([0-9]{{1,18}})\s*[,}}]'


@job
def salvage_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """What is legible in the damaged lines of clickstream files, read as plain text.

    A value counts only if its end is there, so none is ever shortened; lines that are complete
    JSON objects give no row."""
    def legible(name: str, pattern: str) -> Column:
        pattern = pattern.format(name=name)
        return F.when(F.col("value").rlike(pattern), F.regexp_extract("value", pattern, 1))

    lines = spark.read.text(path).where(~is_json_object("value"))
    return lines.select(F.col("value").alias("raw_text"),
                        *[legible(name, _TEXT_FIELD).alias(name) for name in ("device", "event_name", "user_id")],
                        legible("event_timestamp", _NUMBER_FIELD).cast("long").alias("event_timestamp"))


@job
def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the traffic source of its buyer's last event at or before the order.

    Among events of the same time the one with the greatest partition and offset counts."""
    orders = unique_orders(read_table(spark, root, "shop_orders"), "user_id", "purchase_revenue_in_usd",
                           "transaction_timestamp")
    touches = payload_fields(_log(spark, root), ["user_id", "event_timestamp", "traffic_source"]).where(
        F.col("traffic_source").isNotNull())
    credited = as_of_join(orders, touches, ["user_id"], "transaction_timestamp", "event_timestamp",
                          ["partition", "offset"])
    return credited.select("order_id", "user_id", "purchase_revenue_in_usd", "found.traffic_source",
                           F.timestamp_micros("found.event_timestamp").alias("touched_at"))


# ------------------------------------------------------------------ the same results in plain SQL (DuckDB dialect)
# Plain-SQL statements of what several jobs return, used by the tests as an
# independent check over the same tables.

USERS_CLEAN_SQL = """
WITH g AS (
  SELECT user_id, user_first_touch_timestamp, max(email) AS email, max(updated) AS updated
  FROM shop_users WHERE user_id IS NOT NULL GROUP BY user_id, user_first_touch_timestamp)
SELECT user_id, user_first_touch_timestamp, email, updated,
       make_timestamp(user_first_touch_timestamp) AS first_touch,
       strftime(make_timestamp(user_first_touch_timestamp), '%b %-d, %Y') AS first_touch_date,
       strftime(make_timestamp(user_first_touch_timestamp), '%H:%M:%S') AS first_touch_time,
       CASE WHEN email IS NULL THEN NULL WHEN position('@' IN email) = 0 THEN ''
            ELSE substr(email, position('@' IN email) + 1) END AS email_domain
FROM g
"""

USERS_NULL_PROFILE_SQL = """
SELECT c AS column_name, total AS total_rows, nn AS non_null, total - nn AS null_count FROM (
  SELECT count(*) AS total, count(user_id) AS a, count(user_first_touch_timestamp) AS b,
         count(email) AS c2, count(updated) AS d FROM shop_users) t,
LATERAL (VALUES ('user_id', a), ('user_first_touch_timestamp', b), ('email', c2), ('updated', d)) v(c, nn)
"""

USERS_DISTINCT_COUNT_SQL = """
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_users)) AS distinct_rows,
       count(DISTINCT user_id) AS distinct_user_ids,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, email FROM shop_users)) AS distinct_pairs
FROM shop_users
"""

ORDER_QUANTITY_FOLD_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders)
SELECT order_id,
       CASE WHEN items IS NULL THEN NULL
            ELSE coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0) END AS item_quantity_sum,
       CASE WHEN items IS NULL THEN NULL
            ELSE round(coalesce(list_reduce(list_prepend(0.0::DOUBLE, list_transform(items, lambda x: coalesce(x.item_revenue_in_usd, 0.0))), lambda a, b: a + b), 0.0), 2) END AS item_revenue_sum,
       item_quantity_sum = total_item_quantity AS quantity_matches,
       item_revenue_sum = round(purchase_revenue_in_usd, 2) AS revenue_matches
FROM o
"""

TOP_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders WHERE purchase_revenue_in_usd IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY purchase_revenue_in_usd DESC, order_id) AS INTEGER) AS rank,
       order_id, user_id, transaction_timestamp, purchase_revenue_in_usd, unique_items
FROM o ORDER BY purchase_revenue_in_usd DESC, order_id LIMIT 10
"""

ORPHAN_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_users u WHERE u.user_id = o.user_id)
"""

USER_ORDER_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT user_id FROM shop_users WHERE user_id IS NOT NULL),
r AS (SELECT user_id, count(DISTINCT order_id) AS n FROM shop_orders GROUP BY user_id)
SELECT coalesce(l.user_id, r.user_id) AS user_id, l.user_id IS NOT NULL AS known_user,
       coalesce(r.n, 0) AS order_count
FROM l FULL OUTER JOIN r ON l.user_id = r.user_id
"""

ITEM_TIERS_SQL = """
SELECT item_id, name, CASE WHEN suffix(item_id, '_L') THEN 'large' WHEN suffix(item_id, '_M') THEN 'standard'
                           WHEN suffix(item_id, '_S') THEN 'compact' ELSE 'other' END AS tier
FROM product_catalog
"""

PRICE_LABELS_SQL = """
SELECT item_id, name, price,
       CAST(round(CAST(trunc(price) AS DECIMAL(18,0)) * 0.8, 0) AS BIGINT) AS sale_price,
       name || ': now $' || CAST(CAST(round(CAST(trunc(price) AS DECIMAL(18,0)) * 0.8, 0) AS BIGINT) AS VARCHAR) AS label
FROM product_catalog
"""

ORDER_CATEGORY_FLAGS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, items FROM shop_orders)
SELECT order_id,
""" + ",\n".join(
    f"  CASE WHEN items IS NULL THEN NULL ELSE coalesce(list_bool_or(list_transform(items, "
    f"lambda x: coalesce(split_part(x.item_id, '_', 1) = '{c}', false))), false) END AS has_{c.lower()}"
    for c in CATEGORIES) + "\nFROM o"

ORDER_ITEM_CENTS_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, items FROM shop_orders),
m AS (SELECT order_id, list_filter(items, lambda x: coalesce(contains(x.item_name, 'Oak'), false)) AS kept FROM o)
SELECT order_id, list_transform(kept, lambda x: CAST(trunc(x.item_revenue_in_usd * 100) AS INTEGER)) AS matched_cents
FROM m WHERE len(kept) > 0
"""

ORDER_LINES_ENRICHED_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
e AS (SELECT order_id, user_id, transaction_timestamp, unnest(items) AS it FROM o WHERE len(items) >= 1)
SELECT order_id, user_id, transaction_timestamp, it.item_id AS item_id, it.quantity AS quantity,
       it.item_revenue_in_usd AS item_revenue_in_usd, it.coupon AS coupon, c.name AS catalog_name,
       c.price AS catalog_price
FROM e JOIN product_catalog c ON c.item_id = it.item_id
"""

USERS_CHECKS_SQL = f"""
WITH c AS ({USERS_CLEAN_SQL})
SELECT (SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM c GROUP BY user_id)) AS user_id_unique,
       CASE WHEN (SELECT count(*) FROM c) = 0 THEN NULL
            ELSE coalesce((SELECT max(n) <= 1 FROM (SELECT count(*) AS n FROM c
                           WHERE email IS NOT NULL AND user_id IS NOT NULL GROUP BY email)), true) END
         AS email_single_user
"""

PAYLOAD_SQL = """
SELECT "partition", "offset", "timestamp",
       CASE WHEN json_valid(TRY(decode(value))) AND json_type(TRY(decode(value))) = 'OBJECT'
            THEN TRY(decode(value)) END AS p
FROM shop_event_log
"""

DAILY_REVENUE_SQL = f"""
WITH e AS ({PAYLOAD_SQL}),
d AS (SELECT DISTINCT "partition", "offset",
             TRY_CAST(json_extract_string(p, '$.event_timestamp') AS BIGINT) AS ts,
             json_extract_string(p, '$.traffic_source') AS traffic_source,
             TRY_CAST(json_extract_string(p, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) AS revenue,
             json_extract_string(p, '$.user_id') AS user_id
      FROM e WHERE json_extract_string(p, '$.event_name') = 'order_placed')
SELECT CAST(timezone('UTC', make_timestamp(ts)) AS DATE) AS day, traffic_source, count(*) AS orders,
       sum(revenue) AS revenue, count(DISTINCT user_id) AS buyers
FROM d WHERE ts IS NOT NULL GROUP BY ALL
"""

CART_HISTORY_SQL = f"""
WITH e AS ({PAYLOAD_SQL}),
d AS (SELECT json_extract_string(p, '$.user_id') AS user_id, json_extract_string(p, '$.event_name') AS event_name,
             json_extract_string(p, '$.items[*].item_id') AS item_ids
      FROM e)
SELECT user_id,
       list_sort(list_distinct(list(event_name) FILTER (WHERE event_name IS NOT NULL))) AS event_history,
       coalesce(list_sort(list_distinct(flatten(list(list_filter(item_ids, lambda x: x IS NOT NULL))))), []) AS cart_history
FROM d WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_EVENT_PIVOT_SQL = f"""
WITH e AS ({PAYLOAD_SQL}),
d AS (SELECT DISTINCT "partition", "offset", json_extract_string(p, '$.user_id') AS user_id,
             json_extract_string(p, '$.event_name') AS event_name FROM e)
SELECT user_id,
""" + ",\n".join(f"  nullif(count(*) FILTER (WHERE event_name = '{n}'), 0) AS {n}" for n in EVENT_NAMES) + """
FROM d WHERE user_id IS NOT NULL GROUP BY user_id
"""

DAMAGED_RECORDS_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS raw_text FROM shop_event_log
WHERE NOT CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' ELSE false END
"""

# Catalog item ids in catalog order: category x material x size.
CATALOG_ITEM_IDS = [f"{c}_{m}_{s}" for c in CATEGORIES for m in ("OAK", "ASH", "WOOL") for s in ("S", "M", "L")]

ORDER_ITEM_PIVOT_SQL = """
WITH o AS (SELECT DISTINCT ON (order_id) order_id, user_id, items FROM shop_orders),
l AS (SELECT order_id, user_id, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS it FROM o)
SELECT order_id, user_id,
""" + ",\n".join(f"  sum(it.quantity) FILTER (WHERE it.item_id = '{i}') AS \"{i}\"" for i in CATALOG_ITEM_IDS) + """
FROM l GROUP BY order_id, user_id
"""

SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON ("partition", "offset") TRY(decode(value)) AS v FROM shop_event_log),
j AS (SELECT CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS v FROM r),
e AS (SELECT json_extract_string(v, '$.user_id') AS user_id,
             TRY_CAST(json_extract_string(v, '$.event_timestamp') AS BIGINT) AS t,
             coalesce(json_extract_string(v, '$.event_name') = 'order_placed', false) AS ordered,
             TRY_CAST(json_extract_string(v, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) AS usd FROM j),
g AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000, true) AS begins
      FROM e WHERE user_id IS NOT NULL AND t IS NOT NULL),
s AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM g)
SELECT user_id, make_timestamp(min(t)) AS started_at, make_timestamp(max(t)) AS ended_at, count(*) AS events,
       count(*) FILTER (WHERE ordered) AS orders, sum(usd) FILTER (WHERE ordered) AS revenue
FROM s GROUP BY user_id, visit
"""

ORDER_ATTRIBUTION_SQL = f"""
WITH e AS ({PAYLOAD_SQL}),
t AS (SELECT json_extract_string(p, '$.user_id') AS user_id, json_extract_string(p, '$.traffic_source') AS traffic_source,
             TRY_CAST(json_extract_string(p, '$.event_timestamp') AS BIGINT) AS touched, "partition", "offset" FROM e),
o AS (SELECT DISTINCT ON (order_id) * FROM shop_orders),
m AS (SELECT o.order_id, o.user_id, o.purchase_revenue_in_usd, t.traffic_source, t.touched,
             row_number() OVER (PARTITION BY order_id ORDER BY touched DESC NULLS LAST, "partition" DESC, "offset" DESC) AS n
      FROM o LEFT JOIN t ON t.user_id = o.user_id AND t.traffic_source IS NOT NULL AND t.touched <= o.transaction_timestamp)
SELECT order_id, user_id, purchase_revenue_in_usd, traffic_source, make_timestamp(touched) AS touched_at FROM m WHERE n = 1
"""
