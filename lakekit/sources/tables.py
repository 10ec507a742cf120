"""Reading the Parquet tables of a lakehouse folder, and declared payload schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files (self-describing scan)."""
    return spark.read.parquet(table_path(root, name))


# Web-shop clickstream payload, declared so no inference pass is needed.
SHOP_ITEM = T.StructType([
    T.StructField("coupon", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_revenue_in_usd", T.DoubleType()),
    T.StructField("price_in_usd", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

SHOP_EVENT_PAYLOAD = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("geo", T.StructType([
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("unique_items", T.LongType()),
    ])),
    T.StructField("items", T.ArrayType(SHOP_ITEM)),
])

# Sensor message body.  Every leaf is read as text and cast afterwards, so a
# quoted number ("28.4") converts like a bare one and a bad value only nulls
# its own column.
SENSOR_BODY = T.StructType([
    T.StructField("messageId", T.StringType()),
    T.StructField("deviceId", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
    T.StructField("EventProcessedUtcTime", T.StringType()),
    T.StructField("EventEnqueuedUtcTime", T.StringType()),
    T.StructField("EnqueuedTime", T.StringType()),
    T.StructField("PartitionId", T.StringType()),
    T.StructField("IoTHub", T.StructType([
        T.StructField("MessageId", T.StringType()),
        T.StructField("CorrelationId", T.StringType()),
        T.StructField("ConnectionDeviceId", T.StringType()),
        T.StructField("ConnectionDeviceGenerationId", T.StringType()),
        T.StructField("EnqueuedTime", T.StringType()),
    ])),
])

# The four-field body of the live sensor stream.
SENSOR_STREAM_BODY = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("messageId", T.StringType()),
    T.StructField("temperature", T.StringType()),
    T.StructField("humidity", T.StringType()),
])

# Camera detection frame; leaves are read as text and converted with try_cast.
CAMERA_FRAME = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("objects", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("position", T.StructType([
            T.StructField("x", T.StringType()),
            T.StructField("y", T.StringType()),
            T.StructField("width", T.StringType()),
            T.StructField("height", T.StringType()),
        ])),
    ]))),
])
