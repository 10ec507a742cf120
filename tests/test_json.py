"""JSON documents in files, and schemas taken from a sample."""

import json

from pyspark.sql import functions as F

from lakekit.plans import shop
from lakekit.session import work_dir
from lakekit.sources import files
from lakekit.sources.tables import SHOP_EVENT_PAYLOAD

# Made up for the test.
ORDER = {"device": "phone", "ecommerce": {"purchase_revenue_in_usd": 20.0, "total_item_quantity": 1, "unique_items": 1},
         "event_name": "order_placed", "event_previous_timestamp": 1, "event_timestamp": 2, "geo": {"city": "A", "state": "B"},
         "items": [{"coupon": None, "item_id": "RUG_1", "item_name": "Rug", "item_revenue_in_usd": 2e1, "price_in_usd": 20.5,
                    "quantity": 1}], "traffic_source": "mail", "user_first_touch_timestamp": 3, "user_id": "u"}


def test_damaged_lines_keep_their_text(spark):
    path = work_dir(spark, "json-lines")
    lines = ['{"user_id":"a"}', '{"user_id":"b"} x', '{"user_id":"c"}{"device":"d"}', "", '{"device":"e"}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    out = files.scan_json(spark, path, SHOP_EVENT_PAYLOAD).select("user_id", "device", "corrupt_record").collect()
    assert sorted(map(tuple, out), key=repr) == sorted(
        [("a", None, None), (None, "e", None), *((None, None, lines[i]) for i in (1, 2, 3))], key=repr)


def test_only_a_record_with_all_types_is_a_sample(spark):
    broken = [ORDER | {"event_previous_timestamp": None}, ORDER | {"more": 1}, ORDER | {"items": []}, ORDER | {"ecommerce": None},
              ORDER | {"event_timestamp": 2.5}, {k: v for k, v in ORDER.items() if k != "geo"}]
    for records, want in ((broken, None), ([*broken, ORDER, ORDER | {"device": None}], ORDER)):
        log = spark.createDataFrame([(1, i, bytearray(json.dumps(r).encode())) for i, r in enumerate(records)],
                                    "partition int, offset long, value binary")
        sample = shop.default_sample(log)
        assert (json.loads(sample) if sample else None) == want


def test_inferred_schema_is_the_declared_one(spark, sf01, odd, tmp_path):
    for root in (sf01, odd):
        out = shop.events_infer_schema(spark, root)
        decoded = shop.decode_shop_events(spark.read.parquet(f"{root}/shop_event_log.parquet"), provenance=False)
        assert dict(out.dtypes) == {f.name: f.dataType.simpleString() for f in SHOP_EVENT_PAYLOAD.fields}
        assert out.columns == sorted(out.columns)
        same = decoded.select(*out.columns)
        assert out.exceptAll(same).count() == 0 and out.count() == same.count()
    log = spark.read.parquet(f"{odd}/shop_event_log.parquet")
    log.withColumn("value", F.lit("{}").cast("binary")).write.parquet(str(tmp_path / "shop_event_log.parquet"))
    nothing = shop.events_infer_schema(spark, str(tmp_path))
    assert len(nothing.columns) == 10 and nothing.where("user_id is not null").count() == 0
