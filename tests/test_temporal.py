"""As-of joins against a search over all earlier rows, and readings by firmware against one over versions."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from lakekit.operators.temporal import as_of_join
from lakekit.plans import registry, telemetry


def test_equals_brute_force(spark):
    """One key holds most rows and spans several parts; times repeat, and some are null."""
    random = Random(7)
    key = lambda: random.choice(["hot"] * 12 + ["a", "b", None])
    time = lambda: random.choice([None, *range(60)]) if random.random() < 0.02 else random.randrange(500)
    left = [(i // 2, key(), time()) for i in range(1500)]
    right = [(key(), time(), random.randrange(3), i) for i in range(400)] + [("late", 499, 0, 1)]
    left += [(9000, "late", 498), (9001, "late", 499), (9002, "unknown", 5)]
    out = as_of_join(spark.createDataFrame(left, "id long, k string, at long"),
                     spark.createDataFrame(right, "k string, since long, tie int, v int"), ["k"], "at", "since", ["tie", "v"])
    best = {}
    for row in left:
        earlier = [r for r in right if r[0] == row[1] is not None and None not in (r[1], row[2]) and r[1] <= row[2]]
        best[row] = max(earlier, key=lambda r: r[1:], default=None)
    got = [((r.id, r.k, r.at), r.found and tuple(r.found)) for r in out.collect()]
    assert sorted(got, key=repr) == sorted(((row, best[row]) for row in left), key=repr)


def test_empty_sides(spark):
    some = spark.createDataFrame([("a", 1)], "k string, t long")
    assert [r.found for r in as_of_join(some, some.limit(0), ["k"], "t", "t").collect()] == [None]
    assert as_of_join(some.limit(0), some, ["k"], "t", "t").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_readings_by_firmware(spark, sf01, odd, folder):
    root = sf01 if folder == "sf0.01" else odd
    states = defaultdict(list)
    for r in registry.registry_change_history(spark, root).collect():
        states[r.connection_device_id].append((r.committed_at, r.version, r.change, r.firmware))
    messages = telemetry.to_silver(spark.read.parquet(f"{root}/device_messages.parquet"), keep_envelope_time=True).select(
        "partition", "sequence_number", "connection_device_id", "temperature", "envelope_enqueued_time").distinct()
    groups = defaultdict(list)
    for r in messages.collect():
        _, _, change, firmware = max((s for s in states[r.connection_device_id] if s[0] <= r.envelope_enqueued_time),
                                     default=(None, None, "delete", None), key=lambda s: s[:2])
        groups[(False, None) if change == "delete" else (True, firmware)].append(r)
    out = {(r.registered, r.firmware): r for r in telemetry.by_firmware(spark, root).collect()}
    assert set(out) == set(groups)
    for group, rows in groups.items():
        known = [r.temperature for r in rows if r.temperature is not None]
        assert tuple(out[group])[2:5] == (len(rows), len({r.connection_device_id for r in rows} - {None}), len(rows) - len(known))
        assert out[group].temperature_avg == pytest.approx(sum(known) / len(known)) if known else out[group].temperature_avg is None
