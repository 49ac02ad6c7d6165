"""Jobs that follow the loads: alerts, merged rollups, repairs, corrections and tracing."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.plans import audits, learning, rollup_merge, rollups
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables
from roadcount.streaming import camera_alerts
from tests.test_recovery import NIGHT, deliveries, event

OBJECTS = "s3_uri string, bucket string, s3_key string, mime_type string, content binary, stored_at timestamp_ntz"
RUNS = "image_id string, run_at timestamp_ntz, class_ids array<int>, elapsed_ms bigint, error string"
RULES = "camera_id string, vehicle_type_id int, num int, den int, delta int"
HOUR = dt.timedelta(hours=1)


def stored(spark, events, content=b"12345"):
    return spark.createDataFrame([(e["s3_uri"], e["bucket"], e["s3_key"], "image/jpeg", content, NIGHT) for e in events], OBJECTS)


@pytest.mark.parametrize("cuts", [[], [1, 2, 3, 10], [25]])
def test_alerts_do_not_depend_on_cuts(spark, cuts):
    r = random.Random(1)
    frames = [(n, f"e{n}", r.choice(["A", "A", "A", ""]), r.choice([0, 50, 50, 20])) for n in range(60)]
    expected, runs = [], {}
    for n, name, camera, total in frames:
        for kind, flag in (("high_congestion", total >= 45), ("stuck_zero", total == 0)):
            run = runs[camera, kind] = runs.get((camera, kind), []) + [total] if flag else []
            if len(run) == 3:
                expected.append((n, name, camera, kind, sum(run)))
    table = spark.createDataFrame(frames, "delivery_id long, event_id string, camera_id string, total int")
    table = table.withColumn("congestion_level", F.when(F.col("total") >= 45, "High").otherwise("Low"))
    last, found = spark.createDataFrame([], camera_alerts.LAST_FRAMES), []
    for low, high in zip([0, *cuts], [*cuts, 60]):
        batch = table.where(F.col("delivery_id").between(low, high - 1))
        alerts, last = camera_alerts.alerts_and_last_frames(batch, last, stretch=7)
        found += map(tuple, alerts.collect())
        last = spark.createDataFrame(last.collect(), camera_alerts.LAST_FRAMES)
    assert expected and sorted(found) == expected


def test_merged_rollup_equals_the_whole_one(spark, tmp_path, odd_dir):
    schema = SourceTables(spark, odd_dir).flow_facts.select(*schemas.STORED_FACT_COLUMNS).schema
    rows = [("e1", 1), ("e1", 2), ("e2", 1), ("e1", 3)]  # e1 moves to another camera and hour, then back
    moved = [(e, NIGHT + (b == 2) * HOUR, f"C{b % 2}", t, 9 * b, "High", "i", 5 * b, b) for e, b in rows for t in range(1, 6)]
    facts = spark.createDataFrame(moved, schema)
    rollup = rollup_merge.MergedRollup(spark, str(tmp_path / "rollup"))
    for upto, is_new in ((1, True), (2, True), (2, False), (3, True)):
        part = facts.where(F.col("load_batch") <= upto)
        assert rollup.merge(part) == is_new
        whole = rollups.hourly_camera_rollup_of(part)
        assert sorted(map(tuple, rollup.table().select(*whole.columns).collect())) == sorted(map(tuple, whole.collect()))


def test_stages_do_not_multiply_each_other(spark):
    events = [event(0), event(1, image_id="image-0"), event(2)]
    items = queue.event_work_items_of(deliveries(spark, map(json.dumps, events)))
    runs = spark.createDataFrame([("image-0",)] * 3 + [("IMAGE-0",)], "image_id string")
    registry = spark.createDataFrame([("image-9", "s3://b/x"), ("image-9", events[1]["s3_uri"])], "image_id string, s3_uri string")
    facts = spark.createDataFrame([("image-0", "e", b) for b in (1, 1, 2)], "image_id string, event_id string, load_batch long")
    found = audits.trace_frame_stages_of(stored(spark, events[1:2]), items, runs, registry, facts)
    assert sorted(map(tuple, found.select("image_id", "has_object", "queued_events", "detector_runs", "catalogued", "loads").collect())) == [
        ("IMAGE-0", False, 0, 1, False, 0),
        ("image-0", True, 2, 3, False, 2),
        ("image-2", False, 1, 0, False, 0),
        ("image-9", True, 0, 0, True, 0),
    ]


def test_accuracy_of_estimates(spark):
    events = [event(n, capture_timestamp="2026-03-29T02:00") for n in range(2)]
    items = queue.event_work_items_of(deliveries(spark, map(json.dumps, events)))
    runs = spark.createDataFrame([("image-0", NIGHT, [2] * 50, 1, None), ("image-1", NIGHT, None, 1, None)], RUNS)
    # a rule that sets every estimate of the camera to its delta: 4 road users of each type
    rules = spark.createDataFrame([("CAM-1", t, 0, 1, 4) for t in range(1, 6)], RULES)
    found = {r.vehicle_type_id: tuple(r) for r in learning.estimate_accuracy_of(items, stored(spark, events), runs, rules).collect()}
    assert found == {1: ("night", 1, 2, -21.0, 25.0, 0.0)} | {t: ("night", t, 2, 4.0, 4.0, 0.0) for t in range(2, 6)}
