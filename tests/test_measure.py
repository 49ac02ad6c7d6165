"""Frame measurement and fact rows against the row-by-row Python statement."""

import os

import pyarrow.parquet as pq
import pytest

from roadcount.plans import frames
from tests import pyref


def _inputs(folder):
    def read(name):
        return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()

    deliveries = [(r["delivery_id"], r["body"]) for r in read("frame_events")]
    objects = {(r["bucket"], r["s3_key"]) for r in read("frame_objects")}
    runs = [(r["image_id"], r["run_at"], r["class_ids"], r["elapsed_ms"], r["error"]) for r in read("detector_outputs")]
    rules = {(r["camera_id"], r["vehicle_type_id"]): (r["num"], r["den"], r["delta"]) for r in read("camera_rules")}
    return pyref.work_items(deliveries), objects, runs, rules


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_measure_frames_matches_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    items, objects, runs, rules = _inputs(path)
    expected = pyref.measure(items, objects, runs, rules)
    got = {r["event_id"]: r for r in frames.measure_frames(spark, path).collect()}
    assert set(got) == set(expected)
    names = ["car", "motorcycle", "bus", "truck", "pedestrian"]
    for eid, e in expected.items():
        g = got[eid]
        assert [g[n] for n in names] == [e["counts"][t] for t in range(1, 6)], eid
        assert (g["total"], g["congestion_level"], g["count_source"], g["fact_time"]) == (
            e["total"], e["level"], e["source"], e["fact_time"]), eid
        if e["inference_time_ms"] is not None:
            assert g["inference_time_ms"] == e["inference_time_ms"]
        assert g["inference_time_ms"] >= 0


def test_fact_rows_grain(spark, small_dir):
    rows = frames.frame_fact_rows(spark, small_dir)
    per_event = rows.groupBy("event_id").agg({"*": "count", "count": "sum", "vehicle_type_id": "min"}).collect()
    assert all(r["count(1)"] == 5 and r["min(vehicle_type_id)"] == 1 for r in per_event)
    measured = {r["event_id"]: r["total"] for r in frames.measure_frames(spark, small_dir).collect()}
    assert {r["event_id"]: r["sum(count)"] for r in per_event} == measured


def test_estimates_stay_in_range(spark, small_dir):
    est = frames.estimate_counts(spark, small_dir).collect()
    items = {r["event_id"]: r for r in frames.event_work_items(spark, small_dir).collect()}
    rules = {}
    for r in pq.read_table(os.path.join(small_dir, "camera_rules.parquet")).to_pylist():
        rules[(r["camera_id"], r["vehicle_type_id"])] = (r["num"], r["den"], r["delta"])
    for r in est:
        it = items[r["event_id"]]
        e = pyref.estimate(r["event_id"], it["camera_id"], it["capture_timestamp"], rules)
        assert [r[n] for n in ["car", "motorcycle", "bus", "truck", "pedestrian"]] == [e[t] for t in range(1, 6)]
