"""Bad input, crashes and late retries: nothing stops a load or is stored twice."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.plans import loading, refresh
from roadcount.plans.warehouse import Warehouse
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables

NIGHT = dt.datetime(2026, 3, 29, 23, 59)


def event(number, **changes):
    """A made-up frame event."""
    key = f"uploads/2026/03/29/image-{number}_a.jpg"
    return {
        "event_id": f"event-{number}", "image_id": f"image-{number}", "filename": "a.jpg", "s3_uri": f"s3://b/{key}", "bucket": "b", "s3_key": key,
        "file_size_bytes": 12, "mime_type": "image/jpeg", "source": "test", "uploaded_at": "2026-03-29T10:00:00", "camera_id": "CAM-1", "capture_timestamp": "2026-03-29T09:59:00",
    } | changes


def deliveries(spark, bodies):
    return spark.createDataFrame([(n, NIGHT, b.encode()) for n, b in enumerate(bodies)], schemas.FRAME_EVENTS)


def empty_tables(spark, folder):
    t = SourceTables(spark, folder)
    return t.frame_objects.limit(0), t.detector_outputs.limit(0), t.camera_rules


def test_bad_bodies_are_rejected_and_the_rest_is_loaded(spark, tmp_path, small_dir):
    good = json.dumps(event(0))
    bodies = {
        good: None,
        good + " \n": None,
        good + "]": "not_json",
        good + "] junk": "not_json",
        good + "}": "not_json",
        good + "} junk": "not_json",
        json.dumps(event(1, uploaded_at="2024-01-01\n")): "bad_uploaded_at",
        json.dumps(event(2, uploaded_at="xxxxxxxxxx+ab:cd")): "bad_uploaded_at",
        json.dumps(event(3, uploaded_at="2024-01-01T10:00+99:99")): "bad_uploaded_at",
        json.dumps(event(4, capture_timestamp="2024-01-01\n")): None,
        json.dumps(event(5)).replace("12,", "12.0,"): "bad_type:file_size_bytes",
        json.dumps(event(6, file_size_bytes="12\n")): "bad_type:file_size_bytes",
        json.dumps(event(7, file_size_bytes="12")): None,
        json.dumps(event(8))[:-1] + ', "note": 1, "note": 2}': None,
    }
    table = deliveries(spark, bodies)
    reasons = {r["delivery_id"]: r["reason"] for r in queue.classify_deliveries(table).select("delivery_id", "reason").collect()}
    assert [reasons[n] for n in range(len(bodies))] == list(bodies.values())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    loading.drain_queue(wh, table, *empty_tables(spark, small_dir))
    assert {r["event_id"] for r in wh.facts().collect()} == {"event-0", "event-4", "event-7", "event-8"}
    assert wh.rejects().count() == sum(r is not None for r in bodies.values())


@pytest.mark.parametrize("write", ["write_images", "write_facts", "write_index", "write_commit"])
def test_a_crash_after_any_write_repeats_nothing(spark, tmp_path, small_dir, monkeypatch, write):
    table = deliveries(spark, [json.dumps(event(n, capture_timestamp=f"2026-03-{1 + n:02d}T10:00")) for n in range(9)])
    others = empty_tables(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    whole = getattr(Warehouse, write)

    def crash(self, *args):
        whole(self, *args)
        raise RuntimeError("a made-up crash")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, write, crash)
        with pytest.raises(RuntimeError):
            loading.drain_queue(wh, table, *others)
    seen = wh.facts().count()
    assert seen == (45 if write == "write_commit" else 0)
    loading.drain_queue(Warehouse(spark, wh.root), table, *others, round_size=4)
    rows = wh.facts().groupBy("event_id", "vehicle_type_id").count().collect()
    assert len(rows) == 45 and all(r["count"] == 1 for r in rows)
    assert wh.images().count() == 9


def test_images_registered_ahead_of_the_facts_stay_single(spark, tmp_path, small_dir):
    t = SourceTables(spark, small_dir)
    known = spark.createDataFrame([("image-0", "a.jpg", "s3://b/k", 12, "image/jpeg", NIGHT, 900)], t.image_registry.schema)
    wh = Warehouse(spark, str(tmp_path / "wh"), external_facts=t.flow_facts, external_images=known)
    batches = loading.drain_queue(wh, deliveries(spark, [json.dumps(event(n)) for n in range(2)]), *empty_tables(spark, small_dir))
    assert batches == [901]
    assert sorted((r["image_id"], r["load_batch"]) for r in wh.images().collect()) == [("image-0", 900), ("image-1", 901)]


def test_detection_inside_a_load(spark, tmp_path, small_dir):
    events = [event(n) for n in range(5)]
    events[4]["image_id"] = "image-2"  # but an object of its own
    contents = [b"\x02\x02\x03", b"", b"\x07", None, b"\x05\x05"]  # the fourth image is missing
    objects = spark.createDataFrame(
        [(e["s3_uri"], "b", e["s3_key"], "image/jpeg", c, NIGHT) for e, c in zip(events, contents) if c is not None],
        "s3_uri string, bucket string, s3_key string, mime_type string, content binary, stored_at timestamp_ntz",
    )
    _, runs, rules = empty_tables(spark, small_dir)

    def detector():
        def detect(content):
            if not content:
                raise ValueError("an empty image")
            return list(content)

        return detect

    wh = Warehouse(spark, str(tmp_path / "wh"))
    table = deliveries(spark, map(json.dumps, events))
    loading.drain_queue(wh, table, objects, runs, rules, detector_factory=detector)
    counts = {(r["event_id"], r["vehicle_type_id"]): r["count"] for r in wh.facts().collect()}
    assert len(counts) == 25 and {k: n for k, n in counts.items() if n} == {("event-0", 1): 2, ("event-0", 2): 1, ("event-2", 4): 1, ("event-4", 3): 2}
    sources = {r["event_id"]: r["count_source"] for r in wh.facts().collect()}
    assert sources == {"event-0": "model", "event-1": "failed", "event-2": "model", "event-3": "failed", "event-4": "model"}
    assert {r["event_id"]: r["error"] for r in wh.detections().collect()} == {"event-0": None, "event-1": "ValueError: an empty image", "event-2": None, "event-4": None}
    assert loading.drain_queue(wh, table, objects, runs, rules, detector_factory=detector) == []


def test_a_failed_refresh_leaves_the_old_results(spark, tmp_path):
    state = {"n": 1}

    def compute():
        broken = F.raise_error(F.lit("a made-up failure")).cast("bigint") if state["n"] == 2 else F.lit(state["n"])
        return {"kpi_overview": spark.range(1).select(F.lit(state["n"]).alias("total_vehicles")), "camera_directory": spark.range(state["n"]).select(broken.alias("x"))}

    stored = refresh.StoredReports(spark, str(tmp_path / "reports"), compute)
    assert stored.summary() is None
    assert [(r["report"], r["rows"], r["total"]) for r in stored.refresh().orderBy("report").collect()] == [("camera_directory", 1, None), ("kpi_overview", 1, 1)]
    state["n"] = 2
    with pytest.raises(Exception, match="made-up failure"):
        stored.refresh()
    assert stored.read(max_age_seconds=3600)["kpi_overview"].first()["total_vehicles"] == 1
    state["n"] = 3
    assert stored.read(max_age_seconds=0)["kpi_overview"].first()["total_vehicles"] == 3


def test_replaced_report_versions_are_deleted(spark, tmp_path):
    compute = lambda: {"kpi_overview": spark.range(1).select(F.lit(7).alias("total_vehicles")), "camera_directory": spark.range(3)}
    earlier = refresh.StoredReports(spark, str(tmp_path), compute)
    earlier.refresh()
    stored = refresh.StoredReports(spark, str(tmp_path), compute)
    for _ in range(3):
        stored.refresh()
    for _ in range(2):
        assert stored.clean_up(keep=2) == [1]  # another run stored it
        assert stored.versions() == [4, 3, 1]
        assert len(list((tmp_path / "results").iterdir())) == 3
    rows = {(r.report, r.version, r.is_current, r.rows, r.total) for r in stored.stored().collect()}
    assert rows == {(*r, *size) for r, size in ((("kpi_overview", v, v == 4), (1, 7)) for v in (1, 3, 4))} | {("camera_directory", v, v == 4, 3, None) for v in (1, 3, 4)}
    assert earlier.clean_up(keep=0) == [3] and earlier.versions() == [4, 3]
