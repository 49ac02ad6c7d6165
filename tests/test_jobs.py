"""Audits, streaming monitors, ingestion, dimensions, approximations and sampling,
against plain-Python statements of their rules on small tables."""

import collections
import datetime as dt
import math
import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadcount.plans import approx, audits, frames, learning, loading, reports, retention
from roadcount.streaming import monitors
from tests import pyref


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _items(folder):
    return pyref.work_items([(r["delivery_id"], r["body"]) for r in _read(folder, "frame_events")])


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_day_part(spark, folder):
    got = {r["event_id"]: (r["hour"], r["day_part"]) for r in frames.day_part(spark, folder).collect()}
    for eid, it in _items(folder).items():
        local = pyref.parse_time(it["capture_timestamp"])[0]
        hour = local.hour if local else 12
        assert got[eid] == (hour, pyref.day_part(hour))


def test_detector_fallback(spark, folder):
    objects = {(r["bucket"], r["s3_key"]) for r in _read(folder, "frame_objects")}
    latest = {}
    for r in _read(folder, "detector_outputs"):
        if r["image_id"] not in latest or r["run_at"] > latest[r["image_id"]]["run_at"]:
            latest[r["image_id"]] = r
    got = {r["event_id"]: r for r in frames.detector_fallback(spark, folder).collect()}
    for eid, it in _items(folder).items():
        run = latest.get(it["image_id"])
        has = (it["bucket"], it["s3_key"]) in objects
        failed = run is not None and run["error"] is not None
        src = "failed" if (not has or failed) else "model" if run is not None else "profile"
        g = got[eid]
        assert (g["has_object"], g["run_at"], g["count_source"]) == (has, run["run_at"] if run else None, src)


def test_duplicates_and_loaded_events(spark, folder):
    valid = []
    for r in sorted(_read(folder, "frame_events"), key=lambda r: r["delivery_id"]):
        why, obj = pyref.reason(r["body"])
        if not why:
            valid.append((r["delivery_id"], obj["event_id"], r["body"]))
    first = {}
    expected = {}
    for did, eid, body in valid:
        if eid in first:
            expected[did] = (eid, first[eid][0], body == first[eid][1])
        else:
            first[eid] = (did, body)
    got = {r["delivery_id"]: (r["event_id"], r["first_delivery_id"], r["same_body"]) for r in frames.duplicate_deliveries(spark, folder).collect()}
    assert got == expected
    loads = collections.defaultdict(set)
    for r in _read(folder, "flow_facts"):
        loads[r["event_id"]].add(r["load_batch"])
    exp_loaded = {eid: (it["delivery_id"], len(loads[eid]), max(loads[eid])) for eid, it in _items(folder).items() if eid in loads}
    got_loaded = {r["event_id"]: (r["delivery_id"], r["loads"], r["last_load_batch"]) for r in audits.already_loaded_events(spark, folder).collect()}
    assert got_loaded == exp_loaded


def test_objects_audits(spark, folder):
    items = _items(folder)
    objects = _read(folder, "frame_objects")
    keys = {(o["bucket"], o["s3_key"]) for o in objects}
    exp_missing = {eid for eid, it in items.items() if (it["bucket"], it["s3_key"]) not in keys}
    assert {r["event_id"] for r in audits.events_without_objects(spark, folder).collect()} == exp_missing
    referenced = {it["s3_uri"] for it in items.values()} | {r["s3_uri"] for r in _read(folder, "image_registry")}
    exp_orphans = {o["s3_uri"]: len(o["content"]) for o in objects if o["s3_uri"] not in referenced}
    assert {r["s3_uri"]: r["size_bytes"] for r in audits.orphan_objects(spark, folder).collect()} == exp_orphans


def test_unregistered_cameras(spark, folder):
    registered = {r["camera_id"] for r in _read(folder, "camera_registry")}
    facts = collections.defaultdict(list)
    for r in _read(folder, "flow_facts"):
        facts[r["camera_id"]].append(r)
    queued = collections.Counter(it["camera_id"] for it in _items(folder).values())
    expected = {}
    for cam in (set(facts) | set(queued)) - registered:
        rows = facts.get(cam, [])
        ts = [r["timestamp"] for r in rows]
        expected[cam] = (len({r["event_id"] for r in rows}), queued.get(cam, 0), min(ts) if ts else None, max(ts) if ts else None)
    got = {r["camera_id"]: (r["fact_frames"], r["queued_events"], r["first_seen"], r["last_seen"]) for r in audits.unregistered_cameras(spark, folder).collect()}
    assert got == expected


def test_late_frames(spark, folder):
    expected = {}
    for eid, it in _items(folder).items():
        local, utc, has_offset = pyref.parse_time(it["capture_timestamp"])
        if local is None:
            continue
        capture = utc if has_offset else local - dt.timedelta(hours=7)
        delay = math.floor((it["uploaded_at"] - capture).total_seconds())
        if delay > 3600:
            expected[eid] = (capture, delay)
    got = {r["event_id"]: (r["capture_utc"], r["delay_seconds"]) for r in audits.late_frames(spark, folder).collect()}
    assert got == expected


def test_streaming_monitors_equal_batch(spark, folder):
    measured = frames.measure_frames(spark, folder)
    hourly = monitors.hourly_flow_delta(measured).collect()
    exp = {(r["camera_id"], r["hour_start"]): (r["frames"], r["vehicles"], r["high_frames"]) for r in hourly}
    got = {(r["camera_id"], r["hour_start"]): (r["frames"], r["vehicles"], r["high_frames"]) for r in monitors.streaming_hourly_flow(spark, folder).collect()}
    assert got == exp
    exp_levels = {(r["camera_id"], r["congestion_level"]): r["frames"] for r in monitors.congestion_count_delta(measured).collect()}
    got_levels = {(r["camera_id"], r["congestion_level"]): r["frames"] for r in monitors.streaming_congestion_counts(spark, folder).collect()}
    assert got_levels == exp_levels
    rejects = collections.Counter()
    for r in _read(folder, "frame_events"):
        why, _ = pyref.reason(r["body"])
        if why:
            rejects[(r["enqueued_at"].replace(minute=0, second=0, microsecond=0), why)] += 1
    got_rejects = {(r["hour_start"], r["reason"]): r["rejects"] for r in monitors.streaming_reject_monitor(spark, folder).collect()}
    assert got_rejects == dict(rejects)


def test_dimension_jobs_repeatable(spark, folder):
    cams = {r["camera_id"]: r.asDict() for r in loading.upsert_camera_dimension(spark, folder).collect()}
    latest = {}
    for r in _read(folder, "camera_registry"):
        if r["camera_id"] not in latest or r["load_batch"] > latest[r["camera_id"]]["load_batch"]:
            latest[r["camera_id"]] = r
    assert set(cams) == set(latest)
    for k, r in latest.items():
        assert cams[k]["load_batch"] == r["load_batch"] and cams[k]["location"] == r["location"]
    types = {r["vehicle_type_id"]: r["vehicle_type_name"] for r in loading.init_warehouse(spark, folder).collect()}
    exp = {}
    for r in sorted(_read(folder, "vehicle_types"), key=lambda r: r["load_batch"]):
        exp[r["vehicle_type_id"]] = r["vehicle_type_name"]
    assert types == exp


def test_approximations_within_bounds(spark, folder):
    facts = _read(folder, "flow_facts")
    per_cam = collections.defaultdict(set)
    rows = collections.Counter()
    for r in facts:
        per_cam[r["camera_id"]].add(r["event_id"])
        rows[r["camera_id"]] += 1
    est = {r["camera_id"]: r["frames_estimate"] for r in approx.approx_frames_per_camera(spark, folder).collect()}
    assert set(est) == set(per_cam)
    assert all(abs(est[c] - len(v)) <= 0.05 * len(v) for c, v in per_cam.items())
    top = {r["camera_id"]: r["share_estimate"] for r in approx.approx_top_cameras(spark, folder).collect()}
    total = sum(rows.values())
    assert {c for c, n in rows.items() if n / total >= 0.05} <= set(top)
    assert all(rows[c] / total >= 0.04 and abs(top[c] - rows[c] / total) <= 0.005 for c in top)
    from roadcount.operators.facts import current_frames

    frames_by_cam = collections.defaultdict(list)
    for r in current_frames(spark.read.parquet(os.path.join(folder, "flow_facts.parquet"))).collect():
        frames_by_cam[r["camera_id"]].append(r["inference_time_ms"])
    for r in approx.approx_latency_quantiles(spark, folder).collect():
        values = sorted(frames_by_cam[r["camera_id"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (r["camera_id"], q)


def test_sample_is_reproducible_and_sized(spark, folder):
    a = {r["event_id"] for r in approx.sample_frames_for_review(spark, folder).collect()}
    b = {r["event_id"] for r in approx.sample_frames_for_review(spark, folder).collect()}
    n = len({r["event_id"] for r in _read(folder, "flow_facts")})
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1


def test_learned_profile(spark, folder):
    measured = {r["event_id"]: r for r in frames.measure_frames(spark, folder).collect()}
    parts = {r["event_id"]: r["day_part"] for r in frames.day_part(spark, folder).collect()}
    groups = collections.defaultdict(list)
    names = ["car", "motorcycle", "bus", "truck", "pedestrian"]
    for eid, m in measured.items():
        if m["count_source"] == "model":
            for t, n in enumerate(names, start=1):
                groups[(parts[eid], t)].append(m[n])
    got = {(r["day_part"], r["vehicle_type_id"]): r for r in learning.learn_count_profile(spark, folder).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)

        def nearest(q):
            return next(v for i, v in enumerate(values) if (i + 1) * 1000 >= n * q)

        g = got[k]
        assert (g["frames"], g["lo"], g["hi"]) == (n, nearest(50), nearest(950))
        assert abs(g["mean_count"] - sum(values) / n) < 1e-9


def test_retention_keeps_recent_partitions(spark, folder):
    kept = retention.retention_purge(spark, folder)
    facts = _read(folder, "flow_facts")
    latest = max(r["timestamp"].date() for r in facts)
    cutoff = latest - dt.timedelta(days=13)
    assert kept.count() == sum(1 for r in facts if r["timestamp"].date() >= cutoff)
    assert kept.where(F.to_date("timestamp") < F.lit(cutoff)).count() == 0


def test_fetch_frames_by_uri(spark, folder):
    objects = {(o["bucket"], o["s3_key"]): o["content"] for o in _read(folder, "frame_objects")}
    latest = {}
    for r in _read(folder, "image_registry"):
        if r["image_id"] not in latest or r["load_batch"] > latest[r["image_id"]]["load_batch"]:
            latest[r["image_id"]] = r
    got = {r["image_id"]: r for r in reports.fetch_frames_by_uri(spark, folder).collect()}
    assert set(got) == set(latest)
    for iid, r in latest.items():
        uri = r["s3_uri"]
        ok = uri.startswith("s3://") and "/" in uri[5:] and uri[5:].index("/") > 0
        bucket, key = (uri[5:].split("/", 1) if ok else (None, None))
        g = got[iid]
        assert (g["bucket"], g["s3_key"]) == (bucket, key)
        content = objects.get((bucket, key)) if ok else None
        assert g["content"] == content and g["found"] == (content is not None)


def test_forecast_formula(spark, folder):
    """Forecast per camera against the rule computed directly from hourly totals."""
    from roadcount.operators.facts import current_frames

    hourly = collections.defaultdict(lambda: collections.defaultdict(int))
    facts = spark.read.parquet(os.path.join(folder, "flow_facts.parquet"))
    for r in current_frames(facts).collect():
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        hourly[r["camera_id"]][hour] += r["total"]
    got = {r["camera_id"]: r for r in learning.forecast_camera_flow(spark, folder).collect()}
    assert set(got) == set(hourly)
    for cam, series in hourly.items():
        last = max(series)
        recent = {h: v for h, v in series.items() if h > last - dt.timedelta(days=28)}

        def usual(hod):
            vals = [v for h, v in recent.items() if h.hour == hod]
            return sum(vals) / len(vals) if vals else None

        nxt = last + dt.timedelta(hours=1)
        seasonal, current = usual(nxt.hour), usual(last.hour)
        if seasonal is None:
            expected = float(series[last])
        else:
            scaled = series[last] * seasonal / current if current else seasonal
            expected = 0.5 * seasonal + 0.5 * scaled
        g = got[cam]
        assert g["forecast_hour"] == nxt and g["history_hours"] == len(series)
        assert abs(g["forecast_vehicles"] - max(expected, 0.0)) < 1e-6


def test_refresh_stores_the_dashboard_results(spark, small_dir):
    from roadcount.plans import refresh
    from tests.compare import assert_same_rows, spark_rows

    summary = {r["report"]: r for r in refresh.refresh_reports(spark, small_dir).collect()}
    assert set(summary) == {"kpi_overview", "camera_directory", "vehicle_summary", "congestion_by_camera", "traffic_time_series", "frame_catalog"}
    live = {
        "kpi_overview": reports.kpi_overview(spark, small_dir),
        "vehicle_summary": reports.vehicle_summary(spark, small_dir),
        "traffic_time_series": reports.traffic_time_series(spark, small_dir),
    }
    for name, df in live.items():
        stored = spark.read.parquet(summary[name]["path"])
        assert summary[name]["rows"] == df.count()
        assert_same_rows(spark_rows(stored.select(*df.columns)), spark_rows(df), df.columns)


def test_merged_fact_table(spark, small_dir):
    merged = loading.load_fact_flow(spark, small_dir)
    stored = spark.read.parquet(os.path.join(small_dir, "flow_facts.parquet"))
    added = loading.drain_frame_queue(spark, small_dir)
    assert merged.count() == stored.count() + added.count()
    old = merged.where(F.col("count_source").isNull()).drop("count_source")
    assert old.exceptAll(stored.select(*old.columns)).count() == 0
    assert stored.select(*old.columns).exceptAll(old).count() == 0
    new_batches = {r["load_batch"] for r in merged.where(F.col("count_source").isNotNull()).select("load_batch").distinct().collect()}
    assert new_batches == {stored.agg(F.max("load_batch")).first()[0] + 1}


def test_monitor_snapshots_keep_totals(spark, tmp_path, small_dir):
    """Four micro-batches with a snapshot every second one equal the batch counts."""
    from roadcount.sources.tables import SourceTables

    t = SourceTables(spark, small_dir)
    events = pq.read_table(os.path.join(small_dir, "frame_events.parquet")).sort_by("delivery_id")
    queue_dir = tmp_path / "queue"
    queue_dir.mkdir()
    step = events.num_rows // 4 + 1
    for k in range(4):
        name = queue_dir / f"part-{k}.parquet"
        pq.write_table(events.slice(k * step, step), name)
        os.utime(name, (1_700_000_000 + k, 1_700_000_000 + k))
    schema = "camera_id string, congestion_level string, frames bigint"
    table = monitors.DeltaTable(spark, str(tmp_path / "agg"), ["camera_id", "congestion_level"], ["frames"], snapshot_every=2)
    query = monitors.start_measured_stream(
        spark, str(queue_dir), table, t.frame_objects, t.detector_outputs, t.camera_rules,
        lambda number, items, frames: table.record(number, items, monitors.congestion_count_delta(frames), schema),
        str(tmp_path / "ckpt"), max_files_per_trigger=1,
    )
    query.awaitTermination()
    assert table._latest_snapshot() == 3
    got = {(r["camera_id"], r["congestion_level"]): r["frames"] for r in table.table(schema).collect()}
    expected = {(r["camera_id"], r["congestion_level"]): r["frames"] for r in monitors.congestion_count_delta(frames.measure_frames(spark, small_dir)).collect()}
    assert got == expected
