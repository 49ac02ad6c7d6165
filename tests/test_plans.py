"""Physical plans: pruning, pushdown, join strategies and the absence of Python stages."""

import re

from roadcount.operators import measure
from roadcount.plans import alerts, frames, reports, rollups
from roadcount.sources.tables import SourceTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measurement_reads_no_image_bytes_and_runs_no_python(spark, small_dir):
    plan = _plan(frames.measure_frames(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<[^\n]*", plan)
    assert schemas and not any("content" in s for s in schemas)
    assert not any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas"))


def test_camera_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(reports.congestion_overall(spark, small_dir, camera="CAM-TX-001"))
    assert "EqualTo(camera_id,CAM-TX-001)" in plan


def test_dimensions_are_broadcast_after_facts_are_reduced(spark, small_dir):
    plan = _plan(reports.vehicle_summary(spark, small_dir))
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_camera_sequences_are_not_windowed_per_camera_alone(spark, small_dir):
    plan = _plan(alerts.silent_cameras(spark, small_dir))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert windows
    # row-level windows partition by camera and hour bucket; only the per-bucket
    # summary (one row per camera-hour) is ordered per camera
    assert re.search(r"hashpartitioning\(camera_id#\d+, _bucket#\d+", plan)


def test_queue_parse_is_not_repeated_in_filters(spark, small_dir):
    plan = _plan(frames.event_work_items(spark, small_dir))
    assert plan.count("try_parse_json") <= 1 or plan.count("parse_json") <= 2


def test_a_batch_reads_only_objects_in_its_key_range(spark, small_dir):
    t = SourceTables(spark, small_dir)
    items = spark.createDataFrame([("a",), ("b",)], "s3_key string")
    plan = _plan(measure.objects_of_batch(items, t.frame_objects))
    assert "GreaterThanOrEqual(s3_key,a)" in plan and "LessThanOrEqual(s3_key,b)" in plan


def test_frames_hold_their_facts_in_one_sort(spark, small_dir):
    plan = _plan(rollups.current_frames_table(spark, small_dir))
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "HashAggregate" not in plan
