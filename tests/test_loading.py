"""The frame job: what a drain adds, reruns, rounds, streaming and crash recovery."""

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadcount.plans import frames, loading
from roadcount.plans.warehouse import Warehouse
from roadcount.sources.tables import SourceTables
from tests import pyref


def _key(rows):
    return sorted(tuple(r[c] for c in loading.FACT_OUTPUT) for r in rows)


def _expected_added(spark, folder):
    stored = {r["event_id"] for r in pq.read_table(os.path.join(folder, "flow_facts.parquet")).to_pylist()}
    rows = frames.frame_fact_rows(spark, folder).where(~F.col("event_id").isin(list(stored))).collect()
    measured = {r["event_id"]: r["inference_time_ms"] for r in frames.measure_frames(spark, folder).collect()}
    out = []
    for r in rows:
        d = r.asDict()
        d["inference_time_ms"] = measured[r["event_id"]]
        out.append(d)
    return _key(out)


def _warehouse(spark, tmp_path, folder):
    t = SourceTables(spark, folder)
    return t, Warehouse(spark, str(tmp_path / uuid.uuid4().hex), external_facts=t.flow_facts, external_images=t.image_registry)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_drain_adds_each_new_event_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    added = loading.drain_frame_queue(spark, path).collect()
    assert _key(added) == _expected_added(spark, path)
    assert len({(r["event_id"], r["vehicle_type_id"]) for r in added}) == len(added)


def test_rerun_and_empty_queue_write_nothing(spark, tmp_path, small_dir):
    t, wh = _warehouse(spark, tmp_path, small_dir)
    first = loading.drain_queue(wh, t.frame_events, t.frame_objects, t.detector_outputs, t.camera_rules)
    before = wh.facts().count()
    assert len(first) == 1
    assert loading.drain_queue(wh, t.frame_events, t.frame_objects, t.detector_outputs, t.camera_rules) == []
    assert wh.facts().count() == before
    empty = t.frame_events.where(F.lit(False))
    _, wh2 = _warehouse(spark, tmp_path, small_dir)
    assert loading.drain_queue(wh2, empty, t.frame_objects, t.detector_outputs, t.camera_rules) == []
    assert wh2.facts().count() == t.flow_facts.count()


def test_rounds_equal_one_run(spark, tmp_path, small_dir):
    t, wh = _warehouse(spark, tmp_path, small_dir)
    batches = loading.drain_queue(wh, t.frame_events, t.frame_objects, t.detector_outputs, t.camera_rules, round_size=150)
    n = t.frame_events.count()
    assert len(batches) == -(-n // 150)
    assert _key(loading.added_facts(wh, batches).collect()) == _expected_added(spark, small_dir)


def test_a_round_costs_few_jobs(spark, tmp_path, small_dir):
    def jobs_of(round_size):
        t, wh = _warehouse(spark, tmp_path / str(round_size), small_dir)
        events = t.frame_events.where("delivery_id <= 80")
        spark.sparkContext.setJobGroup(f"rounds of {round_size}", "")
        batches = loading.drain_queue(wh, events, t.frame_objects, t.detector_outputs, t.camera_rules, round_size=round_size)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(batches), len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds of {round_size}"))

    (few, jobs), (many, more_jobs) = jobs_of(40), jobs_of(20)
    assert (few, many) == (2, 4)
    assert more_jobs - jobs <= 12 * (many - few)


def test_image_rows_of_a_run(spark, small_dir):
    got = {r["image_id"]: r.asDict() for r in loading.load_image_dimension(spark, small_dir).collect()}
    stored_events = {r["event_id"] for r in pq.read_table(os.path.join(small_dir, "flow_facts.parquet")).to_pylist()}
    stored_images = {r["image_id"] for r in pq.read_table(os.path.join(small_dir, "image_registry.parquet")).to_pylist()}
    deliveries = [(r["delivery_id"], r["body"]) for r in pq.read_table(os.path.join(small_dir, "frame_events.parquet")).to_pylist()]
    items = [i for i in pyref.work_items(deliveries).values() if i["event_id"] not in stored_events]
    expected = {}
    for it in sorted(items, key=lambda i: i["delivery_id"]):
        if it["image_id"] not in stored_images and it["image_id"] not in expected:
            expected[it["image_id"]] = {k: it[k] for k in ["image_id", "filename", "s3_uri", "file_size_bytes", "mime_type", "uploaded_at"]}
    assert got == expected


def test_a_load_parses_each_delivery_once_without_cache(spark, tmp_path, small_dir):
    t, wh = _warehouse(spark, tmp_path, small_dir)
    read = spark.sparkContext.accumulator(0)

    def count(body):
        read.add(1)
        return body

    deliveries = t.frame_events.withColumn("body", F.udf(count, "binary").asNondeterministic()("body"))
    batch = wh.begin_batch()
    lose_cache = lambda batch: spark.catalog.clearCache()
    loading.load_deliveries(wh, deliveries, t.frame_objects, t.detector_outputs, t.camera_rules, batch, on_images_written=lose_cache)
    wh.write_commit(batch, None)
    assert _key(loading.added_facts(wh, [batch]).collect()) == _expected_added(spark, small_dir)
    assert read.value == t.frame_events.count()
