"""Checking frames before they enter the warehouse. Sound frames are loaded as always; the
others wait in a quarantine table with their issues, and each later run looks at them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.timeparse import with_parsed_time
from roadcount.operators.dimensions import keep_latest
from roadcount.plans.audits import camera_registry_checks_of
from roadcount.plans.loading import held_event_ids, load_deliveries, prepared_warehouse
from roadcount.plans.storage import replace_partition
from roadcount.plans.warehouse import Warehouse
from roadcount.session import checkpointed
from roadcount.sources.tables import SourceTables

MOST = 65_535  # road users of one type in a frame
DELIVERY = ["delivery_id", "enqueued_at", "body"]
QUARANTINE = "event_id string, camera_id string, issues array<string>, delivery_id bigint, enqueued_at timestamp_ntz, body binary, batch_id bigint"
UNPLACED = ["latitude_missing", "longitude_missing", "latitude_range", "longitude_range"]


def frame_issues(items: DataFrame, frames: DataFrame, camera_registry: DataFrame) -> DataFrame:
    """What is wrong with each frame: event_id, camera_id, delivery_id, issues (maybe none)."""
    parsed = with_parsed_time(items.select("event_id", "delivery_id", "capture_timestamp"), F.col("capture_timestamp"), "c")
    flawed = camera_registry_checks_of(camera_registry).select("camera_id", F.arrays_overlap("issues", F.array(*map(F.lit, UNPLACED))).alias("unplaced"))
    cameras = camera_registry.select("camera_id").distinct().join(flawed, "camera_id", "left").withColumn("registered", F.lit(True))
    known = frames.join(parsed.select("event_id", "delivery_id", "c_local"), "event_id").join(cameras, "camera_id", "left")
    counts = [~F.col(c).between(0, MOST) for c in rules.CLASS_COLUMNS]
    checks = {
        "count": F.array_contains(F.array(*counts), True),
        "capture_time": F.col("c_local").isNull(),
        "camera_unregistered": F.col("registered").isNull(),
        "camera_coordinates": F.col("unplaced"),
    }
    issues = F.array_compact(F.array(*(F.when(found, name) for name, found in checks.items())))
    return known.select("event_id", "camera_id", "delivery_id", issues.alias("issues"))


def quarantined(wh: Warehouse) -> DataFrame:
    """Frames held back so far, with their latest issues and their delivery."""
    held = keep_latest(wh.read_committed("quarantine", QUARANTINE), "event_id", order="batch_id")
    return held.join(held_event_ids(wh, held), "event_id", "left_anti")


def load_sound_frames(
    wh: Warehouse, frame_events: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame, camera_rules: DataFrame, camera_registry: DataFrame
) -> int | None:
    """Load the pending frames, and those held back earlier, that have no issue. The issues
    of the others are noted where they are new. Returns the load batch, or None if no frame
    waits."""
    _, consumed = wh.last_commit()
    pending = frame_events if consumed is None else frame_events.where(F.col("delivery_id") > F.lit(consumed))
    upto = pending.agg(F.max("delivery_id").alias("d")).first()["d"]
    waiting = checkpointed(quarantined(wh))
    if upto is None and waiting.isEmpty():
        return None
    deliveries = pending.where(F.col("delivery_id") <= F.lit(upto)).select(*DELIVERY).unionByName(waiting.select(*DELIVERY))
    batch = wh.begin_batch()

    def hold_back(items: DataFrame, frames: DataFrame) -> DataFrame:
        held = checkpointed(frame_issues(items, frames, camera_registry)).where(F.size("issues") > 0)
        news = held.join(waiting.select("event_id", "issues"), ["event_id", "issues"], "left_anti")
        replace_partition(news.join(deliveries, "delivery_id"), wh.path("quarantine"), "batch_id", batch)
        return held.select("event_id")

    load_deliveries(wh, deliveries, frame_objects, detector_outputs, camera_rules, batch, hold_back=hold_back)
    wh.write_commit(batch, upto)
    return batch


def validate_and_load_frames(spark: SparkSession, source: str) -> DataFrame:
    """Check and load a source folder's pending frames: each one's issues and the number of
    fact rows it got."""
    t = SourceTables(spark, source)
    wh = prepared_warehouse(spark, t, "validate_and_load_frames")
    batch = load_sound_frames(wh, t.frame_events, t.frame_objects, t.detector_outputs, t.camera_rules, t.camera_registry)
    facts = wh.facts().where(F.col("load_batch") == F.lit(batch)).groupBy("event_id", "camera_id").agg(F.count("*").cast("int").alias("rows_loaded"))
    loaded = facts.select("event_id", "camera_id", F.array().cast("array<string>").alias("issues"), "rows_loaded")
    return loaded.unionByName(quarantined(wh).select("event_id", "camera_id", "issues", F.lit(0).alias("rows_loaded")))
