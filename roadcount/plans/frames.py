"""Frame-level jobs over the queue: reject reasons, work items, time parsing, day
parts, detector counts, estimates, the count-source decision, measurement and the
fact rows a frame expands into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.functions.grading import capture_hour, day_part as day_part_of_hour
from roadcount.functions.timeparse import with_parsed_time
from roadcount.operators import measure
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables


def reject_malformed_events(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries whose body is not a usable frame event, one reason each."""
    return queue.malformed_deliveries(SourceTables(spark, source).frame_events)


def event_work_items(spark: SparkSession, source: str) -> DataFrame:
    """One typed work item per distinct frame event (first valid delivery wins)."""
    return queue.event_work_items_of(SourceTables(spark, source).frame_events)


def duplicate_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Valid deliveries repeating an event delivered earlier in the queue."""
    return queue.duplicate_deliveries_of(SourceTables(spark, source).frame_events)


def capture_texts(uploads: DataFrame, work_items: DataFrame) -> DataFrame:
    """Distinct non-null capture-time texts of uploads and work items."""
    texts = uploads.select(F.col("capture_timestamp").alias("text")).unionByName(
        work_items.select(F.col("capture_timestamp").alias("text"))
    )
    return texts.where(F.col("text").isNotNull()).distinct()


def parsed_times(texts: DataFrame) -> DataFrame:
    """Each text with its wall-clock time, UTC time and hour (nulls when unparsed)."""
    parsed = with_parsed_time(texts, F.col("text"), "t")
    return parsed.select(
        "text",
        F.col("t_local").alias("local_time"),
        F.col("t_utc").alias("utc_time"),
        F.col("t_hour").alias("hour"),
    )


def parse_iso_time(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return parsed_times(capture_texts(t.uploads, queue.event_work_items_of(t.frame_events)))


def day_parts(work_items: DataFrame) -> DataFrame:
    """Hour of capture (noon when unparsed) and day part per event."""
    parsed = with_parsed_time(work_items.select("event_id", "capture_timestamp"), F.col("capture_timestamp"), "c")
    hour = capture_hour(F.col("c_local"))
    return parsed.select("event_id", hour.alias("hour")).withColumn("day_part", day_part_of_hour(F.col("hour")))


def day_part(spark: SparkSession, source: str) -> DataFrame:
    return day_parts(queue.event_work_items_of(SourceTables(spark, source).frame_events))


def count_detections(spark: SparkSession, source: str) -> DataFrame:
    """Five class counts per detector run (null and failed when the run has no list)."""
    return measure.count_detections(SourceTables(spark, source).detector_outputs)


def estimate_counts(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    items = queue.event_work_items_of(t.frame_events)
    return measure.estimate_counts(items, t.camera_rules).select(
        "event_id", "camera_id", "day_part", "car", "motorcycle", "bus", "truck", "pedestrian"
    )


def detector_fallback(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    items = queue.event_work_items_of(t.frame_events)
    return measure.detector_fallback(items, t.frame_objects, t.detector_outputs).select(
        "event_id", "has_object", "run_at", F.col("run_failed").cast("boolean").alias("run_failed"), "count_source"
    )


def measured_frames(t: SourceTables) -> DataFrame:
    items = queue.event_work_items_of(t.frame_events)
    return measure.measure_frames(items, t.frame_objects, t.detector_outputs, t.camera_rules)


def measure_frames(spark: SparkSession, source: str) -> DataFrame:
    """Every valid queued frame measured: counts, total, level, source and times."""
    return measured_frames(SourceTables(spark, source))


def frame_fact_rows(spark: SparkSession, source: str) -> DataFrame:
    """Five fact rows per measured frame."""
    rows = measure.frame_fact_rows(measured_frames(SourceTables(spark, source)))
    return rows.select(
        "event_id", "vehicle_type_id", "timestamp", "camera_id", "image_id", "count", "congestion_level", "count_source"
    )
