"""Data-quality audits across the queue, the object store, the registries and the
fact table. Each returns the offending rows, one per finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.grading import congestion_level
from roadcount.functions.timeparse import with_parsed_time
from roadcount.operators.dimensions import current_cameras
from roadcount.operators.measure import stored_object_keys
from roadcount.plans.storage import stored_copy
from roadcount.sources import queue
from roadcount.sources.queue import emit_where
from roadcount.sources.tables import SourceTables


def reloaded_frames_of(flow_facts: DataFrame) -> DataFrame:
    """Events loaded under two or more load batches, whether their totals differ
    between loads, and how many levels they were stored with."""
    per_load = flow_facts.groupBy("event_id", "load_batch").agg(
        F.sum("count").alias("_total"),
        F.collect_set("congestion_level").alias("_levels"),
    )
    per_event = per_load.groupBy("event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.min("load_batch").alias("first_batch"),
        F.max("load_batch").alias("last_batch"),
        (F.min("_total") != F.max("_total")).alias("totals_differ"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_levels")))).cast("bigint").alias("levels"),
    )
    return per_event.where(F.col("loads") >= 2)


def reloaded_frames(spark: SparkSession, source: str) -> DataFrame:
    return reloaded_frames_of(SourceTables(spark, source).flow_facts)


def fact_grain_audit_of(flow_facts: DataFrame) -> DataFrame:
    """Loads of a frame that break the grain: exactly five rows, types 1 to 5 once
    each, one level, one latency, one camera, image and time, and a level that
    agrees with the total. The first failing check is reported."""
    type_ids = [t for t, _ in rules.VEHICLE_CLASSES]
    # a column has one value if its least equals its greatest: no distinct count, which
    # would copy every row once per column before the shuffle
    one_value = ["congestion_level", "inference_time_ms", "camera_id", "image_id", "timestamp"]
    one = lambda column: F.coalesce(F.col(f"_one_{column}"), F.lit(False))
    g = flow_facts.groupBy("event_id", "load_batch").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum("count").cast("bigint").alias("total"),
        F.bit_or(F.expr("shiftleft(1L, vehicle_type_id)")).alias("_type_set"),
        F.min("vehicle_type_id").alias("_type_min"),
        F.max("vehicle_type_id").alias("_type_max"),
        F.count_if(F.col("vehicle_type_id").isNull()).alias("_type_nulls"),
        F.min("congestion_level").alias("_level"),
        *[(F.min(c) == F.max(c)).alias(f"_one_{c}") for c in one_value],
    )
    # with exactly five rows, the ids 1..5 are there once each if all five occur
    types_ok = (
        (F.col("_type_set") == sum(1 << t for t in type_ids))
        & (F.col("_type_nulls") == 0)
        & (F.col("_type_min") == min(type_ids))
        & (F.col("_type_max") == max(type_ids))
    )
    issue = (
        F.when(F.col("n_rows") != 5, F.lit("row_count"))
        .when(~types_ok, F.lit("type_set"))
        .when(~one("congestion_level"), F.lit("mixed_level"))
        .when(~one("inference_time_ms"), F.lit("mixed_latency"))
        .when(~(one("camera_id") & one("image_id") & one("timestamp")), F.lit("mixed_frame"))
        .when(F.col("_level") != congestion_level(F.col("total")), F.lit("level_mismatch"))
    )
    return g.select(
        "event_id",
        "load_batch",
        "n_rows",
        "total",
        F.when(one("congestion_level"), F.col("_level")).alias("level"),
        issue.alias("issue"),
    ).where(F.col("issue").isNotNull())


def fact_grain_audit(spark: SparkSession, source: str) -> DataFrame:
    return fact_grain_audit_of(SourceTables(spark, source).flow_facts)


def already_loaded_events_of(work_items: DataFrame, flow_facts: DataFrame) -> DataFrame:
    """Queued events the warehouse already holds: their first delivery, how many
    loads hold them and the latest load."""
    probe = work_items.select("event_id")
    # only facts of queued events are aggregated
    held = flow_facts.select("event_id", "load_batch").join(probe, "event_id", "left_semi")
    loads = held.groupBy("event_id").agg(
        F.count_distinct("load_batch").cast("bigint").alias("loads"), F.max("load_batch").alias("last_load_batch")
    )
    return work_items.select("event_id", "delivery_id").join(loads, "event_id")


def already_loaded_events(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return already_loaded_events_of(queue.event_work_items_of(t.frame_events), t.flow_facts)


def events_without_objects_of(work_items: DataFrame, frame_objects: DataFrame) -> DataFrame:
    """Work items whose (bucket, s3_key) matches no stored object."""
    return work_items.join(stored_object_keys(frame_objects).drop("has_object"), ["bucket", "s3_key"], "left_anti").select(
        "event_id", "s3_uri", "camera_id", "uploaded_at"
    )


def events_without_objects(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return events_without_objects_of(queue.event_work_items_of(t.frame_events), t.frame_objects)


def orphan_objects_of(frame_objects: DataFrame, work_items: DataFrame, image_registry: DataFrame) -> DataFrame:
    """Stored objects that no work item and no registered image refers to."""
    referenced = work_items.select("s3_uri").unionByName(image_registry.select("s3_uri"))
    return frame_objects.select("s3_uri", "stored_at", F.octet_length("content").cast("bigint").alias("size_bytes")).join(
        referenced, "s3_uri", "left_anti"
    )


def orphan_objects(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return orphan_objects_of(t.frame_objects, queue.event_work_items_of(t.frame_events), t.image_registry)


def unregistered_cameras_of(flow_facts: DataFrame, work_items: DataFrame, camera_registry: DataFrame) -> DataFrame:
    """Cameras seen in facts or the queue but never registered (exact ids)."""
    facts = flow_facts.groupBy("camera_id").agg(
        F.count_distinct("event_id").alias("fact_frames"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    queued = work_items.groupBy("camera_id").agg(F.count(F.lit(1)).alias("queued_events"))
    seen = facts.join(queued, "camera_id", "full_outer")
    registered = camera_registry.select("camera_id").distinct()
    return seen.join(registered, "camera_id", "left_anti").select(
        "camera_id",
        F.coalesce(F.col("fact_frames"), F.lit(0)).cast("bigint").alias("fact_frames"),
        F.coalesce(F.col("queued_events"), F.lit(0)).cast("bigint").alias("queued_events"),
        "first_seen",
        "last_seen",
    )


def unregistered_cameras(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return unregistered_cameras_of(t.flow_facts, queue.event_work_items_of(t.frame_events), t.camera_registry)


def camera_registry_checks_of(camera_registry: DataFrame) -> DataFrame:
    """Current cameras with missing or impossible coordinates or untidy location text."""
    cams = current_cameras(camera_registry)
    lat, lon, loc = F.col("latitude"), F.col("longitude"), F.col("location")

    def missing(c):
        return c.isNull() | F.isnan(c)

    checks = [
        ("latitude_missing", missing(lat)),
        ("longitude_missing", missing(lon)),
        ("latitude_range", ~missing(lat) & ((lat < -90) | (lat > 90))),
        ("longitude_range", ~missing(lon) & ((lon < -180) | (lon > 180))),
        ("location_blank", F.regexp_replace(F.coalesce(loc, F.lit("")), r"(?U)\s", "") == ""),
        ("location_untrimmed", loc.rlike(r"(?U)^\s|\s$")),
    ]
    issues = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return cams.select("camera_id", issues.alias("issues")).where(F.size("issues") > 0)


def camera_registry_checks(spark: SparkSession, source: str) -> DataFrame:
    """Flagged cameras, written to a rejects table and read back."""
    flagged = camera_registry_checks_of(SourceTables(spark, source).camera_registry)
    return stored_copy(flagged, "camera_rejects")


def late_frames_of(work_items: DataFrame, camera_offset_minutes: int = 7 * 60, threshold_seconds: int = 3600) -> DataFrame:
    """Frames uploaded more than ``threshold_seconds`` after capture.

    Capture texts with an offset or 'Z' give their UTC time; texts without one are
    camera wall clock, taken at ``camera_offset_minutes`` ahead of UTC.
    """
    parsed = with_parsed_time(work_items.select("event_id", "camera_id", "uploaded_at", "capture_timestamp"), F.col("capture_timestamp"), "c")
    capture_utc = F.when(F.col("c_has_offset"), F.col("c_utc")).otherwise(
        F.col("c_local") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(camera_offset_minutes), F.lit(0))
    )
    staged = parsed.withColumn("capture_utc", capture_utc)
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("capture_utc"), F.col("uploaded_at")) / F.lit(1_000_000))
    timed = staged.withColumn("delay_seconds", delay.cast("bigint"))
    keep = F.col("c_local").isNotNull() & (F.col("delay_seconds") > threshold_seconds)
    # emitted through a generator so the filter is not pushed into the time parse
    return emit_where(
        timed, keep, [F.col(c) for c in ("event_id", "camera_id", "capture_utc", "uploaded_at", "delay_seconds")]
    )


def late_frames(spark: SparkSession, source: str) -> DataFrame:
    return late_frames_of(queue.event_work_items_of(SourceTables(spark, source).frame_events))


def upload_retries_of(uploads: DataFrame) -> DataFrame:
    """Upload keys sent more than once, and whether all attempts carried the same bytes.

    Payloads are compared through a SHA-256 digest and their length, so image
    bytes are not shuffled.
    """
    digest = F.concat(F.sha2(F.col("image_data"), 256), F.lit(":"), F.octet_length("image_data").cast("string"))
    return (
        uploads.groupBy("upload_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("attempts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.count_distinct(digest) == 1).alias("same_payload"),
        )
        .where(F.col("attempts") >= 2)
    )


def upload_retries(spark: SparkSession, source: str) -> DataFrame:
    return upload_retries_of(SourceTables(spark, source).uploads)


def trace_frame_stages_of(
    frame_objects: DataFrame, work_items: DataFrame, detector_outputs: DataFrame, image_registry: DataFrame, flow_facts: DataFrame
) -> DataFrame:
    """Per image: whether its object is stored, its events, detector runs and loads, and
    whether it is catalogued. Every stage adds rows with its own count, and one aggregation
    sums them, so no stage multiplies another's."""
    one = F.lit(1).cast("bigint")
    uris = work_items.select("image_id", "s3_uri").union(image_registry.select("image_id", "s3_uri")).distinct()
    stages = {
        "has_object": uris.join(frame_objects.select("s3_uri"), "s3_uri", "left_semi").select("image_id"),
        "queued_events": work_items.select("image_id"),
        "detector_runs": detector_outputs.select("image_id"),
        "catalogued": image_registry.select("image_id"),
        "loads": flow_facts.select("image_id", "event_id", "load_batch").distinct().select("image_id"),
    }
    rows = None
    for name, found in stages.items():
        own = found.select("image_id", *[(one if c == name else F.lit(0).cast("bigint")).alias(c) for c in stages])
        rows = own if rows is None else rows.unionByName(own)
    sums = rows.groupBy("image_id").agg(*[F.sum(c).alias(c) for c in stages])
    return sums.withColumns({c: F.col(c) > 0 for c in ("has_object", "catalogued")})


def trace_frame_stages(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return trace_frame_stages_of(t.frame_objects, queue.event_work_items_of(t.frame_events), t.detector_outputs, t.image_registry, t.flow_facts)
