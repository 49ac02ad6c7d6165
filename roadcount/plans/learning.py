"""Learning from measured frames: refreshing the day-part estimate ranges, and a
next-hour flow forecast per camera."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.grading import congestion_level
from roadcount.operators import measure
from roadcount.operators.measure import with_day_part
from roadcount.plans.frames import measured_frames
from roadcount.plans.rollups import hourly_camera_rollup_of, nearest_rank
from roadcount.plans.storage import stored_copy
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables


def learn_count_profile_of(frames: DataFrame, work_items: DataFrame) -> DataFrame:
    """Per day part and vehicle type, over detector-measured frames: frames, the
    nearest-rank 5th and 95th percentile of the count (the new lo and hi) and the
    mean count. The table has the shape of the estimate ranges."""
    parts = with_day_part(work_items.select("event_id", "capture_timestamp")).select("event_id", "day_part")
    model = frames.where(F.col("count_source") == rules.SOURCE_MODEL).join(parts, "event_id")
    per_type = F.array(*[F.struct(F.lit(t).alias("vehicle_type_id"), F.col(n).alias("count")) for t, n in rules.VEHICLE_CLASSES])
    long = model.select("day_part", F.inline(per_type))
    ranks = nearest_rank(long, ["day_part", "vehicle_type_id"], "count", {"lo": 0.05, "hi": 0.95})
    means = long.groupBy("day_part", "vehicle_type_id").agg(F.avg("count").cast("double").alias("mean_count"))
    return ranks.join(means, ["day_part", "vehicle_type_id"]).select(
        "day_part",
        F.col("vehicle_type_id").cast("int"),
        F.col("rows").alias("frames"),
        F.col("lo").cast("int"),
        F.col("hi").cast("int"),
        "mean_count",
    )


def learn_count_profile(spark: SparkSession, source: str) -> DataFrame:
    """Learned ranges, written as a profile table and read back."""
    t = SourceTables(spark, source)
    profile = learn_count_profile_of(measured_frames(t), queue.event_work_items_of(t.frame_events))
    return stored_copy(profile, "count_profile")


def forecast_camera_flow_of(flow_facts: DataFrame, history_days: int = 28, smoothing: float = 0.5) -> DataFrame:
    """Next-hour road users per camera, from its hourly history.

    The forecast hour is the hour after the camera's last hour with frames. The
    estimate blends the camera's mean for that hour of day over the last
    ``history_days`` days (the daily pattern) with its latest hour scaled by the
    ratio of the two hours' usual levels (the current deviation), weighted by
    ``smoothing``. Cameras with no history at that hour of day use the recent level.
    """
    hourly = hourly_camera_rollup_of(flow_facts).select("camera_id", "hour_start", "vehicles")
    last = hourly.groupBy("camera_id").agg(
        F.max_by(F.struct("hour_start", "vehicles"), F.col("hour_start")).alias("_last"),
        F.count(F.lit(1)).cast("bigint").alias("history_hours"),
    )
    last = last.select(
        "camera_id",
        "history_hours",
        F.col("_last.hour_start").alias("last_hour"),
        F.col("_last.vehicles").alias("last_vehicles"),
        (F.col("_last.hour_start") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
    )
    recent = hourly.join(last.select("camera_id", "last_hour"), "camera_id").where(
        F.col("hour_start") > F.col("last_hour") - F.make_dt_interval(F.lit(history_days))
    )
    by_hod = recent.groupBy("camera_id", F.hour("hour_start").alias("hod")).agg(F.avg("vehicles").alias("hod_mean"))
    seasonal = by_hod.select("camera_id", F.col("hod").alias("_next_hod"), F.col("hod_mean").alias("seasonal"))
    usual = by_hod.select("camera_id", F.col("hod").alias("_last_hod"), F.col("hod_mean").alias("current_usual"))
    out = (
        last.withColumns({"_next_hod": F.hour("forecast_hour"), "_last_hod": F.hour("last_hour")})
        .join(seasonal, ["camera_id", "_next_hod"], "left")
        .join(usual, ["camera_id", "_last_hod"], "left")
    )
    ratio = F.when(F.col("current_usual") > 0, F.col("seasonal") / F.col("current_usual"))
    scaled_last = F.coalesce(F.col("last_vehicles") * ratio, F.col("seasonal"))
    forecast = F.when(
        F.col("seasonal").isNull(), F.col("last_vehicles").cast("double")
    ).otherwise(F.lit(smoothing) * F.col("seasonal") + F.lit(1 - smoothing) * scaled_last)
    return out.select(
        "camera_id",
        "forecast_hour",
        F.greatest(forecast, F.lit(0.0)).cast("double").alias("forecast_vehicles"),
        F.col("seasonal").cast("double").alias("seasonal_mean"),
        F.col("last_vehicles").cast("bigint"),
        "history_hours",
    )


def forecast_camera_flow(spark: SparkSession, source: str) -> DataFrame:
    return forecast_camera_flow_of(SourceTables(spark, source).flow_facts)


def estimate_accuracy_of(work_items: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame, camera_rules: DataFrame) -> DataFrame:
    """Per day part and vehicle type: the mean and mean absolute difference of estimated and
    detected counts over the frames that a model measured, and the share of frames whose
    congestion level both agree on."""
    decided = measure.detector_fallback(work_items, frame_objects, detector_outputs)
    both = measure.estimate_counts(decided, camera_rules).where(F.col("count_source") == rules.SOURCE_MODEL)
    total = lambda prefix: sum((F.col(f"{prefix}{n}") for n in rules.CLASS_COLUMNS[1:]), F.col(f"{prefix}{rules.CLASS_COLUMNS[0]}"))
    error = {n: F.col(n) - F.col(f"model_{n}") for n in rules.CLASS_COLUMNS}
    per_part = both.groupBy("day_part").agg(
        F.count("*").alias("frames"),
        F.avg((congestion_level(total("")) == congestion_level(total("model_"))).cast("int")).alias("level_match"),
        *[F.avg(e).alias(f"mean_{n}") for n, e in error.items()],
        *[F.avg(F.abs(e)).alias(f"abs_{n}") for n, e in error.items()],
    )
    types = F.array(*[F.struct(F.lit(t).alias("vehicle_type_id"), F.col(f"mean_{n}").alias("mean_error"), F.col(f"abs_{n}").alias("mean_abs_error")) for t, n in rules.VEHICLE_CLASSES])
    rows = per_part.select("day_part", "frames", "level_match", F.inline(types))
    return rows.select("day_part", "vehicle_type_id", "frames", "mean_error", "mean_abs_error", "level_match")


def estimate_accuracy(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return estimate_accuracy_of(queue.event_work_items_of(t.frame_events), t.frame_objects, t.detector_outputs, t.camera_rules)
