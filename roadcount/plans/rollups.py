"""Per-camera pre-aggregates and profiles over current frames (one load per frame).

All are aggregations with a partial (map-side) phase, so a camera holding a large
share of the frames is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.grading import day_part
from roadcount.functions.timeparse import truncate_to_hour
from roadcount.operators.facts import current_facts, current_frames
from roadcount.sources.tables import SourceTables
from roadcount.plans.storage import stored_copy


def current_frames_with_classes(flow_facts: DataFrame) -> DataFrame:
    """Current frames plus per-class counts (sum of count per vehicle type)."""
    facts = current_facts(flow_facts)
    per_class = [
        F.sum(F.when(F.col("vehicle_type_id") == t, F.col("count")).otherwise(F.lit(0))).cast("bigint").alias(n)
        for t, n in rules.VEHICLE_CLASSES
    ]
    frames = facts.groupBy("event_id").agg(
        F.min("camera_id").alias("camera_id"),
        F.min("timestamp").alias("timestamp"),
        F.sum("count").cast("bigint").alias("total"),
        F.max("inference_time_ms").alias("inference_time_ms"),
        *per_class,
    )
    return frames.withColumn(
        "congestion_level",
        F.when(F.col("total") >= rules.HIGH_AT, "High").when(F.col("total") >= rules.MEDIUM_AT, "Medium").otherwise("Low"),
    )


def hourly_camera_rollup_of(flow_facts: DataFrame) -> DataFrame:
    """Per camera and hour: frames, counts per class, road users, High frames and
    mean frame latency."""
    frames = current_frames_with_classes(flow_facts).withColumn("hour_start", truncate_to_hour(F.col("timestamp")))
    return frames.groupBy("camera_id", "hour_start").agg(
        F.count(F.lit(1)).cast("bigint").alias("frames"),
        *[F.sum(n).cast("bigint").alias(n) for n in rules.CLASS_COLUMNS],
        F.sum("total").cast("bigint").alias("vehicles"),
        F.count_if(F.col("congestion_level") == "High").cast("bigint").alias("high_frames"),
        F.avg("inference_time_ms").cast("double").alias("avg_inference"),
    )


def hourly_camera_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Hourly rollup, stored as a table partitioned by date and read back."""
    rollup = hourly_camera_rollup_of(SourceTables(spark, source).flow_facts)
    return stored_copy(rollup, "hourly_camera_rollup", partition_date_of="hour_start")


def daily_camera_rollup_of(flow_facts: DataFrame) -> DataFrame:
    """Per camera and day: frames, road users, frames per level and the busiest hour
    (largest road users, earliest on ties)."""
    frames = current_frames(flow_facts).withColumns(
        {"day": F.to_date(F.col("timestamp")), "hour": F.hour(F.col("timestamp"))}
    )
    hourly = frames.groupBy("camera_id", "day", "hour").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("total").alias("vehicles"),
        *[F.count_if(F.col("congestion_level") == lvl).alias(f"{lvl.lower()}_frames") for lvl in rules.LEVELS],
    )
    return hourly.groupBy("camera_id", "day").agg(
        F.sum("frames").cast("bigint").alias("frames"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        *[F.sum(f"{lvl.lower()}_frames").cast("bigint").alias(f"{lvl.lower()}_frames") for lvl in rules.LEVELS],
        F.max_by("hour", F.struct(F.col("vehicles"), -F.col("hour"))).cast("int").alias("peak_hour"),
    )


def daily_camera_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Daily rollup, stored as a table partitioned by day and read back."""
    rollup = daily_camera_rollup_of(SourceTables(spark, source).flow_facts)
    return stored_copy(rollup, "daily_camera_rollup", partition_by="day")


def hour_of_day_profile_of(flow_facts: DataFrame) -> DataFrame:
    """Frames and mean road users per frame for each camera and hour of day."""
    frames = current_frames(flow_facts).withColumn("hour", F.hour(F.col("timestamp")))
    return frames.groupBy("camera_id", "hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("frames"), F.avg("total").cast("double").alias("avg_vehicles")
    )


def hour_of_day_profile(spark: SparkSession, source: str) -> DataFrame:
    return hour_of_day_profile_of(SourceTables(spark, source).flow_facts)


def day_part_vehicle_mix_of(flow_facts: DataFrame) -> DataFrame:
    """Road users per day part and vehicle type, with the type's share of the part."""
    facts = current_facts(flow_facts).withColumn("day_part", day_part(F.hour(F.col("timestamp"))))
    mix = facts.groupBy("day_part", "vehicle_type_id").agg(F.sum("count").cast("bigint").alias("total_count"))
    part_total = F.sum("total_count").over(Window.partitionBy("day_part"))
    return mix.withColumn("share", F.when(part_total != 0, F.col("total_count") / part_total).cast("double"))


def day_part_vehicle_mix(spark: SparkSession, source: str) -> DataFrame:
    return day_part_vehicle_mix_of(SourceTables(spark, source).flow_facts)


def busiest_cameras_daily_of(flow_facts: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` cameras by road users on each day (ties by camera_id)."""
    frames = current_frames(flow_facts).withColumn("day", F.to_date(F.col("timestamp")))
    daily = frames.groupBy("day", "camera_id").agg(F.sum("total").cast("bigint").alias("vehicles"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.col("vehicles").desc(), F.col("camera_id")))
    return daily.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top).select("day", "rank", "camera_id", "vehicles")


def busiest_cameras_daily(spark: SparkSession, source: str) -> DataFrame:
    return busiest_cameras_daily_of(SourceTables(spark, source).flow_facts)


def nearest_rank(values: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact nearest-rank percentiles per key: the smallest v such that at least
    q of the key's rows have value <= v.

    Values are first counted per (key, value) - a histogram whose size is bounded
    by the distinct values, not the rows - and only the histogram is ordered.
    """
    hist = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumns({"_cum": F.sum("_n").over(w), "_total": F.sum("_n").over(Window.partitionBy(*keys))})
    aggs = []
    for name, q in quantiles.items():
        per_mille = int(round(q * 1000))
        reached = F.col("_cum") * 1000 >= F.col("_total") * per_mille
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(*keys).agg(F.sum("_n").cast("bigint").alias("rows"), *aggs)


def latency_percentiles_of(flow_facts: DataFrame) -> DataFrame:
    """Exact nearest-rank p50 and p95 of frame latency per camera, and the maximum."""
    frames = current_frames(flow_facts)
    ranks = nearest_rank(frames, ["camera_id"], "inference_time_ms", {"p50": 0.50, "p95": 0.95})
    maxes = frames.groupBy("camera_id").agg(F.max("inference_time_ms").alias("max_ms"))
    return ranks.join(maxes, "camera_id").select(
        "camera_id", F.col("rows").alias("frames"), F.col("p50").cast("bigint"), F.col("p95").cast("bigint"), "max_ms"
    )


def latency_percentiles(spark: SparkSession, source: str) -> DataFrame:
    return latency_percentiles_of(SourceTables(spark, source).flow_facts)


def camera_activity_span_of(flow_facts: DataFrame) -> DataFrame:
    """First and last frame time, active days and frames per camera."""
    return current_frames(flow_facts).groupBy("camera_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct(F.to_date(F.col("timestamp"))).cast("bigint").alias("active_days"),
        F.count(F.lit(1)).cast("bigint").alias("frames"),
    )


def camera_activity_span(spark: SparkSession, source: str) -> DataFrame:
    return camera_activity_span_of(SourceTables(spark, source).flow_facts)


def congestion_rate_by_camera_of(flow_facts: DataFrame) -> DataFrame:
    """Share of each camera's frames at each level (sums to 1)."""
    frames = current_frames(flow_facts)
    n = F.count(F.lit(1))
    return frames.groupBy("camera_id").agg(
        n.cast("bigint").alias("frames"),
        *[(F.count_if(F.col("congestion_level") == lvl) / n).cast("double").alias(f"{lvl.lower()}_share") for lvl in rules.LEVELS],
    )


def congestion_rate_by_camera(spark: SparkSession, source: str) -> DataFrame:
    return congestion_rate_by_camera_of(SourceTables(spark, source).flow_facts)


def current_facts_table(spark: SparkSession, source: str) -> DataFrame:
    """Stored facts with repeated loads removed, written as the cleaned fact table
    (partitioned by date) and read back."""
    facts = current_facts(SourceTables(spark, source).flow_facts)
    return stored_copy(facts, "current_facts", partition_date_of="timestamp")


def current_frames_table(spark: SparkSession, source: str) -> DataFrame:
    return current_frames(SourceTables(spark, source).flow_facts)
