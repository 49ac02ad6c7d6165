"""Sequence alerts per camera over current frames: silences, runs stuck at zero,
sustained congestion, congestion episodes, level changes and hourly anomalies.

Frames are ordered per camera by (timestamp, event_id) with the bucketed sequence
operators, so no camera is gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.operators.facts import current_frames
from roadcount.operators.sequence import hour_bucket, runs, sessions, with_previous
from roadcount.plans.rollups import hourly_camera_rollup_of
from roadcount.sources.tables import SourceTables

ORDER = ["timestamp", "event_id"]


def silent_cameras_of(flow_facts: DataFrame, threshold_hours: float = 6.0) -> DataFrame:
    """Gaps between consecutive frames of a camera longer than the threshold."""
    frames = current_frames(flow_facts).select("camera_id", "timestamp", "event_id")
    prev = with_previous(frames, "camera_id", ORDER, ["timestamp"], hour_bucket())
    gap_us = F.timestamp_diff("MICROSECOND", F.col("prev_timestamp"), F.col("timestamp"))
    return prev.where(gap_us > F.lit(int(threshold_hours * 3600 * 1_000_000))).select(
        "camera_id",
        F.col("prev_timestamp").alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        F.floor(gap_us / F.lit(60_000_000)).cast("bigint").alias("gap_minutes"),
    )


def silent_cameras(spark: SparkSession, source: str, threshold_hours: float = 6.0) -> DataFrame:
    return silent_cameras_of(SourceTables(spark, source).flow_facts, threshold_hours)


def _run_report(frames: DataFrame, flag, min_frames: int, with_vehicles: bool) -> DataFrame:
    members = runs(frames, "camera_id", ORDER, flag, hour_bucket())
    aggs = [F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"), F.count(F.lit(1)).cast("bigint").alias("frames")]
    if with_vehicles:
        aggs.append(F.sum("total").cast("bigint").alias("vehicles"))
    return members.groupBy("camera_id", "run").agg(*aggs).drop("run").where(F.col("frames") >= min_frames)


def stuck_zero_cameras_of(flow_facts: DataFrame, min_frames: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_frames`` consecutive frames with no road users."""
    frames = current_frames(flow_facts).select("camera_id", "timestamp", "event_id", "total")
    return _run_report(frames, F.col("total") == 0, min_frames, with_vehicles=False).select(
        "camera_id", "run_start", "run_end", "frames"
    )


def stuck_zero_cameras(spark: SparkSession, source: str) -> DataFrame:
    return stuck_zero_cameras_of(SourceTables(spark, source).flow_facts)


def high_congestion_runs_of(flow_facts: DataFrame, min_frames: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_frames`` consecutive High frames."""
    frames = current_frames(flow_facts).select("camera_id", "timestamp", "event_id", "total", "congestion_level")
    return _run_report(frames, F.col("congestion_level") == "High", min_frames, with_vehicles=True).select(
        "camera_id", "run_start", "run_end", "frames", "vehicles"
    )


def high_congestion_runs(spark: SparkSession, source: str) -> DataFrame:
    return high_congestion_runs_of(SourceTables(spark, source).flow_facts)


def congestion_episodes_of(flow_facts: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """High frames grouped into episodes: a new episode starts when a High frame
    comes more than ``gap_minutes`` after the camera's previous High frame."""
    high = current_frames(flow_facts).where(F.col("congestion_level") == "High").select(
        "camera_id", "timestamp", "event_id", "total"
    )
    tagged = sessions(high, "camera_id", "timestamp", "event_id", gap_minutes * 60, hour_bucket(), "episode")
    grouped = tagged.groupBy("camera_id", "episode").agg(
        F.max("timestamp").alias("episode_end"),
        F.count(F.lit(1)).cast("bigint").alias("frames"),
        F.sum("total").cast("bigint").alias("vehicles"),
    )
    return grouped.select(
        "camera_id", F.col("episode.timestamp").alias("episode_start"), "episode_end", "frames", "vehicles"
    )


def congestion_episodes(spark: SparkSession, source: str) -> DataFrame:
    return congestion_episodes_of(SourceTables(spark, source).flow_facts)


def level_transitions_of(flow_facts: DataFrame) -> DataFrame:
    """Number of level changes per camera and (from, to) pair of consecutive frames."""
    frames = current_frames(flow_facts).select("camera_id", "timestamp", "event_id", "congestion_level")
    prev = with_previous(frames, "camera_id", ORDER, ["congestion_level"], hour_bucket())
    changed = prev.where(F.col("prev_congestion_level").isNotNull() & (F.col("prev_congestion_level") != F.col("congestion_level")))
    return changed.groupBy(
        "camera_id", F.col("prev_congestion_level").alias("from_level"), F.col("congestion_level").alias("to_level")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))


def level_transitions(spark: SparkSession, source: str) -> DataFrame:
    return level_transitions_of(SourceTables(spark, source).flow_facts)


def flow_anomalies_of(flow_facts: DataFrame, min_rows: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Camera-hours whose road users are more than ``z_limit`` population standard
    deviations from the camera's mean for that hour of day (groups of at least
    ``min_rows`` hours, the row itself included)."""
    hourly = hourly_camera_rollup_of(flow_facts).select("camera_id", "hour_start", "vehicles").withColumn(
        "hod", F.hour(F.col("hour_start"))
    )
    baseline = hourly.groupBy("camera_id", "hod").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("vehicles").alias("baseline_mean"),
        F.stddev_pop("vehicles").alias("baseline_std"),
    )
    joined = hourly.join(baseline.where(F.col("_n") >= min_rows), ["camera_id", "hod"])
    z = (F.col("vehicles") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        joined.where(F.col("baseline_std") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > z_limit)
        .select("camera_id", "hour_start", "vehicles", "baseline_mean", "baseline_std", "z")
    )


def flow_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return flow_anomalies_of(SourceTables(spark, source).flow_facts)
