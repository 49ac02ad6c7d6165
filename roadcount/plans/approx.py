"""Approximate answers and reproducible samples for very large fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.functions.ids import unit_hash
from roadcount.operators.facts import current_frames
from roadcount.sources.tables import SourceTables


def approx_frames_per_camera_of(flow_facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct frames per camera (exact camera set)."""
    return flow_facts.groupBy("camera_id").agg(
        F.approx_count_distinct("event_id", rsd=relative_sd).cast("double").alias("frames_estimate")
    )


def approx_frames_per_camera(spark: SparkSession, source: str) -> DataFrame:
    return approx_frames_per_camera_of(SourceTables(spark, source).flow_facts)


def approx_latency_quantiles_of(flow_facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of frame latency per camera (a mergeable
    quantile sketch; every returned value occurs among the camera's frames)."""
    q = F.percentile_approx("inference_time_ms", [0.5, 0.9, 0.99], accuracy)
    per_camera = current_frames(flow_facts).groupBy("camera_id").agg(q.alias("_q"))
    return per_camera.select(
        "camera_id", *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def approx_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return approx_latency_quantiles_of(SourceTables(spark, source).flow_facts)


def approx_top_cameras_of(flow_facts: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Cameras holding at least ``min_share`` of all stored fact rows, with their share.

    Row counts per camera come from a partially aggregated count (a few rows per
    task before the shuffle), so shares are exact at the cost of an approximate one.
    """
    per_camera = flow_facts.groupBy("camera_id").agg(F.count(F.lit(1)).alias("_rows"))
    total = flow_facts.agg(F.count(F.lit(1)).alias("_all"))
    shares = per_camera.crossJoin(total).select(
        "camera_id", (F.col("_rows") / F.col("_all")).cast("double").alias("share_estimate")
    )
    return shares.where(F.col("share_estimate") >= min_share)


def approx_top_cameras(spark: SparkSession, source: str) -> DataFrame:
    return approx_top_cameras_of(SourceTables(spark, source).flow_facts)


def sample_frames_for_review_of(flow_facts: DataFrame, fraction: float = 0.01, seed: int = 20260301) -> DataFrame:
    """Each current frame kept independently with probability ``fraction``.

    The draw is a hash of (event_id, seed), so it does not depend on partitioning
    or task order: the same seed and input give the same frames.
    """
    frames = current_frames(flow_facts)
    return frames.where(unit_hash(F.col("event_id"), seed) < F.lit(fraction))


def sample_frames_for_review(spark: SparkSession, source: str) -> DataFrame:
    return sample_frames_for_review_of(SourceTables(spark, source).flow_facts)
