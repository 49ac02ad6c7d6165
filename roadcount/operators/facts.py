"""Stored facts with repeated loads resolved, and the frame view built on them.

The fact table holds five rows per frame and load; a frame loaded again by a later
run has rows under a greater load_batch. These operators keep only each event's
latest load, found by a window over the event's few rows: the facts are read once, cross
one shuffle and are sorted once. The duplicate removal and the per-frame aggregation
follow that order row by row, so a task holds its rows in one sort that can spill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcount.functions.grading import congestion_level
from roadcount.schemas import STORED_FACT_COLUMNS


def current_facts(flow_facts: DataFrame) -> DataFrame:
    """Each event's rows from its greatest load_batch, identical rows collapsed."""
    facts = flow_facts.select(*STORED_FACT_COLUMNS)
    values = [c for c in STORED_FACT_COLUMNS if c not in ("event_id", "load_batch")]
    newest_first = Window.partitionBy("event_id").orderBy(F.col("load_batch").desc(), *values)
    row = F.struct("load_batch", *values)
    placed = facts.withColumns({"_latest": F.max("load_batch").over(newest_first), "_copy": row.eqNullSafe(F.lag(row).over(newest_first))})
    return placed.where((F.col("load_batch") == F.col("_latest")) & ~F.col("_copy")).drop("_latest", "_copy")


def current_frames(flow_facts: DataFrame) -> DataFrame:
    """One row per event from its latest load: smallest camera, image and time,
    greatest latency, summed total and a recomputed congestion level."""
    return (
        current_facts(flow_facts)
        .groupBy("event_id")
        .agg(
            F.min("image_id").alias("image_id"),
            F.min("camera_id").alias("camera_id"),
            F.min("timestamp").alias("timestamp"),
            F.sum("count").alias("total"),
            F.max("inference_time_ms").alias("inference_time_ms"),
            F.max("load_batch").alias("load_batch"),
        )
        .select(
            "event_id",
            "image_id",
            "camera_id",
            "timestamp",
            F.col("total").cast("bigint").alias("total"),
            congestion_level(F.col("total")).alias("congestion_level"),
            "inference_time_ms",
            "load_batch",
        )
    )
