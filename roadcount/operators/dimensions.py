"""Dimension handling: keep the latest inserted row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(rows: DataFrame, key: str | list[str], order: str = "load_batch") -> DataFrame:
    """One row per key: the row with the greatest ``order`` value, all columns kept.

    An aggregation (``max_by`` over a struct of the row), so repeated inserts of a
    key are combined map-side before the shuffle. Rows equal in key and order are
    copies, so the pick among them does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in rows.columns if c not in keys]
    latest = F.max_by(F.struct(*others), F.col(order))
    return rows.groupBy(*keys).agg(latest.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def current_cameras(camera_registry: DataFrame) -> DataFrame:
    """Camera directory: the last registration of each camera_id wins, nulls included."""
    return keep_latest(camera_registry, "camera_id")


def current_vehicle_types(vehicle_types: DataFrame) -> DataFrame:
    """Vehicle type dimension: the name of the latest row per vehicle_type_id."""
    return keep_latest(vehicle_types.select("vehicle_type_id", "vehicle_type_name", "load_batch"), "vehicle_type_id").select(
        "vehicle_type_id", "vehicle_type_name"
    )


def current_images(image_registry: DataFrame) -> DataFrame:
    """Image dimension with repeated inserts resolved: the latest row per image_id."""
    return keep_latest(image_registry, "image_id")
