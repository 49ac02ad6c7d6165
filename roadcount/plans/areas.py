"""Jam areas: cameras that are congested in the same hour and near each other.

Cameras are placed in cubes so small that all cameras of a cube are near each other. So a
cube needs no links inside, and two neighbouring cubes need one link at most, however many
cameras a city has. Cubes around the earth's centre have no seams at poles or date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcount.operators.components import components
from roadcount.plans.audits import camera_registry_checks_of
from roadcount.plans.reports import camera_directory_of
from roadcount.plans.rollups import hourly_camera_rollup_of
from roadcount.plans.validation import UNPLACED
from roadcount.session import checkpointed
from roadcount.sources.tables import SourceTables

EARTH_KM = 6371
AXES = ["x", "y", "z"]
#: Steps to half of the cubes that can hold a point near one of this cube; they see the others.
STEPS = [(i, j, k) for i in range(-2, 3) for j in range(-2, 3) for k in range(-2, 3) if (i, j, k) > (0, 0, 0)]


def placed_cameras(camera_registry: DataFrame) -> DataFrame:
    """Cameras with possible coordinates, as points in km from the earth's centre."""
    flawed = camera_registry_checks_of(camera_registry).where(F.arrays_overlap("issues", F.array(*map(F.lit, UNPLACED))))
    placed = camera_directory_of(camera_registry).join(flawed.select("camera_id"), "camera_id", "left_anti")
    lat, lon = (F.radians(F.col(c).cast("double")) for c in ("latitude", "longitude"))
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return placed.select("camera_id", F.struct(*((EARTH_KM * p).alias(a) for p, a in zip(point, AXES))).alias("point"))


def _are_near(a: Column, b: Column, chord: float) -> Column:
    return sum(((a[c] - b[c]) * (a[c] - b[c]) for c in AXES), F.lit(0.0)) <= chord * chord


def congestion_areas_of(hourly: DataFrame, camera_registry: DataFrame, distance: float = 5.0) -> DataFrame:
    """The jam area of each congested camera and hour. Cameras at most ``distance`` km apart
    belong to one area, which can thus reach further; cameras without a place are one each.
    An area is named after its smallest camera_id."""
    chord = 2 * EARTH_KM * math.sin(distance / EARTH_KM / 2)
    side = chord / math.sqrt(3)
    cube = F.struct(*(F.floor(F.col("point")[a] / side).alias(a) for a in AXES))
    congested = hourly.where("high_frames > 0").select("hour_start", "camera_id", "vehicles")
    cameras = checkpointed(congested.join(placed_cameras(camera_registry).withColumn("cube", cube), "camera_id", "left"))
    cubes = cameras.where("cube is not null").groupBy("hour_start", "cube").agg(F.min("camera_id").alias("node"), F.collect_list("point").alias("points"))

    step = F.explode(F.array(*(F.struct(*(F.lit(n).alias(a) for n, a in zip(s, AXES))) for s in STEPS)))
    around = cubes.select("hour_start", F.col("node").alias("a"), F.col("points").alias("others"), F.col("cube").alias("own"), step.alias("step"))
    around = around.withColumn("cube", F.struct(*((F.col("own")[a] + F.col("step")[a]).alias(a) for a in AXES)))
    touching = F.exists("points", lambda p: F.exists("others", lambda q: _are_near(p, q, chord)))
    links = around.join(cubes, ["hour_start", "cube"]).where(touching).select("hour_start", "a", F.col("node").alias("b"))

    found = components(links, "hour_start")
    node = cubes.select("hour_start", "cube", "node").join(found, ["hour_start", "node"], "left")
    areas = node.select("hour_start", "cube", F.coalesce("component", "node").alias("area_id"))
    named = cameras.join(areas, ["hour_start", "cube"], "left").withColumn("area_id", F.coalesce("area_id", "camera_id"))
    area = Window.partitionBy("hour_start", "area_id")
    return named.select(
        "hour_start", "camera_id", "area_id", F.count("*").over(area).alias("area_cameras"), F.sum("vehicles").over(area).cast("bigint").alias("area_vehicles")
    )


def congestion_areas(spark: SparkSession, source: str) -> DataFrame:
    """The jam areas of a source folder's facts."""
    t = SourceTables(spark, source)
    return congestion_areas_of(hourly_camera_rollup_of(t.flow_facts), t.camera_registry)
