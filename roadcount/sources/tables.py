"""Read the input tables of a source folder by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class SourceTables:
    """Lazy access to ``{folder}/{name}.parquet`` tables.

    Each property is a plain Parquet scan, so column pruning and filter pushdown
    reach the files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def uploads(self) -> DataFrame:
        return self.table("uploads")

    @cached_property
    def frame_events(self) -> DataFrame:
        return self.table("frame_events")

    @cached_property
    def frame_objects(self) -> DataFrame:
        return self.table("frame_objects")

    @cached_property
    def detector_outputs(self) -> DataFrame:
        return self.table("detector_outputs")

    @cached_property
    def camera_registry(self) -> DataFrame:
        return self.table("camera_registry")

    @cached_property
    def vehicle_types(self) -> DataFrame:
        return self.table("vehicle_types")

    @cached_property
    def camera_rules(self) -> DataFrame:
        return self.table("camera_rules")

    @cached_property
    def image_registry(self) -> DataFrame:
        return self.table("image_registry")

    @cached_property
    def flow_facts(self) -> DataFrame:
        return self.table("flow_facts")
