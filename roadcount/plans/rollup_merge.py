"""An hourly rollup kept current by merging newly loaded batches.

The table is a sum of merges. Each merge adds what its frames contribute and takes back
what earlier loads of the same frames had contributed, so a frame counts with its latest
load only, even if its camera or hour changed. Stored facts are never read again: one
narrow row per frame, with its contribution, is kept beside the rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.timeparse import truncate_to_hour
from roadcount.plans.rollups import current_frames_with_classes
from roadcount.plans.storage import replace_partition
from roadcount.plans.warehouse import path_exists
from roadcount.session import new_run_folder
from roadcount.sources.tables import SourceTables
from roadcount.streaming.monitors import DeltaTable

KEYS = ["camera_id", "hour_start"]
SUMS = ["frames", *rules.CLASS_COLUMNS, "vehicles", "high_frames", "inference"]
ROLLUP = "camera_id string, hour_start timestamp_ntz, " + ", ".join(f"{c} bigint" for c in SUMS)
FRAMES = f"event_id string, load_batch bigint, {ROLLUP}, merge bigint"


def frame_contributions(facts: DataFrame) -> DataFrame:
    """What each frame adds to its camera and hour, from the frame's latest load in ``facts``."""
    loads = facts.groupBy("event_id").agg(F.max("load_batch").alias("load_batch"))
    frames = current_frames_with_classes(facts).join(loads, "event_id")
    return frames.select(
        "event_id",
        "load_batch",
        "camera_id",
        truncate_to_hour(F.col("timestamp")).alias("hour_start"),
        F.lit(1).cast("bigint").alias("frames"),
        *rules.CLASS_COLUMNS,
        F.col("total").alias("vehicles"),
        (F.col("congestion_level") == "High").cast("bigint").alias("high_frames"),
        F.col("inference_time_ms").cast("bigint").alias("inference"),
    )


class MergedRollup:
    """A stored hourly rollup under ``root``.

    A merge first notes its frames, then its changes per camera and hour, and last the load
    batches it covers. Readers take finished merges only; one that failed is done again in
    its place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.changes = DeltaTable(spark, f"{self.root}/rollup", KEYS, SUMS)

    def _merges(self) -> DataFrame:
        schema = "load_batch bigint, merge bigint"
        path = f"{self.root}/merges"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _frames(self, before: int) -> DataFrame:
        path = f"{self.root}/frames"
        table = self.spark.read.schema(FRAMES).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], FRAMES)
        return table.where(F.col("merge") < before)

    def merge(self, facts: DataFrame) -> bool:
        """Merge the load batches of ``facts`` that were not merged before; whether there were any."""
        number = (self._merges().agg(F.max("merge")).first()[0] or 0) + 1
        new = facts.join(self._merges().select("load_batch"), "load_batch", "left_anti")
        batches = new.select("load_batch").distinct()
        if new.isEmpty():
            return False
        replace_partition(frame_contributions(new), f"{self.root}/frames", "merge", number)
        frames = self.spark.read.schema(FRAMES).parquet(f"{self.root}/frames").where(F.col("merge") == number)
        loads = frames.select("event_id", F.col("load_batch").alias("new_load"))
        known = self._frames(number).join(loads, "event_id")
        # of several earlier loads only the latest still counts; a later one than the new stays
        latest = known.groupBy("event_id").agg(F.max_by(F.struct("load_batch", *KEYS, *SUMS), "load_batch").alias("old"), F.max("new_load").alias("new_load"))
        outdated = latest.where("old.load_batch > new_load").select("event_id")
        added = frames.join(outdated, "event_id", "left_anti").select(*KEYS, *SUMS)
        removed = latest.where("old.load_batch < new_load").select(*(F.col(f"old.{c}") for c in KEYS), *((-F.col(f"old.{c}")).alias(c) for c in SUMS))
        changes = added.unionByName(removed).groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
        self.changes.add(number, changes, ROLLUP)
        replace_partition(batches, f"{self.root}/merges", "merge", number)
        return True

    def table(self) -> DataFrame:
        """The rollup after the last finished merge."""
        last = self._merges().agg(F.max("merge")).first()[0] or 0
        rows = self.changes.table(ROLLUP, upto=last).where("frames > 0")
        return rows.withColumn("avg_inference", F.col("inference") / F.col("frames")).drop("inference")


def hourly_rollup_incremental(spark: SparkSession, source: str, stored_up_to: int = 500) -> DataFrame:
    """The hourly rollup of the loads up to ``stored_up_to``, with the later ones merged in."""
    facts = SourceTables(spark, source).flow_facts
    rollup = MergedRollup(spark, new_run_folder(spark, "hourly_rollup"))
    rollup.merge(facts.where(F.col("load_batch") <= stored_up_to))
    rollup.merge(facts.where(F.col("load_batch") > stored_up_to))
    return rollup.table()
