"""Alerts while frames arrive: three congested or three empty frames in a row.

A frame raises an alert when it and the two frames before it, in delivery order, are
congested (or empty) and the one before those is not. So all that must be known of a
camera's past is its last three frames. They are kept per camera after each micro-batch,
which makes the alerts independent of where the stream is cut or restarted.

Within a micro-batch frames are compared per camera and stretch of deliveries; the last
frames of a stretch are handed on to the next, so no task holds all frames of a camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcount.plans.warehouse import path_exists
from roadcount.session import new_run_folder
from roadcount.sources.tables import SourceTables
from roadcount.streaming.monitors import DeltaTable, start_measured_stream

RUN = 3  # frames in a row
STRETCH = 20_000  # deliveries
FRAME = "struct<delivery_id: bigint, total: bigint, high: boolean>"
ALERTS = "delivery_id bigint, event_id string, camera_id string, kind string, vehicles bigint"
LAST_FRAMES = f"camera_id string, last array<{FRAME}>"


def last_of(frames: Column) -> Column:
    """The last frames of an array, as many as a run needs."""
    return F.slice(frames, F.greatest(F.size(frames) - RUN + 1, F.lit(1)), RUN)


def alerts_and_last_frames(frames: DataFrame, before: DataFrame, stretch: int = STRETCH) -> tuple[DataFrame, DataFrame]:
    """The alerts that ``frames`` (delivery_id, event_id, camera_id, total,
    congestion_level) raise, and the last frames of every camera after them. ``before``
    holds each camera's last frames so far."""
    frame = F.struct("delivery_id", F.col("total").cast("bigint").alias("total"), (F.col("congestion_level") == "High").alias("high"))
    rows = frames.select("delivery_id", "event_id", "camera_id", frame.alias("frame"), F.floor(F.col("delivery_id") / stretch).alias("stretch"))
    inside = Window.partitionBy("camera_id", "stretch").orderBy("delivery_id")
    rows = rows.withColumn("recent", F.collect_list("frame").over(inside.rowsBetween(-RUN, -1)))
    ends = rows.groupBy("camera_id", "stretch").agg(F.max_by(F.concat("recent", F.array("frame")), "delivery_id").alias("last"))
    # every stretch has a frame at least, so as many stretches as a run has frames are enough
    ends = ends.unionByName(before.select("camera_id", F.lit(-1).cast("bigint").alias("stretch"), "last"))
    earlier = Window.partitionBy("camera_id").orderBy("stretch").rowsBetween(-RUN, -1)
    carried = ends.withColumn("carried", F.flatten(F.collect_list("last").over(earlier)))
    known = last_of(F.array_sort(F.array_distinct(F.concat("carried", "recent"))))
    joined = rows.join(carried.select("camera_id", "stretch", "carried"), ["camera_id", "stretch"]).withColumn("known", known)

    def third(flag) -> Column:
        row = F.reverse(F.transform("known", flag))  # the latest first
        two = F.coalesce(F.try_element_at(row, F.lit(1)) & F.try_element_at(row, F.lit(2)), F.lit(False))
        return flag(F.col("frame")) & two & ~F.coalesce(F.try_element_at(row, F.lit(3)), F.lit(False))

    kind = F.when(third(lambda f: f["high"]), "high_congestion").when(third(lambda f: f["total"] == 0), "stuck_zero")
    latest = F.slice(F.reverse("known"), 1, RUN - 1)
    vehicles = F.aggregate(latest, F.col("frame.total"), lambda n, f: n + f["total"])
    alerts = joined.select("delivery_id", "event_id", "camera_id", kind.alias("kind"), vehicles.alias("vehicles")).where("kind is not null")
    last = ends.groupBy("camera_id").agg(last_of(F.array_sort(F.array_distinct(F.flatten(F.collect_list("last"))))).alias("last"))
    return alerts, last


class AlertTable(DeltaTable):
    """The alerts of each micro-batch, the events already seen, and each camera's last
    frames as of each micro-batch. Repeating a micro-batch replaces what it wrote."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, keys=[], sums=[])

    def _read(self, name: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], f"{schema}, batch bigint")
        return self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.root}/{name}")

    def alerts(self) -> DataFrame:
        return self._read("alerts", ALERTS).drop("batch")

    def last_frames(self, before: int) -> DataFrame:
        """Each camera's last frames as micro-batches before ``before`` left them."""
        table = self._read("last_frames", LAST_FRAMES).where(F.col("batch") < before)
        newest = table.agg(F.max("batch")).first()[0]
        return table.where(F.col("batch") == F.lit(newest)).drop("batch")

    def add(self, number: int, items: DataFrame, frames: DataFrame) -> None:
        measured = frames.join(items.select("event_id", "delivery_id"), "event_id").persist()
        alerts, last = alerts_and_last_frames(measured, self.last_frames(number))
        self.write_partition(alerts, "alerts", "batch", number)
        self.write_partition(last, "last_frames", "batch", number)
        self.append_seen(items, number)
        measured.unpersist()


def start_camera_alerts(
    table: AlertTable, queue_path: str, frame_objects: DataFrame, detector_outputs: DataFrame, camera_rules: DataFrame, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Add the alerts of all deliveries that wait in the queue to ``table``."""
    return start_measured_stream(
        table.spark, queue_path, table, frame_objects, detector_outputs, camera_rules, table.add, f"{table.root}/_checkpoint", max_files_per_trigger
    )


def stream_camera_alerts(spark: SparkSession, source: str) -> DataFrame:
    """The alerts of a source folder's queue, read as a stream."""
    t = SourceTables(spark, source)
    table = AlertTable(spark, new_run_folder(spark, "stream_camera_alerts"))
    start_camera_alerts(table, f"{t.folder}/frame_events.parquet", t.frame_objects, t.detector_outputs, t.camera_rules).awaitTermination()
    return table.alerts()
