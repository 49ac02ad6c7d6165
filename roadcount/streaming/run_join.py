"""Measuring frames while both they and their detector runs stream in.

Each frame waits for the first detector run of its image within an hour of its delivery.
The runs arrive in the order of their time, so the first one found is final, and a frame's
wait ends once a later run than it may take has arrived. It is then estimated.

Runs that arrived are kept, so it does not matter which of the two streams is ahead. What a
micro-batch writes is named after it and replaced if it is repeated: frames measured, frames
that still wait, runs, and the time of the latest run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcount import rules
from roadcount.operators import measure
from roadcount.plans.warehouse import path_exists
from roadcount.session import checkpointed, new_run_folder
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables
from roadcount.streaming.frames import queue_stream, stream_source_path
from roadcount.streaming.monitors import DeltaTable

WAIT = dt.timedelta(minutes=60)
RUN = "image_id string, run_at timestamp_ntz, class_ids array<int>, elapsed_ms bigint, error string"
ITEM = (
    "event_id string, image_id string, bucket string, s3_key string, uploaded_at timestamp_ntz, camera_id string, "
    "capture_timestamp string, delivery_id bigint, enqueued_at timestamp_ntz"
)
ITEM_COLUMNS = [c.split()[0] for c in ITEM.split(", ")]
COUNTS = [*rules.CLASS_COLUMNS, "total"]
MEASURED = f"event_id string, camera_id string, run_at timestamp_ntz, {', '.join(f'{c} int' for c in COUNTS)}, congestion_level string, count_source string"
MEASURED_COLUMNS = [c.split()[0] for c in MEASURED.split(", ")]


class JoinedFrames(DeltaTable):
    """Frames measured from their own detector run, and those that wait for one."""

    def __init__(self, spark: SparkSession, root: str, frame_objects: DataFrame, camera_rules: DataFrame):
        super().__init__(spark, root, keys=[], sums=[])
        self.frame_objects, self.camera_rules = frame_objects, camera_rules

    def _read(self, name: str, schema: str) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], f"{schema}, batch bigint")
        return self.spark.read.schema(f"{schema}, batch bigint").parquet(f"{self.root}/{name}")

    def _state(self, before: int | None = None) -> tuple[DataFrame, dt.datetime | None]:
        """The waiting frames and the time of the latest run, as the last micro-batch (or
        the last one before ``before``) left them."""
        progress = self._read("progress", "latest_run timestamp_ntz")
        if before is not None:
            progress = progress.where(F.col("batch") < before)
        last = progress.orderBy(F.desc("batch")).first()
        waiting = self._read("waiting", ITEM).where(F.col("batch") == F.lit(last and last["batch"])).drop("batch")
        return waiting, last and last["latest_run"]

    def _with_runs(self, items: DataFrame) -> DataFrame:
        """Each item with the first run of its image in reach, or null."""
        reach = items.agg(F.min("enqueued_at") - F.lit(WAIT), F.max("enqueued_at") + F.lit(WAIT)).first()
        runs = self._read("runs", RUN).where(F.col("run_at").between(F.lit(reach[0]), F.lit(reach[1])))
        near = F.col("run_at").between(F.col("enqueued_at") - F.lit(WAIT), F.col("enqueued_at") + F.lit(WAIT))
        found = items.select("event_id", "image_id", "enqueued_at").join(runs, "image_id").where(near)
        first = found.groupBy("event_id").agg(F.min_by(F.struct("run_at", "class_ids", "elapsed_ms", "error"), "run_at").alias("run"))
        return items.join(first, "event_id", "left")

    def _measured(self, items: DataFrame) -> DataFrame:
        runs = items.where("run is not null").select("event_id", "run.*")
        frames = measure.measure_frames(items.drop("run"), measure.objects_of_batch(items, self.frame_objects), runs, self.camera_rules, "event_id")
        return frames.join(runs.select("event_id", "run_at"), "event_id", "left").select(*MEASURED_COLUMNS)

    def add(self, batch: DataFrame, number: int) -> None:
        """Take in a micro-batch of deliveries (with a body) and detector runs (with an image)."""
        batch = batch.persist()
        self.write_partition(batch.where("image_id is not null").select(*(c.split()[0] for c in RUN.split(", "))), "runs", "batch", number)
        deliveries = batch.where("body is not null").select("delivery_id", "enqueued_at", "body")
        items = queue.event_work_items_of(deliveries).join(deliveries.select("delivery_id", "enqueued_at"), "delivery_id")
        items = checkpointed(items.join(self.seen(number), "event_id", "left_anti").select(*ITEM_COLUMNS))
        waiting, latest = self._state(number)
        latest = max((t for t in (latest, batch.agg(F.max("run_at")).first()[0]) if t), default=None)
        known = checkpointed(self._with_runs(waiting.unionByName(items)))
        is_due = F.col("run").isNotNull() | F.coalesce(F.col("enqueued_at") + F.lit(WAIT) < F.lit(latest), F.lit(False))
        self.write_partition(self._measured(known.where(is_due)), "frames", "batch", number)
        self.write_partition(known.where(~is_due).drop("run"), "waiting", "batch", number)
        self.append_seen(items, number)
        progress = self.spark.createDataFrame([(latest,)], "latest_run timestamp_ntz")
        self.write_partition(progress, "progress", "batch", number)
        batch.unpersist()

    def settled(self) -> DataFrame:
        """Frames whose run arrived or whose wait ended; they never change."""
        return self._read("frames", MEASURED).drop("batch")

    def all_frames(self) -> DataFrame:
        """All frames so far, those that still wait as if no further run came."""
        waiting, _ = self._state()
        return self.settled().unionByName(self._measured(checkpointed(self._with_runs(waiting))))


def start_run_join(table: JoinedFrames, queue_path: str, runs_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add all deliveries and detector runs that wait in two folders to ``table``."""
    reader = table.spark.readStream.schema(RUN)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    runs = reader.parquet(stream_source_path(table.spark, runs_path))
    both = queue_stream(table.spark, queue_path, max_files_per_trigger).unionByName(runs, allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(table.add).option("checkpointLocation", f"{table.root}/_checkpoint")
    return writer.trigger(availableNow=True).start()


def stream_join_detections(spark: SparkSession, source: str) -> DataFrame:
    """Measure a source folder's queue, its deliveries and detector runs read as streams."""
    t = SourceTables(spark, source)
    table = JoinedFrames(spark, new_run_folder(spark, "stream_join_detections"), t.frame_objects, t.camera_rules)
    start_run_join(table, f"{t.folder}/frame_events.parquet", f"{t.folder}/detector_outputs.parquet").awaitTermination()
    return table.all_frames()
