"""Running aggregates over the queue stream.

Reject monitor: a native streaming aggregation (complete mode) of malformed
deliveries per hour and reason; Spark's state store and checkpoint make restarts
exact, and the state is one row per (hour, reason).

Hourly flow and congestion counts: every event counts once, with the values of its
first valid delivery. A streaming deduplication would keep an arbitrary delivery
when two arrive in one micro-batch, so these run per micro-batch instead: the
batch's first deliveries minus events seen in earlier micro-batches are measured,
their per-key counts are stored as the micro-batch's delta (replacing only that
micro-batch's partition, so a replay cannot double them), and the table is the sum
of the deltas.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.functions.timeparse import truncate_to_hour
from roadcount.operators import measure
from roadcount.plans.storage import replace_partition
from roadcount.plans.warehouse import id_bucket, last_version, path_exists, publish_version, version_path
from roadcount.session import checkpointed, new_run_folder
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables
from roadcount.streaming.frames import queue_stream


def reject_counts_stream(spark: SparkSession, queue_path: str, out_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the reject monitor; each micro-batch publishes a new version of the table."""
    rejects = queue.malformed_deliveries(queue_stream(spark, queue_path, max_files_per_trigger))
    counts = rejects.groupBy(truncate_to_hour(F.col("enqueued_at")).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("rejects")
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        publish_version(batch, out_path)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def streaming_reject_monitor(spark: SparkSession, source: str) -> DataFrame:
    root = new_run_folder(spark, "reject_monitor")
    query = reject_counts_stream(spark, f"{source.rstrip('/')}/frame_events.parquet", f"{root}/table", f"{root}/_checkpoint")
    query.awaitTermination()
    last = last_version(spark, f"{root}/table")
    if last is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, reason string, rejects bigint")
    return spark.read.parquet(version_path(f"{root}/table", last))


class DeltaTable:
    """A running aggregate kept as per-micro-batch deltas plus periodic snapshots,
    and the events already counted.

    Every ``snapshot_every`` micro-batches the latest snapshot and the deltas after
    it are folded into a new snapshot, recorded in a small log only once it is
    fully written. Reads take the latest logged snapshot plus the deltas after it
    (partition-pruned by batch), so a read does not grow with the stream's age.
    Replaying a micro-batch rewrites its own partitions only.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], sums: list[str], snapshot_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.sums = sums
        self.snapshot_every = snapshot_every

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_partition(self, df: DataFrame, name: str, column: str, value: int) -> None:
        replace_partition(df, self._path(name), column, value)

    def seen(self, before: int, buckets: list[int] | None = None) -> DataFrame:
        """Events counted by micro-batches before ``before``, read only from the
        given id buckets when ``buckets`` is set."""
        path = self._path("seen")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "event_id string")
        rows = self.spark.read.schema("event_id string, batch bigint, id_bucket int").parquet(path).where(F.col("batch") < before)
        if buckets is not None:
            rows = rows.where(F.col("id_bucket").isin(buckets))
        return rows.select("event_id")

    def append_seen(self, events: DataFrame, batch_id: int) -> None:
        # appended, bucketed by id: a replayed micro-batch only adds duplicates,
        # which the anti-join ignores, and the batch filter hides them from itself
        rows = events.select("event_id").withColumns(
            {"id_bucket": id_bucket(F.col("event_id")), "batch": F.lit(batch_id).cast("bigint")}
        )
        rows.write.mode("append").partitionBy("id_bucket").parquet(self._path("seen"))

    def _latest_snapshot(self, upto: int | None = None) -> int | None:
        path = self._path("snapshot_log")
        if not path_exists(self.spark, path):
            return None
        log = self.spark.read.parquet(path)
        if upto is not None:
            log = log.where(F.col("upto") <= upto)
        return log.agg(F.max("upto").alias("u")).first()["u"]

    def _folded(self, upto: int, schema: str) -> DataFrame:
        """Aggregate as of micro-batch ``upto``: latest snapshot at or before it plus
        the deltas after the snapshot, up to ``upto``."""
        snap = self._latest_snapshot(upto)
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(self._path("snapshots")).where(F.col("upto") == snap).drop("upto"))
        if path_exists(self.spark, self._path("deltas")):
            deltas = self.spark.read.parquet(self._path("deltas")).where(F.col("batch") <= upto)
            if snap is not None:
                deltas = deltas.where(F.col("batch") > snap)
            parts.append(deltas.drop("batch"))
        if not parts:
            return self.spark.createDataFrame([], schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        return rows.groupBy(*self.keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in self.sums])

    def record(self, batch_id: int, events: DataFrame, deltas: DataFrame, schema: str) -> None:
        self.append_seen(events, batch_id)
        self.add(batch_id, deltas, schema)

    def add(self, batch_id: int, deltas: DataFrame, schema: str) -> None:
        """Store the changes of one micro-batch, in place of those it stored before."""
        self.write_partition(deltas, "deltas", "batch", batch_id)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            folded = checkpointed(self._folded(batch_id, schema))
            self.write_partition(folded, "snapshots", "upto", batch_id)
            log = self.spark.createDataFrame([(batch_id,)], "upto long")
            log.write.mode("append").parquet(self._path("snapshot_log"))

    def table(self, schema: str, upto: int | None = None) -> DataFrame:
        """The current aggregate, or that as of micro-batch ``upto``."""
        if upto is not None:
            return self._folded(upto, schema)
        if not path_exists(self.spark, self._path("deltas")):
            return self.spark.createDataFrame([], schema)
        last = self.spark.read.parquet(self._path("deltas")).agg(F.max("batch").alias("b")).first()["b"]
        return self._folded(int(last), schema)


def start_measured_stream(
    spark: SparkSession,
    queue_path: str,
    table: DeltaTable,
    frame_objects: DataFrame,
    detector_outputs: DataFrame,
    camera_rules: DataFrame,
    record: Callable[[int, DataFrame, DataFrame], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that measures each event once, at its first valid delivery.
    ``record`` gets each micro-batch's number, new work items and measured frames; it must
    note the items in ``table`` and bear being called again with the same ones."""

    def load(batch: DataFrame, epoch_id: int) -> None:
        items = queue.event_work_items_of(batch).persist(StorageLevel.MEMORY_AND_DISK)
        ids = items.select("event_id")
        # probe the growing seen-events table with this micro-batch's ids, reading
        # only the id buckets they fall in (at most the bucket count)
        touched = [r["b"] for r in ids.select(id_bucket(F.col("event_id")).alias("b")).distinct().collect()]
        seen = table.seen(epoch_id, touched).join(ids, "event_id", "left_semi")
        fresh = items.join(seen, "event_id", "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
        own_objects = measure.objects_of_batch(fresh, frame_objects)
        own_runs = measure.runs_of_batch(fresh, detector_outputs)
        record(epoch_id, fresh, measure.measure_frames(fresh, own_objects, own_runs, camera_rules))
        fresh.unpersist()
        items.unpersist()

    return (
        queue_stream(spark, queue_path, max_files_per_trigger)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_flow_delta(frames: DataFrame) -> DataFrame:
    return frames.groupBy("camera_id", truncate_to_hour(F.col("fact_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("total").alias("vehicles"),
        F.count_if(F.col("congestion_level") == "High").alias("high_frames"),
    )


def congestion_count_delta(frames: DataFrame) -> DataFrame:
    return frames.groupBy("camera_id", "congestion_level").agg(F.count(F.lit(1)).alias("frames"))


def _run(spark: SparkSession, source: str, name: str, keys, sums, aggregate, schema: str) -> DataFrame:
    t = SourceTables(spark, source)
    root = new_run_folder(spark, name)
    table = DeltaTable(spark, root, keys, sums)
    query = start_measured_stream(
        spark, f"{t.folder}/frame_events.parquet", table, t.frame_objects, t.detector_outputs, t.camera_rules,
        lambda number, items, frames: table.record(number, items, aggregate(frames), schema), f"{root}/_checkpoint",
    )
    query.awaitTermination()
    return table.table(schema)


def streaming_hourly_flow(spark: SparkSession, source: str) -> DataFrame:
    """Hourly frames, road users and High frames per camera from the queue stream."""
    return _run(
        spark, source, "streaming_hourly_flow", ["camera_id", "hour_start"], ["frames", "vehicles", "high_frames"],
        hourly_flow_delta, "camera_id string, hour_start timestamp_ntz, frames bigint, vehicles bigint, high_frames bigint",
    )


def streaming_congestion_counts(spark: SparkSession, source: str) -> DataFrame:
    """Running frames per camera and congestion level from the queue stream."""
    return _run(
        spark, source, "streaming_congestion_counts", ["camera_id", "congestion_level"], ["frames"],
        congestion_count_delta, "camera_id string, congestion_level string, frames bigint",
    )
