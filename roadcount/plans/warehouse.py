"""The Parquet star schema and the loads that keep it free of duplicates.

Layout under a warehouse root:

    facts/event_date=D/batch_id=N/   fact rows (five per frame) with load_batch and
                                     count_source; batch_id is the writing run
    images/batch_id=N/               image dimension rows as inserted
    cameras/version=V/               camera dimension, latest row per camera
    vehicles/version=V/              vehicle type dimension, latest row per type;
                                     readers take the last complete version
    detections/batch_id=N/           detector runs made while loading
    rejects/batch_id=N/              quarantined queue deliveries with a reason
    event_index/id_bucket=K/         event ids with the batch that stored them,
                                     bucketed by a hash of the id, appended per
                                     batch (batch 0: the external facts)
    attempts/batch_id=N/             one row per batch that began to write, or for the
                                     last of several batches that began together
    commits/batch_id=N/              one row per finished batch: the last delivery
                                     it consumed, and its micro-batch if a stream
                                     wrote it
    corrections/batch_id=N/          detector runs that replaced counts loaded earlier

A frame batch N writes its rows with load_batch = batch_id = N: images, then facts,
then its commit. Readers see the rows of committed batches only. A job that starts again
after a crash takes a new number, above all that ever began, so partial output stays
invisible however the work is cut next time. Streams do the same: a micro-batch that was
committed is never loaded again, any other is loaded under a new number. Streams, drains
and corrections may therefore take turns on one warehouse. Fact and image tables that
already exist elsewhere are registered as external parts and read in place (never
copied); their rows keep their own load_batch values and count as batch 0.

The event index answers "is this event stored already?" without reading the
fact table: one narrow row per event instead of five fact rows, sorted by id
within each bucket. A batch's ids are joined on (id_bucket, event_id) after the index
partitions are pruned to the buckets the batch touches - a small share of the
index for frequent small micro-batches. External facts are indexed once, on first
use. Rows are appended; those of batches without a commit are ignored.

Fact files are range-partitioned on (event_date, camera_id, timestamp) before the
write: tasks stay balanced even when one camera dominates, each date gets few
files, and files are sorted for min/max data skipping on camera and time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadcount import schemas
from roadcount.operators.dimensions import keep_latest


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Warehouse:
    """Paths and reads of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str, external_facts: DataFrame | None = None, external_images: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.external_facts = external_facts
        self.external_images = external_images

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, schema) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read_committed(self, table: str, schema) -> DataFrame:
        """The rows that finished batches wrote, and those indexed from external facts."""
        done = self.commits().select("batch_id").union(self.spark.range(EXTERNAL_BATCH, EXTERNAL_BATCH + 1))
        return self.read(table, schema).join(done, "batch_id", "left_semi")

    def dimension(self, table: str, schema) -> DataFrame:
        """The last complete version of a dimension."""
        last = last_version(self.spark, self.path(table))
        if last is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(version_path(self.path(table), last))

    # --- tables ---------------------------------------------------------------------

    def facts(self) -> DataFrame:
        """All stored fact rows with their load_batch and count_source (null for
        rows of the external part)."""
        own = self.read_committed("facts", FACTS_STORED).drop("event_date", "batch_id")
        if self.external_facts is None:
            return own
        ext = self.external_facts.select(*schemas.STORED_FACT_COLUMNS).withColumn("count_source", F.lit(None).cast("string"))
        return ext.unionByName(own)

    def images(self) -> DataFrame:
        own = self.read_committed("images", IMAGES_STORED).drop("batch_id")
        if self.external_images is None:
            return own
        return self.external_images.select(*[f.name for f in schemas.WAREHOUSE_IMAGES.fields]).unionByName(own)

    def rejects(self) -> DataFrame:
        return self.read_committed("rejects", REJECTS_STORED)

    def detections(self, batch_id: int | None = None) -> DataFrame:
        """Detector runs that finished loads stored, or those of one batch."""
        if batch_id is None:
            return self.read_committed("detections", DETECTIONS)
        return self.read("detections", DETECTIONS).where(F.col("batch_id") == batch_id)

    def commits(self) -> DataFrame:
        return self.read("commits", COMMITS)

    def last_commit(self) -> tuple[int | None, int | None]:
        """(batch_id, last consumed delivery_id) of the latest commit, or Nones."""
        row = self.commits().agg(F.max("batch_id").alias("b"), F.max("last_delivery_id").alias("d")).first()
        return (row["b"], row["d"])

    def begin_batch(self, count: int = 1) -> int:
        """Take the next batch number for a job that is about to write, or the first of
        the next ``count`` numbers."""
        batch = self.next_batch()
        self.write_attempt(batch + count - 1)
        return batch

    def micro_batch_is_done(self, epoch: int) -> bool:
        """Whether the stream's micro-batch ``epoch`` was committed."""
        return not self.commits().where(F.col("stream_epoch") == epoch).isEmpty()

    def next_batch(self) -> int:
        """Number of the next frame batch: above every batch that ever began and every
        load_batch of the external facts and images."""
        begun = self.read("attempts", "batch_id long, began_at timestamp_ntz").agg(F.max("batch_id").alias("b")).first()["b"]
        if begun is not None:
            return int(begun) + 1
        external = [t.agg(F.max("load_batch").alias("b")).first()["b"] for t in (self.external_facts, self.external_images) if t is not None]
        return max([0, *(int(b) for b in external if b is not None)]) + 1

    # --- writes ---------------------------------------------------------------------

    def write_partitions(self, df: DataFrame, table: str, partition_by: list[str]) -> None:
        """Replace exactly the partitions present in ``df`` (dynamic overwrite)."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(table))
        )

    def write_attempt(self, batch_id: int) -> None:
        """Note that ``batch_id`` begins to write, so that no other run takes its number."""
        row = self.spark.range(batch_id, batch_id + 1, 1, 1).toDF("batch_id")
        self.write_partitions(row.withColumn("began_at", F.current_timestamp().cast("timestamp_ntz")), "attempts", ["batch_id"])

    def write_facts(self, facts: DataFrame, batch_id: int | Column, tasks: int | None = None) -> None:
        """Write a batch's fact rows; ``tasks`` is 1 for a batch too small to be spread."""
        rows = facts.withColumns({"event_date": F.to_date(F.col("timestamp")), "batch_id": batch_number(batch_id)})
        n = tasks or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        placed = rows.coalesce(1) if n == 1 else rows.repartitionByRange(n, "event_date", "camera_id", "timestamp")
        ordered = placed.sortWithinPartitions(
            "event_date", "camera_id", "timestamp", "vehicle_type_id"
        )
        self.write_partitions(ordered.select(*FACTS_STORED.fieldNames()), "facts", ["event_date", "batch_id"])

    def write_images(self, images: DataFrame, batch_id: int | Column, tasks: int | None = None) -> None:
        rows = images.withColumn("batch_id", batch_number(batch_id)).select(*IMAGES_STORED.fieldNames())
        n = tasks or max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 4)
        self.write_partitions(rows.coalesce(1) if n == 1 else rows.repartition(n), "images", ["batch_id"])

    def write_detections(self, runs: DataFrame, batch_id: int) -> None:
        self.write_partitions(runs.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "detections", ["batch_id"])

    def write_rejects(self, rejects: DataFrame, batch_id: int | Column) -> None:
        """Write malformed deliveries of one batch, or of several by a column."""
        rows = rejects.withColumn("batch_id", batch_number(batch_id)).select(*REJECTS_STORED.fieldNames())
        self.write_partitions(rows, "rejects", ["batch_id"])

    def write_index(self, event_ids: DataFrame, batch_id: int | Column) -> None:
        """Index the events of one batch, or of several by a column."""
        numbered = event_ids.select("event_id", batch_number(batch_id).alias("batch_id")).distinct()
        rows = numbered.withColumn("id_bucket", id_bucket(F.col("event_id")))
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            rows.repartitionByRange(n, "id_bucket", "event_id")
            .sortWithinPartitions("id_bucket", "event_id")
            .select(*INDEX_STORED.fieldNames())
            .write.mode("append")
            .partitionBy("id_bucket")
            .parquet(self.path("event_index"))
        )

    def external_is_indexed(self) -> bool:
        return self.external_facts is None or self.exists("event_index_external_done")

    def index_external(self) -> None:
        """Index the external facts, once. It pays for loads of many small batches; a
        single one looks its events up in the facts themselves."""
        if not self.external_is_indexed():
            self.write_index(self.external_facts.select("event_id"), EXTERNAL_BATCH)
            self.spark.createDataFrame([(EXTERNAL_BATCH,)], "batch_id long").write.mode("overwrite").parquet(
                self.path("event_index_external_done")
            )

    def event_index(self) -> DataFrame:
        """(event_id, id_bucket) of the events that finished batches stored, and those of
        the external facts once ``index_external`` ran."""
        return self.read_committed("event_index", INDEX_STORED).select("event_id", "id_bucket")

    def write_commit(self, batch_id: int, last_delivery_id: int | None, stream_epoch: int | None = None) -> None:
        row = self.spark.range(batch_id, batch_id + 1, 1, 1).select(
            F.col("id").alias("batch_id"),
            F.lit(last_delivery_id).cast("bigint").alias("last_delivery_id"),
            F.lit(stream_epoch).cast("bigint").alias("stream_epoch"),
        )
        self.write_partitions(row.withColumn("committed_at", F.current_timestamp().cast("timestamp_ntz")), "commits", ["batch_id"])

    # --- set-up ---------------------------------------------------------------------

    def create_tables(self) -> list[str]:
        """Create the fact, image, camera and vehicle type tables if absent; existing
        data is left alone. Returns the tables created."""
        created = []
        empties = {
            "facts": (FACTS_STORED, ["event_date", "batch_id"]),
            "images": (IMAGES_STORED, ["batch_id"]),
        }
        for table, (schema, parts) in empties.items():
            if not self.exists(table):
                self.spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(*parts).parquet(self.path(table))
                created.append(table)
        for table, schema in {"cameras": schemas.DIM_CAMERAS, "vehicles": schemas.DIM_VEHICLES}.items():
            if last_version(self.spark, self.path(table)) is None:
                publish_version(self.spark.createDataFrame([], schema), self.path(table))
                created.append(table)
        return created


COMMITS = "batch_id long, last_delivery_id long, stream_epoch long, committed_at timestamp_ntz"
DETECTIONS = "event_id string, image_id string, class_ids array<int>, error string, elapsed_ms bigint, run_at timestamp_ntz, batch_id long"
EXTERNAL_BATCH = 0
INDEX_BUCKETS = 64
INDEX_STORED = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("id_bucket", T.IntegerType()),
    ]
)


def batch_number(batch_id: int | Column) -> Column:
    return (batch_id if isinstance(batch_id, Column) else F.lit(batch_id)).cast("bigint")


def id_bucket(event_id):
    """Hash bucket of an event id in the event index."""
    return F.pmod(F.xxhash64(event_id), F.lit(INDEX_BUCKETS)).cast("int")
FACTS_STORED = T.StructType(list(schemas.WAREHOUSE_FACTS.fields) + [T.StructField("batch_id", T.LongType())])
IMAGES_STORED = T.StructType(list(schemas.WAREHOUSE_IMAGES.fields) + [T.StructField("batch_id", T.LongType())])
REJECTS_STORED = T.StructType(list(schemas.REJECTS.fields) + [T.StructField("batch_id", T.LongType())])


def version_path(path: str, version: int) -> str:
    return f"{path}/version={version}"


def complete_versions(spark: SparkSession, path: str) -> Iterator[int]:
    """The versions under ``path`` whose write came to its end, newest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    versions = sorted((int(n.partition("=")[2]) for n in names if n.startswith("version=")), reverse=True)
    return (v for v in versions if fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(path, v), "_SUCCESS")))


def last_version(spark: SparkSession, path: str) -> int | None:
    """The newest complete version under ``path``, if any."""
    return next(complete_versions(spark, path), None)


def publish_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as a new version beside the old ones, and return its number. Readers
    switch to it when it is complete; a write that fails leaves them the last one."""
    version = (last_version(df.sparkSession, path) or 0) + 1
    df.write.mode("overwrite").parquet(version_path(path, version))
    return version


def seed_vehicle_types(wh: Warehouse, vehicle_types: DataFrame) -> DataFrame:
    """Merge vehicle type rows into the dimension (latest load_batch per type wins)
    and publish it; seeding the same rows again gives the same dimension."""
    existing = wh.dimension("vehicles", schemas.DIM_VEHICLES)
    merged = keep_latest(existing.unionByName(vehicle_types.select(*[f.name for f in schemas.DIM_VEHICLES.fields])), "vehicle_type_id")
    publish_version(merged, wh.path("vehicles"))
    return wh.dimension("vehicles", schemas.DIM_VEHICLES)


def upsert_cameras(wh: Warehouse, camera_rows: DataFrame) -> DataFrame:
    """Apply camera rows to the dimension: the row with the greatest load_batch per
    camera_id replaces the whole earlier row, nulls included."""
    existing = wh.dimension("cameras", schemas.DIM_CAMERAS)
    merged = keep_latest(existing.unionByName(camera_rows.select(*[f.name for f in schemas.DIM_CAMERAS.fields])), "camera_id")
    publish_version(merged, wh.path("cameras"))
    return wh.dimension("cameras", schemas.DIM_CAMERAS)
