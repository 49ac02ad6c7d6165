"""Jobs that run a caller's model over stored images: loading uploads in one go, counting
loaded frames anew after a detector upgrade, and masking images for long-term storage.

Each job can be run again at any time and then does only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.grading import congestion_level
from roadcount.operators import measure
from roadcount.operators.detect import Detector, detect_objects, run_on_images
from roadcount.operators.dimensions import keep_latest
from roadcount.operators.facts import current_frames
from roadcount.operators.selection import pick_rows
from roadcount.plans.ingest import ObjectStore, ingest
from roadcount.plans.loading import drain_queue, prepared_warehouse
from roadcount.plans.reports import fetch_frames_by_uri_of
from roadcount.plans.storage import replace_partition
from roadcount.plans.warehouse import Warehouse, path_exists
from roadcount.session import checkpointed, new_run_folder
from roadcount.sources.tables import SourceTables

NO_RUNS = "image_id string, run_at timestamp_ntz, class_ids array<int>, elapsed_ms bigint, error string"
NO_RULES = "camera_id string, vehicle_type_id int, num int, den int, delta int"
REMEASURED = "event_id string, image_id string, detector string, class_ids array<int>, error string, elapsed_ms bigint, run_at timestamp_ntz, batch_id bigint"
MASKED = "s3_uri string, s3_key string, mime_type string, content binary, error string, masked_at timestamp_ntz, status string"

Masker = Callable[[bytes], bytes]


# --- from upload to fact ---------------------------------------------------------------


def load_uploads(uploads: DataFrame, store: ObjectStore, wh: Warehouse, detector_factory: Callable[[], Detector]) -> DataFrame:
    """Store the uploads, queue their events, detect each queued frame from its own object
    and load it. Returns the fact rows of these uploads, with their upload_key."""
    spark = wh.spark
    receipts = checkpointed(ingest(uploads, store).select("upload_key", "event_id"))
    no_runs, no_rules = spark.createDataFrame([], NO_RUNS), spark.createDataFrame([], NO_RULES)
    drain_queue(wh, store.queue(), store.objects(), no_runs, no_rules, detector_factory=detector_factory)
    return wh.facts().join(receipts, "event_id")


def uploads_to_warehouse(spark: SparkSession, source: str, detector_factory: Callable[[], Detector]) -> DataFrame:
    """Take a source folder's uploads into an empty store, queue and warehouse."""
    root = new_run_folder(spark, "uploads_to_warehouse")
    facts = load_uploads(SourceTables(spark, source).uploads, ObjectStore(spark, f"{root}/store"), Warehouse(spark, f"{root}/warehouse"), detector_factory)
    return facts.select("upload_key", "vehicle_type_id", "camera_id", "timestamp", "count", "congestion_level", "count_source")


# --- a new detector --------------------------------------------------------------------


def remeasure(wh: Warehouse, frame_objects: DataFrame, detector_factory: Callable[[], Detector], detector: str) -> int | None:
    """Count all loaded frames whose image is still stored again, as a new load.

    ``detector`` names the detector and its version: frames that it has seen in an earlier
    run of this job are left out. Frames on which it fails keep their counts; the error is
    stored with the runs (``remeasured``). Returns the load batch, or None if no frame is new.
    """
    seen = wh.read_committed("remeasured", REMEASURED).where(F.col("detector") == detector).select("event_id")
    loaded = current_frames(wh.facts()).select("event_id", "image_id", "camera_id", F.col("timestamp").alias("fact_time"))
    frames = checkpointed(loaded.join(seen, "event_id", "left_anti"))
    images = wh.images().join(frames.select("image_id"), "image_id", "left_semi")
    contents = fetch_frames_by_uri_of(images, frame_objects).where("found").select("image_id", "content")
    if contents.select("image_id").isEmpty():
        return None
    batch = wh.begin_batch()
    runs = detect_objects(contents, detector_factory).withColumns({"detector": F.lit(detector), "run_at": F.current_timestamp().cast("timestamp_ntz")})
    replace_partition(frames.select("event_id", "image_id").join(runs, "image_id"), wh.path("remeasured"), "batch_id", batch)
    stored = wh.read("remeasured", REMEASURED).where((F.col("batch_id") == batch) & F.col("error").isNull())
    counted = stored.join(frames, ["event_id", "image_id"]).withColumns(measure.class_counts(F.col("class_ids")))
    total = sum((F.col(c) for c in rules.CLASS_COLUMNS[1:]), F.col(rules.CLASS_COLUMNS[0]))
    graded = counted.withColumns({"congestion_level": congestion_level(total), "count_source": F.lit(rules.SOURCE_MODEL), "inference_time_ms": F.col("elapsed_ms")})
    wh.write_facts(measure.frame_fact_rows(graded).withColumn("load_batch", F.lit(batch).cast("bigint")), batch)
    wh.write_commit(batch, None)
    return batch


def remeasure_history(spark: SparkSession, source: str, detector_factory: Callable[[], Detector], detector: str) -> DataFrame:
    """Count a source folder's loaded frames with a new detector: the fact rows added."""
    t = SourceTables(spark, source)
    wh = prepared_warehouse(spark, t, "remeasure_history")
    batch = remeasure(wh, t.frame_objects, detector_factory, detector)
    added = wh.facts().where(F.col("load_batch") == F.lit(batch))
    return added.select("event_id", "timestamp", "camera_id", "vehicle_type_id", "count", "congestion_level", "image_id", "inference_time_ms")


# --- long-term storage -----------------------------------------------------------------


class MaskedStore:
    """Masked copies of images, and the images that could not be masked.

    Rows are only ever added. If a run breaks off, those it wrote stay valid and the next
    run masks the rest. Original bytes are neither written nor shuffled.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/masked_objects"

    def _rows(self, status: str) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], MASKED)
        return self.spark.read.schema(MASKED).parquet(self.path).where(F.col("status") == status)

    def masked(self) -> DataFrame:
        return self._rows("masked")

    def failed(self) -> DataFrame:
        """Images that no run has masked so far, each with its latest error."""
        rows = self._rows("failed").join(self.masked().select("s3_uri"), "s3_uri", "left_anti")
        return keep_latest(rows, "s3_uri", order="masked_at")

    def add(self, frame_objects: DataFrame, masker_factory: Callable[[], Masker]) -> None:
        """Mask those objects that are new or failed before."""
        done = self.masked().select("s3_uri")
        missing = frame_objects.select("s3_uri").join(done, "s3_uri", "left_anti")
        objects = pick_rows(frame_objects, missing, done, ["s3_uri"]).select("s3_uri", "s3_key", "mime_type", "content")
        tried = run_on_images(objects, masker_factory, "masked", "binary").withColumnRenamed("masked", "content")
        status = F.when(F.col("error").isNull(), "masked").otherwise("failed")
        rows = tried.withColumns({"status": status, "masked_at": F.current_timestamp().cast("timestamp_ntz")})
        rows.drop("elapsed_ms").write.mode("append").partitionBy("status").parquet(self.path)


def mask_stored_frames(spark: SparkSession, source: str, masker_factory: Callable[[], Masker]) -> DataFrame:
    """Mask all stored images of a source folder: one row per object."""
    store = MaskedStore(spark, new_run_folder(spark, "mask_stored_frames"))
    store.add(SourceTables(spark, source).frame_objects, masker_factory)
    return store.masked().unionByName(store.failed()).select("s3_uri", "s3_key", "mime_type", "status", "content")
