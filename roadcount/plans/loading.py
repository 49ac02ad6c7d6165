"""The frame job: drain pending queue deliveries, measure each new frame once, and
load image and fact rows into the warehouse.

One batch:
  1. pending deliveries = those after the last committed delivery;
  2. malformed ones go to ``rejects`` with their reason;
  3. work items = first valid delivery per event; events the warehouse already
     holds (in earlier batches) are skipped;
  4. frames are measured once (the result is stored for the writes);
  5. new images are written, then the five fact rows per frame, then the commit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.operators import measure
from roadcount.operators.detect import Detector, detect_objects, frames_to_detect
from roadcount.operators.ranking import distributed_rank
from roadcount.plans.warehouse import Warehouse, id_bucket, seed_vehicle_types, upsert_cameras
from roadcount.session import new_run_folder, scratch_folder, stored
from roadcount.sources import queue
from roadcount.sources.tables import SourceTables

RUN_COLUMNS = ["run_at", "class_ids", "elapsed_ms", "error"]
FACT_OUTPUT = [f.name for f in schemas.FACT_ROWS.fields]
DELIVERIES_A_TASK = 50_000  # a round of fewer is measured without a shuffle


def held_event_ids(wh: Warehouse, batch_items: DataFrame) -> DataFrame:
    """Event ids of ``batch_items`` that a finished batch stored already.

    Only the index's hash buckets that the batch touches are read: their numbers (at most
    the index's bucket count) are collected and prune the index partitions. External
    facts that were never indexed are looked up by their event ids.
    """
    ids = batch_items.select("event_id").distinct().withColumn("id_bucket", id_bucket(F.col("event_id")))
    touched = [r["id_bucket"] for r in ids.select("id_bucket").distinct().collect()]
    stored = wh.event_index().where(F.col("id_bucket").isin(touched))
    held = stored.join(ids, ["id_bucket", "event_id"], "left_semi").select("event_id")
    if not wh.external_is_indexed():
        held = held.union(wh.external_facts.select("event_id").join(ids.select("event_id"), "event_id", "left_semi"))
    return held.distinct()


def new_rejects(wh: Warehouse, parsed: DataFrame) -> DataFrame:
    """Malformed ones among parsed deliveries that are not in quarantine yet."""
    rejected = parsed.where(F.col("reason").isNotNull()).select("delivery_id", "enqueued_at", "reason", "body")
    return rejected.join(wh.rejects().select("delivery_id"), "delivery_id", "left_anti")


def new_work_items(wh: Warehouse, parsed: DataFrame) -> DataFrame:
    """First valid delivery per event among parsed deliveries, minus events
    already loaded."""
    items = queue.first_deliveries(parsed.where(F.col("reason").isNull()))
    return items.join(held_event_ids(wh, items), "event_id", "left_anti")


def image_rows(items: DataFrame, stored_images: DataFrame) -> DataFrame:
    """One image row per image_id among the items (with their load_batch) that is not in ``stored_images``; the lowest delivery gives the values. Failed fetches are included."""
    values = ("filename", "s3_uri", "file_size_bytes", "mime_type", "uploaded_at", "load_batch")
    first = items.groupBy("image_id").agg(F.min_by(F.struct(*values), F.col("delivery_id")).alias("v"))
    rows = first.select("image_id", *[F.col(f"v.{c}").alias(c) for c in values])
    return rows.join(stored_images.select("image_id"), "image_id", "left_anti")


def load_deliveries(
    wh: Warehouse,
    deliveries: DataFrame,
    frame_objects: DataFrame,
    detector_outputs: DataFrame,
    camera_rules: DataFrame,
    load_batch: int,
    on_images_written=None,
    detector_factory: Callable[[], Detector] | None = None,
    hold_back: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Load one batch of deliveries as ``load_batch``, a number that no job used before.

    With a detector, events whose image no detector ever ran on are detected first, each
    from its own object. Their runs are stored, failed ones with their error. ``hold_back``
    gets the work items and their measured frames, and returns the event_id of those that
    must not be loaded.

    Parsed deliveries, work items and measured frames are stored while the load lasts, so
    that each is computed once however many tables are written from it.
    """
    with scratch_folder(wh.spark, "load") as folder:
        parsed = stored(queue.parsed_deliveries(deliveries), f"{folder}/parsed")
        wh.write_rejects(new_rejects(wh, parsed), load_batch)
        items = stored(new_work_items(wh, parsed), f"{folder}/items")
        own_objects = measure.objects_of_batch(items, frame_objects)
        runs, run_key = measure.runs_of_batch(items, detector_outputs), "image_id"
        if detector_factory is not None:
            images = items.select("event_id", "image_id")
            pending = items.join(runs.select("image_id"), "image_id", "left_anti")
            found = detect_objects(frames_to_detect(pending, own_objects), detector_factory, key="event_id").join(images, "event_id")
            wh.write_detections(found.withColumn("run_at", F.current_timestamp().cast("timestamp_ntz")), load_batch)
            known = runs.join(images, "image_id").select("event_id", *RUN_COLUMNS)
            runs, run_key = known.unionByName(wh.detections(load_batch).select("event_id", *RUN_COLUMNS)), "event_id"
        frames = measure.measure_frames(items, own_objects, runs, camera_rules, run_key)
        frames = stored(frames, f"{folder}/frames")
        sound_items, sound_frames = items, frames
        if hold_back is not None:
            held = hold_back(items, frames)
            sound_items, sound_frames = (rows.join(held, "event_id", "left_anti") for rows in (items, frames))
        wh.write_images(image_rows(sound_items.withColumn("load_batch", F.lit(load_batch).cast("bigint")), wh.images()), load_batch)
        if on_images_written is not None:
            on_images_written(load_batch)
        facts = measure.frame_fact_rows(sound_frames).withColumn("load_batch", F.lit(load_batch).cast("bigint"))
        wh.write_facts(facts, load_batch)
        wh.write_index(sound_items, load_batch)


def deal_deliveries(pending: DataFrame, round_size: int) -> DataFrame:
    """The round (from 0) of each pending delivery_id, ``round_size`` deliveries each in
    their order. Copies of a delivery share its round."""
    ranked = distributed_rank(pending.select("delivery_id"), [F.col("delivery_id")], "place", kind="bigint")
    return ranked.groupBy("delivery_id").agg(F.floor((F.min("place") - 1) / F.lit(round_size)).alias("round"))


class DealtRounds:
    """Everything that the rounds of a drain read, dealt to them in one pass.

    ``items``, ``images``, ``objects`` and ``runs`` are stored with a folder per round, so a
    round reads its own rows only, however long the queue is. Events and images belong to
    the round that meets them first. Rejects and index entries are stored under the numbers
    of their rounds, whose commits make them visible.
    """

    def __init__(self, wh: Warehouse, pending: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame, round_size: int):
        self.spark = wh.spark
        self.folder = new_run_folder(wh.spark, "rounds")
        self.tasks = -(-round_size // DELIVERIES_A_TASK)
        dealt = deal_deliveries(pending, round_size).persist(StorageLevel.MEMORY_AND_DISK)
        ends = dealt.groupBy("round").agg(F.max("delivery_id").alias("last")).orderBy("round").collect()
        first = wh.begin_batch(ends[-1]["round"] + 1) if ends else 0
        self.last_deliveries = {first + r["round"]: r["last"] for r in ends}
        if ends:
            numbers = dealt.select("delivery_id", (F.col("round") + F.lit(first)).cast("bigint").alias("load_batch"))
            self._deal(wh, pending, numbers, frame_objects, detector_outputs)
        dealt.unpersist()

    def _deal(self, wh: Warehouse, pending: DataFrame, numbers: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame) -> None:
        parsed = stored(queue.parsed_deliveries(pending), f"{self.folder}/parsed")
        wh.write_rejects(new_rejects(wh, parsed).join(numbers, "delivery_id"), F.col("load_batch"))
        items = self.items = self._store("items", new_work_items(wh, parsed).join(numbers, "delivery_id"))
        self.images = self._store("images", image_rows(items, wh.images()))
        own = measure.objects_of_batch(items, frame_objects).select("bucket", "s3_key").distinct()
        self.objects = self._store("objects", items.select("load_batch", "bucket", "s3_key").distinct().join(own, ["bucket", "s3_key"]))
        self.runs = self._store("runs", detector_outputs.join(items.select("load_batch", "image_id").distinct(), "image_id"))
        wh.write_index(items, F.col("load_batch"))

    def _store(self, table: str, rows: DataFrame) -> DataFrame:
        path = f"{self.folder}/{table}"
        rows.repartition("load_batch").write.partitionBy("load_batch").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


def drain_in_rounds(
    wh: Warehouse, pending: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame, camera_rules: DataFrame, round_size: int
) -> list[int]:
    """Measure and load the pending deliveries in rounds, committing each before the next."""
    rounds = DealtRounds(wh, pending, frame_objects, detector_outputs, round_size)
    if not rounds.last_deliveries:
        return []
    # planned once; a round picks its own folders and runs its part
    number, within = F.col("load_batch"), ("load_batch",)
    items, objects, runs = (rows.coalesce(rounds.tasks) for rows in (rounds.items, rounds.objects, rounds.runs))
    facts = measure.frame_fact_rows(measure.measure_frames(items, objects, runs, camera_rules, within=within), within)
    for batch, last_delivery in rounds.last_deliveries.items():
        wh.write_images(rounds.images.where(number == batch), number, rounds.tasks)
        wh.write_facts(facts.where(number == batch), number, rounds.tasks)
        wh.write_commit(batch, last_delivery)
    return list(rounds.last_deliveries)


def drain_queue(
    wh: Warehouse,
    frame_events: DataFrame,
    frame_objects: DataFrame,
    detector_outputs: DataFrame,
    camera_rules: DataFrame,
    round_size: int | None = None,
    detector_factory: Callable[[], Detector] | None = None,
) -> list[int]:
    """Drain every pending delivery, in rounds of at most ``round_size`` deliveries
    (one round when None), committing each round before the next. Returns the load
    batches written; an empty queue writes nothing."""
    if round_size is not None and detector_factory is None:
        _, consumed = wh.last_commit()
        pending = frame_events.where(F.col("delivery_id").isNotNull() if consumed is None else F.col("delivery_id") > F.lit(consumed))
        return drain_in_rounds(wh, pending, frame_objects, detector_outputs, camera_rules, round_size)
    written = []
    if round_size is not None:
        wh.index_external()
    while True:
        _, consumed = wh.last_commit()
        pending = frame_events if consumed is None else frame_events.where(F.col("delivery_id") > F.lit(consumed))
        ids = pending.select("delivery_id")
        if round_size is not None:
            ids = ids.orderBy("delivery_id").limit(round_size)
        upto = ids.agg(F.max("delivery_id").alias("d")).first()["d"]
        if upto is None:
            return written
        batch = wh.begin_batch()
        round_rows = pending.where(F.col("delivery_id") <= F.lit(upto))
        load_deliveries(wh, round_rows, frame_objects, detector_outputs, camera_rules, batch, detector_factory=detector_factory)
        wh.write_commit(batch, int(upto))
        written.append(batch)
        if round_size is None:
            return written


def added_facts(wh: Warehouse, batches: list[int]) -> DataFrame:
    facts = wh.facts()
    if not batches:
        return facts.where(F.lit(False)).select(*FACT_OUTPUT)
    return facts.where(F.col("load_batch").isin(batches)).select(*FACT_OUTPUT)


def prepared_warehouse(spark: SparkSession, t: SourceTables, purpose: str) -> Warehouse:
    """A new warehouse in a fresh run folder, with the source's stored facts and
    images registered as its existing contents."""
    return Warehouse(spark, new_run_folder(spark, purpose), external_facts=t.flow_facts, external_images=t.image_registry)


def run_drain(spark: SparkSession, source: str, purpose: str, round_size: int | None = None, detector_factory: Callable[[], Detector] | None = None) -> tuple[Warehouse, list[int]]:
    t = SourceTables(spark, source)
    wh = prepared_warehouse(spark, t, purpose)
    batches = drain_queue(wh, t.frame_events, t.frame_objects, t.detector_outputs, t.camera_rules, round_size, detector_factory)
    return wh, batches


def drain_frame_queue(spark: SparkSession, source: str) -> DataFrame:
    """Batch frame job over a source folder: the fact rows the run adds."""
    wh, batches = run_drain(spark, source, "drain_frame_queue")
    return added_facts(wh, batches)


def detect_and_load_frames(spark: SparkSession, source: str, detector_factory: Callable[[], Detector]) -> DataFrame:
    """The frame job with detection inside: the fact rows the run adds."""
    wh, batches = run_drain(spark, source, "detect_and_load_frames", detector_factory=detector_factory)
    return added_facts(wh, batches)


def drain_queue_in_batches(spark: SparkSession, source: str, round_size: int = 1000) -> DataFrame:
    """The frame job in committed rounds of ``round_size`` deliveries."""
    wh, batches = run_drain(spark, source, "drain_queue_in_batches", round_size)
    return added_facts(wh, batches)


def load_image_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Image rows the frame run adds to the image dimension."""
    wh, batches = run_drain(spark, source, "load_image_dimension")
    images = wh.images()
    cols = [f.name for f in schemas.DIM_IMAGES.fields]
    if not batches:
        return images.where(F.lit(False)).select(*cols)
    return images.where(F.col("load_batch").isin(batches)).select(*cols)


def load_fact_flow(spark: SparkSession, source: str) -> DataFrame:
    """The fact table after one run: the stored rows, read where they are, and the
    partitions that the run added."""
    wh, _ = run_drain(spark, source, "load_fact_flow")
    return wh.facts().select(*schemas.STORED_FACT_COLUMNS, "count_source")


def init_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Create the four tables in a new warehouse and seed the vehicle types (twice,
    to show reseeding changes nothing); returns the vehicle type dimension."""
    t = SourceTables(spark, source)
    wh = Warehouse(spark, new_run_folder(spark, "init_warehouse"))
    wh.create_tables()
    seed_vehicle_types(wh, t.vehicle_types)
    wh.create_tables()
    return seed_vehicle_types(wh, t.vehicle_types).select("vehicle_type_id", "vehicle_type_name")


def upsert_camera_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Camera dimension from base rows (load_batch 0), then the later updates."""
    t = SourceTables(spark, source)
    wh = Warehouse(spark, new_run_folder(spark, "upsert_camera_dimension"))
    wh.create_tables()
    upsert_cameras(wh, t.camera_registry.where(F.col("load_batch") == 0))
    updates = t.camera_registry.where(F.col("load_batch") > 0)
    upsert_cameras(wh, updates)
    return upsert_cameras(wh, updates)
