"""Dashboard and command-line reports over the star schema.

Facts are read as stored (repeated loads included) unless a report says otherwise;
dimensions are always resolved to their latest row per key before any join, so
repeated inserts never multiply sums. Facts are aggregated before they meet a
dimension, and meet it with as few rows as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.functions.formatting import display_time, percent_text, round_half_even
from roadcount.functions.objects import uri_bucket, uri_key
from roadcount.operators.dimensions import (
    current_cameras,
    current_images,
    current_vehicle_types,
)
from roadcount.operators.ranking import distributed_rank, small_rank
from roadcount.operators.selection import is_short
from roadcount.sources.tables import SourceTables


def _camera_filter(df: DataFrame, camera: str | None) -> DataFrame:
    """Keep one camera (exact match, passed as a value) or all when ``camera`` is None."""
    return df if camera is None else df.where(F.col("camera_id") == F.lit(camera))


# --- headline figures -------------------------------------------------------------


def kpi_figures(image_registry: DataFrame, flow_facts: DataFrame) -> DataFrame:
    """Distinct images, all counted road users (0 without facts) and the mean
    inference latency over fact rows, half-even to one decimal (null without facts)."""
    images = image_registry.agg(F.count_distinct("image_id").alias("total_images"))
    facts = flow_facts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_vehicles"),
        round_half_even(F.avg("inference_time_ms"), 1).alias("avg_inference"),
    )
    return images.crossJoin(facts).select(
        F.col("total_images").cast("bigint"), "total_vehicles", F.col("avg_inference").cast("double")
    )


def kpi_overview(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return kpi_figures(t.image_registry, t.flow_facts)


# --- cameras ----------------------------------------------------------------------


def camera_directory_of(camera_registry: DataFrame) -> DataFrame:
    """Current cameras with coordinates widened to double (null and NaN kept)."""
    return current_cameras(camera_registry).select(
        "camera_id", "location", F.col("latitude").cast("double"), F.col("longitude").cast("double")
    )


def camera_directory(spark: SparkSession, source: str) -> DataFrame:
    return camera_directory_of(SourceTables(spark, source).camera_registry)


def mappable_cameras_of(camera_registry: DataFrame) -> DataFrame:
    """Cameras whose latitude and longitude are both present and not NaN."""
    d = camera_directory_of(camera_registry)

    def usable(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    return d.where(usable("latitude") & usable("longitude"))


def mappable_cameras(spark: SparkSession, source: str) -> DataFrame:
    return mappable_cameras_of(SourceTables(spark, source).camera_registry)


def camera_roster_of(camera_registry: DataFrame) -> DataFrame:
    """Number of registered camera ids and the ids in code-point order.

    The ids are made distinct in parallel first; the single output row holds one
    entry per registered camera, so it is bounded by the registry, not the facts.
    """
    ids = camera_registry.select("camera_id").distinct()
    return ids.agg(
        F.count(F.lit(1)).cast("bigint").alias("camera_count"),
        F.array_sort(F.collect_list("camera_id")).alias("camera_ids"),
    )


def camera_roster(spark: SparkSession, source: str) -> DataFrame:
    return camera_roster_of(SourceTables(spark, source).camera_registry)


# --- vehicle summaries ------------------------------------------------------------


def vehicle_summary_of(flow_facts: DataFrame, camera_registry: DataFrame, vehicle_types: DataFrame, camera: str | None = None) -> DataFrame:
    """Sum and mean count per registered camera and vehicle type name (all cameras,
    or one).

    Facts are first reduced to one row per (camera, type id) with sum and row count;
    only those rows meet the dimensions (inner joins drop unregistered cameras and
    unknown types), and the mean is the summed count over the summed rows.
    """
    per_type = _camera_filter(flow_facts, camera).groupBy("camera_id", "vehicle_type_id").agg(
        F.sum("count").alias("_sum"), F.count(F.lit(1)).alias("_rows")
    )
    cams = current_cameras(camera_registry).select("camera_id", "location")
    with_cam = per_type.join(cams, "camera_id")
    joined = with_cam.join(current_vehicle_types(vehicle_types), "vehicle_type_id")
    return joined.groupBy("camera_id", "location", "vehicle_type_name").agg(
        F.sum("_sum").cast("bigint").alias("total_count"),
        (F.sum("_sum") / F.sum("_rows")).cast("double").alias("avg_count"),
    )


def vehicle_summary(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    t = SourceTables(spark, source)
    return vehicle_summary_of(t.flow_facts, t.camera_registry, t.vehicle_types, camera)


def vehicle_summary_report_of(flow_facts: DataFrame, camera_registry: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Vehicle summary with the mean half-even to two decimals and a rank by camera,
    then total descending, then type name."""
    s = vehicle_summary_of(flow_facts, camera_registry, vehicle_types).select(
        "camera_id",
        "location",
        "vehicle_type_name",
        "total_count",
        round_half_even(F.col("avg_count"), 2).alias("avg_count_per_frame"),
    )
    return distributed_rank(s, [F.col("camera_id"), F.col("total_count").desc(), F.col("vehicle_type_name")])


def vehicle_summary_report(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return vehicle_summary_report_of(t.flow_facts, t.camera_registry, t.vehicle_types)


def vehicle_mix_of(flow_facts, camera_registry, vehicle_types, camera: str | None = None) -> DataFrame:
    """Road users per vehicle type over registered cameras, all or one camera."""
    return (
        vehicle_summary_of(flow_facts, camera_registry, vehicle_types, camera)
        .groupBy("vehicle_type_name")
        .agg(F.sum("total_count").cast("bigint").alias("total_count"))
    )


def vehicle_mix(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    t = SourceTables(spark, source)
    return vehicle_mix_of(t.flow_facts, t.camera_registry, t.vehicle_types, camera)


# --- congestion -------------------------------------------------------------------


def congestion_by_camera_of(flow_facts: DataFrame, camera: str | None = None) -> DataFrame:
    """Distinct frames per camera and congestion level; no join, so every camera
    shows (or only the selected one)."""
    return _camera_filter(flow_facts, camera).groupBy("camera_id", "congestion_level").agg(
        F.count_distinct("event_id").cast("bigint").alias("frame_count")
    )


def congestion_by_camera(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    return congestion_by_camera_of(SourceTables(spark, source).flow_facts, camera)


def congestion_share_of(flow_facts: DataFrame) -> DataFrame:
    """Each level's share of its camera's frames as percentage text, ranked.

    The denominator sums the per-level distinct counts of the camera.
    """
    from pyspark.sql import Window

    by_level = congestion_by_camera_of(flow_facts).withColumnRenamed("frame_count", "total_frames")
    denominator = F.sum("total_frames").over(Window.partitionBy("camera_id"))
    share = round_half_even(F.lit(100.0) * F.col("total_frames") / denominator, 2)
    out = by_level.select("camera_id", "congestion_level", "total_frames", percent_text(share).alias("percentage"))
    return distributed_rank(out, [F.col("camera_id"), F.col("total_frames").desc(), F.col("congestion_level")])


def congestion_share(spark: SparkSession, source: str) -> DataFrame:
    return congestion_share_of(SourceTables(spark, source).flow_facts)


def congestion_overall_of(flow_facts: DataFrame, camera: str | None = None) -> DataFrame:
    """Frames per level over all cameras or one; a frame counts once per camera."""
    return (
        congestion_by_camera_of(flow_facts, camera)
        .groupBy("congestion_level")
        .agg(F.sum("frame_count").cast("bigint").alias("frame_count"))
    )


def congestion_overall(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    return congestion_overall_of(SourceTables(spark, source).flow_facts, camera)


# --- time series and catalog ------------------------------------------------------


def traffic_time_series_of(flow_facts: DataFrame, camera_registry: DataFrame, camera: str | None = None) -> DataFrame:
    """Road users and mean latency per exact fact second and registered camera."""
    per_second = _camera_filter(flow_facts, camera).groupBy("timestamp", "camera_id").agg(
        F.sum("count").alias("_vehicles"), F.sum("inference_time_ms").alias("_ms"), F.count(F.lit(1)).alias("_rows")
    )
    cams = current_cameras(camera_registry).select("camera_id", "location")
    return per_second.join(cams, "camera_id").select(
        "timestamp",
        "camera_id",
        "location",
        F.col("_vehicles").cast("bigint").alias("total_vehicles"),
        (F.col("_ms") / F.col("_rows")).cast("double").alias("avg_inference"),
    )


def traffic_time_series(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    t = SourceTables(spark, source)
    return traffic_time_series_of(t.flow_facts, t.camera_registry, camera)


def frame_catalog_rows(image_registry: DataFrame, flow_facts: DataFrame, camera_registry: DataFrame, camera: str | None = None) -> DataFrame:
    """Catalog rows without rank: images joined to their facts' totals and camera.

    Facts are summed per (image, camera, level) before the joins; the image
    dimension grows with the facts.
    """
    per_frame = _camera_filter(flow_facts, camera).groupBy("image_id", "camera_id", "congestion_level").agg(
        F.sum("count").cast("bigint").alias("total_vehicles")
    )
    cams = current_cameras(camera_registry).select("camera_id", "location")
    with_cam = per_frame.join(cams, "camera_id")
    images = current_images(image_registry).select("image_id", "filename", "s3_uri", "file_size_bytes", "uploaded_at")
    return images.join(with_cam, "image_id").select(
        "image_id",
        "filename",
        "s3_uri",
        "file_size_bytes",
        "uploaded_at",
        "camera_id",
        "location",
        "congestion_level",
        "total_vehicles",
    )


def frame_catalog_of(image_registry, flow_facts, camera_registry, camera: str | None = None) -> DataFrame:
    """Catalog of frames, ranked newest upload first, then image_id and level."""
    rows = frame_catalog_rows(image_registry, flow_facts, camera_registry, camera)
    return distributed_rank(rows, [F.col("uploaded_at").desc(), F.col("image_id"), F.col("congestion_level"), F.col("camera_id")])


def frame_catalog(spark: SparkSession, source: str, camera: str | None = None) -> DataFrame:
    t = SourceTables(spark, source)
    return frame_catalog_of(t.image_registry, t.flow_facts, t.camera_registry, camera)


def frame_catalog_for_camera(spark: SparkSession, source: str, camera: str | None = "CAM-TX-001") -> DataFrame:
    """The catalog of one camera for the image viewer; null selects all cameras."""
    return frame_catalog(spark, source, camera)


def frame_labels_of(image_registry, flow_facts, camera_registry) -> DataFrame:
    """One display label per catalog row."""
    rows = frame_catalog_rows(image_registry, flow_facts, camera_registry)
    label = F.concat(
        F.col("camera_id"),
        F.lit(" | "),
        F.col("location"),
        F.lit(" | "),
        display_time(F.col("uploaded_at")),
        F.lit(" (Xe đếm được: "),
        F.col("total_vehicles").cast("string"),
        F.lit(", Ùn tắc: "),
        F.col("congestion_level"),
        F.lit(")"),
    )
    return rows.select("image_id", "camera_id", "congestion_level", label.alias("label"))


def frame_labels(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return frame_labels_of(t.image_registry, t.flow_facts, t.camera_registry)


# --- top-k and drill-down ----------------------------------------------------------


def latest_images_of(image_registry: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently uploaded current images (ties by image_id)."""
    order: list[Column] = [F.col("uploaded_at").desc(), F.col("image_id")]
    top = current_images(image_registry).orderBy(*order).limit(n)
    return small_rank(top, order).select("rank", "image_id", "filename", "file_size_bytes", "uploaded_at")


def latest_images(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    return latest_images_of(SourceTables(spark, source).image_registry, n)


def latest_flow_records_of(flow_facts: DataFrame, vehicle_types: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest stored fact rows with their vehicle type names."""
    order: list[Column] = [
        F.col("timestamp").desc(),
        F.col("camera_id"),
        F.col("event_id"),
        F.col("vehicle_type_id"),
        F.col("load_batch").desc(),
    ]
    joined = flow_facts.join(current_vehicle_types(vehicle_types), "vehicle_type_id")
    top = joined.orderBy(*order).limit(n)
    return small_rank(top, order).select(
        "rank", "timestamp", "camera_id", "vehicle_type_name", "count", "congestion_level", "inference_time_ms"
    )


def latest_flow_records(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    t = SourceTables(spark, source)
    return latest_flow_records_of(t.flow_facts, t.vehicle_types, n)


def newest_fact_image(flow_facts: DataFrame) -> DataFrame:
    """One-row frame holding the image_id of the newest fact row (smallest event_id on ties)."""
    return flow_facts.orderBy(F.col("timestamp").desc(), F.col("event_id")).limit(1).select("image_id")


def frame_breakdown_of(flow_facts: DataFrame, vehicle_types: DataFrame, image: str | None = None) -> DataFrame:
    """Counts per vehicle type for one image (a value, never query text), largest
    first, zeros kept; a repeated load shows twice. Without ``image``, the image of
    the newest fact row is used."""
    if image is None:
        selected = flow_facts.join(F.broadcast(newest_fact_image(flow_facts)), "image_id")
    else:
        selected = flow_facts.where(F.col("image_id") == F.lit(image))
    joined = selected.join(current_vehicle_types(vehicle_types), "vehicle_type_id")
    ranked = small_rank(joined, [F.col("count").desc(), F.col("vehicle_type_id"), F.col("load_batch").desc()])
    return ranked.select("rank", "vehicle_type_name", "count")


def frame_breakdown(spark: SparkSession, source: str, image: str | None = None) -> DataFrame:
    t = SourceTables(spark, source)
    return frame_breakdown_of(t.flow_facts, t.vehicle_types, image)


def enriched_flow_of(flow_facts: DataFrame, camera_registry: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Every fact row of a current camera and type, with location and type name."""
    cams = current_cameras(camera_registry).select("camera_id", "location")
    with_cam = flow_facts.join(cams, "camera_id")
    joined = with_cam.join(current_vehicle_types(vehicle_types), "vehicle_type_id")
    return joined.select(
        "event_id",
        "timestamp",
        "camera_id",
        "location",
        "vehicle_type_id",
        "vehicle_type_name",
        "count",
        "congestion_level",
        "image_id",
        "inference_time_ms",
        "load_batch",
    )


def enriched_flow(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return enriched_flow_of(t.flow_facts, t.camera_registry, t.vehicle_types)


# --- image bytes -------------------------------------------------------------------


def fetch_frames_by_uri_of(image_registry: DataFrame, frame_objects: DataFrame) -> DataFrame:
    """Each current image's stored bytes, resolved from its ``s3://bucket/key`` URI."""
    images = current_images(image_registry).select(
        "image_id", uri_bucket(F.col("s3_uri")).alias("bucket"), uri_key(F.col("s3_uri")).alias("s3_key")
    )
    objects = frame_objects.select("bucket", "s3_key", "content")
    if is_short(images):  # the objects' bytes stay where they are
        found = objects.join(F.broadcast(images), ["bucket", "s3_key"])
        rows = found.unionByName(images.join(objects.drop("content"), ["bucket", "s3_key"], "left_anti"), allowMissingColumns=True)
    else:
        rows = images.join(objects, ["bucket", "s3_key"], "left")
    return rows.select("image_id", "bucket", "s3_key", "content", F.col("content").isNotNull().alias("found"))


def fetch_frames_by_uri(spark: SparkSession, source: str) -> DataFrame:
    t = SourceTables(spark, source)
    return fetch_frames_by_uri_of(t.image_registry, t.frame_objects)


def current_images_table(spark: SparkSession, source: str) -> DataFrame:
    """Image dimension with repeated inserts resolved (latest load_batch per image)."""
    return current_images(SourceTables(spark, source).image_registry)


# --- display labels ------------------------------------------------------------------

# Column headings the dashboard shows (Vietnamese, exactly as displayed).
CAMERA_TABLE_LABELS = {
    "camera_id": "Mã Camera",
    "location": "Vị Trí Lắp Đặt",
    "latitude": "Vĩ Độ (Lat)",
    "longitude": "Kinh Độ (Lng)",
}
BREAKDOWN_LABELS = {"vehicle_type_name": "Loại Xe", "count": "Số Lượng"}


def with_display_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Rename report columns to display headings (spaces and Unicode allowed)."""
    return df.withColumnsRenamed(labels)


def camera_table_display(spark: SparkSession, source: str) -> DataFrame:
    """The camera directory under the dashboard's headings."""
    return with_display_labels(camera_directory(spark, source), CAMERA_TABLE_LABELS)
