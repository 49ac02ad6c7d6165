"""Spark schemas of the input tables and of the warehouse tables this package writes."""

from __future__ import annotations

from pyspark.sql import types as T

FRAME_EVENTS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("enqueued_at", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]
)

FRAME_OBJECTS = T.StructType(
    [
        T.StructField("s3_uri", T.StringType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("s3_key", T.StringType()),
        T.StructField("mime_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("stored_at", T.TimestampNTZType()),
    ]
)

# Fact rows as a frame run produces them (before a load batch is assigned).
FACT_ROWS = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("camera_id", T.StringType()),
        T.StructField("vehicle_type_id", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
        T.StructField("congestion_level", T.StringType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("inference_time_ms", T.LongType()),
        T.StructField("count_source", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_ROWS.fields]

# Stored facts as loaded: one load_batch per run.
STORED_FACT_COLUMNS = [
    "event_id",
    "timestamp",
    "camera_id",
    "vehicle_type_id",
    "count",
    "congestion_level",
    "image_id",
    "inference_time_ms",
    "load_batch",
]

WAREHOUSE_FACTS = T.StructType(
    [f for f in FACT_ROWS.fields]
    + [
        T.StructField("load_batch", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

DIM_IMAGES = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("s3_uri", T.StringType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("mime_type", T.StringType()),
        T.StructField("uploaded_at", T.TimestampNTZType()),
    ]
)
IMAGE_COLUMNS = [f.name for f in DIM_IMAGES.fields]

WAREHOUSE_IMAGES = T.StructType(
    list(DIM_IMAGES.fields) + [T.StructField("load_batch", T.LongType())]
)

DIM_CAMERAS = T.StructType(
    [
        T.StructField("camera_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.FloatType()),
        T.StructField("longitude", T.FloatType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("load_batch", T.LongType()),
    ]
)

DIM_VEHICLES = T.StructType(
    [
        T.StructField("vehicle_type_id", T.IntegerType()),
        T.StructField("vehicle_type_name", T.StringType()),
        T.StructField("load_batch", T.LongType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("enqueued_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)
