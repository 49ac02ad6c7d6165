"""Domain constants: vehicle classes, detector class ids, congestion thresholds,
day-part hours, estimate ranges and upload defaults.

Every constant here is a default; functions that use them take overrides.
"""

from __future__ import annotations

# Vehicle types as stored in the fact table: (vehicle_type_id, column name).
# Type 0 ("Unknown") exists in the dimension but is never produced by measurement.
VEHICLE_CLASSES: tuple[tuple[int, str], ...] = (
    (1, "car"),
    (2, "motorcycle"),
    (3, "bus"),
    (4, "truck"),
    (5, "pedestrian"),
)
CLASS_COLUMNS: tuple[str, ...] = tuple(name for _, name in VEHICLE_CLASSES)

# COCO class id reported by the detector for each counted class.
# 0 person (pedestrian), 2 car, 3 motorcycle, 5 bus, 7 truck; all other ids are ignored.
DETECTOR_CLASS_IDS: dict[str, int] = {
    "car": 2,
    "motorcycle": 3,
    "bus": 5,
    "truck": 7,
    "pedestrian": 0,
}

# Congestion grading on the frame total (pedestrians included):
# total >= 45 is High, total >= 15 is Medium, anything lower is Low.
HIGH_AT = 45
MEDIUM_AT = 15
LEVELS: tuple[str, ...] = ("High", "Medium", "Low")

# Day parts by wall-clock hour of capture, both ends inclusive.
PEAK_HOURS: tuple[tuple[int, int], ...] = ((7, 9), (17, 19))
NIGHT_HOURS: tuple[tuple[int, int], ...] = ((22, 23), (0, 5))
UNPARSED_HOUR = 12  # hour assumed when a capture time cannot be read
DAY_PARTS: tuple[str, ...] = ("peak", "night", "normal")

# Inclusive estimate ranges (lo, hi) per class and day part, used for frames
# that no model measured: peak / night / normal.
ESTIMATE_RANGES: dict[str, dict[str, tuple[int, int]]] = {
    "car": {"peak": (15, 30), "night": (0, 3), "normal": (5, 15)},
    "motorcycle": {"peak": (40, 80), "night": (1, 5), "normal": (15, 35)},
    "bus": {"peak": (2, 6), "night": (0, 0), "normal": (0, 2)},
    "truck": {"peak": (1, 3), "night": (1, 4), "normal": (0, 2)},
    "pedestrian": {"peak": (5, 15), "night": (0, 1), "normal": (2, 6)},
}

# Upload defaults for fields a client leaves empty.
DEFAULT_BUCKET = "raw-images"
DEFAULT_MIME_TYPE = "image/jpeg"
DEFAULT_CAMERA = "CAM-UNKNOWN"
DEFAULT_SOURCE = "grpc_client"
OBJECT_KEY_PREFIX = "uploads"

# Count sources recorded with each measured frame.
SOURCE_MODEL = "model"
SOURCE_PROFILE = "profile"
SOURCE_FAILED = "failed"

# Keys every queue event must carry, in the order they are checked.
REQUIRED_EVENT_KEYS: tuple[str, ...] = (
    "event_id",
    "image_id",
    "filename",
    "s3_uri",
    "bucket",
    "s3_key",
    "file_size_bytes",
    "mime_type",
    "uploaded_at",
)
# All keys of a published event, in publishing order.
EVENT_KEYS: tuple[str, ...] = (
    "event_id",
    "image_id",
    "filename",
    "s3_uri",
    "bucket",
    "s3_key",
    "file_size_bytes",
    "mime_type",
    "source",
    "uploaded_at",
    "camera_id",
    "capture_timestamp",
)
