"""Six hand-made frames with known report answers (made up for the test)."""

import datetime as dt

import pytest

from roadcount.plans import reports

DAY = dt.datetime(2024, 1, 1)
# event, camera, time, (car, motorcycle, bus, truck, pedestrian), latency ms, level
FRAMES = [
    ("e1", "CAM-HN-001", "08:00:00", (20, 21, 2, 1, 1), 100, "High"),
    ("e2", "CAM-HN-001", "09:00:00", (20, 20, 2, 1, 1), 120, "Medium"),
    ("e3", "CAM-HN-001", "09:00:00", (5, 5, 0, 0, 5), 80, "Medium"),
    ("e4", "CAM-HN-002", "23:00:00", (4, 9, 0, 1, 0), 60, "Low"),
    ("e5", "CAM-HN-002", "23:30:00", (0, 0, 0, 0, 0), 5, "Low"),
    ("e6", "CAM-UNKNOWN", "12:00:00", (10, 10, 0, 0, 0), 40, "Medium"),
]


def _at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


@pytest.fixture(scope="module")
def tables(spark):
    facts = []
    for eid, cam, hms, counts, ms, level in FRAMES:
        for type_id, n in enumerate(counts, start=1):
            facts.append((eid, _at(hms), cam, type_id, n, level, f"img-{eid}", ms, 1))
    flow_facts = spark.createDataFrame(
        facts,
        "event_id string, timestamp timestamp_ntz, camera_id string, vehicle_type_id int, count int, "
        "congestion_level string, image_id string, inference_time_ms bigint, load_batch bigint",
    )
    cameras = spark.createDataFrame(
        [
            ("CAM-HN-001", "Kim Ma", 21.0294, 105.8112, DAY, 0),
            ("CAM-HN-002", "Lang Ha", 21.0264, 105.8023, DAY, 0),
            ("CAM-HN-003", "Nhat Tan", 21.0964, 105.8234, DAY, 0),
        ],
        "camera_id string, location string, latitude float, longitude float, created_at timestamp_ntz, load_batch bigint",
    )
    types = spark.createDataFrame(
        [(0, "Unknown", 0), (1, "Car", 0), (2, "Motorcycle", 0), (3, "Bus", 0), (4, "Truck", 0), (5, "Pedestrian", 0)],
        "vehicle_type_id int, vehicle_type_name string, load_batch bigint",
    )
    images = spark.createDataFrame(
        [(f"img-{eid}", f"{eid}.jpg", f"s3://raw-images/uploads/2024/01/01/img-{eid}_{eid}.jpg", 100, "image/jpeg", _at(hms), 1) for eid, _, hms, *_ in FRAMES],
        "image_id string, filename string, s3_uri string, file_size_bytes bigint, mime_type string, uploaded_at timestamp_ntz, load_batch bigint",
    )
    return flow_facts, cameras, types, images


def test_kpis_and_roster(tables):
    facts, cameras, _, images = tables
    assert facts.count() == 30
    k = reports.kpi_figures(images, facts).first()
    assert (k["total_images"], k["total_vehicles"], k["avg_inference"]) == (6, 138, 67.5)
    roster = reports.camera_roster_of(cameras).first()
    assert roster["camera_count"] == 3


def test_vehicle_summary_report(tables):
    facts, cameras, types, _ = tables
    rows = reports.vehicle_summary_report_of(facts, cameras, types).orderBy("rank").collect()
    got = [(r["camera_id"], r["vehicle_type_name"], r["total_count"], r["avg_count_per_frame"]) for r in rows]
    assert got == [
        ("CAM-HN-001", "Motorcycle", 46, 15.33),
        ("CAM-HN-001", "Car", 45, 15.0),
        ("CAM-HN-001", "Pedestrian", 7, 2.33),
        ("CAM-HN-001", "Bus", 4, 1.33),
        ("CAM-HN-001", "Truck", 2, 0.67),
        ("CAM-HN-002", "Motorcycle", 9, 4.5),
        ("CAM-HN-002", "Car", 4, 2.0),
        ("CAM-HN-002", "Truck", 1, 0.5),
        ("CAM-HN-002", "Bus", 0, 0.0),
        ("CAM-HN-002", "Pedestrian", 0, 0.0),
    ]


def test_time_series_catalog_and_levels(tables):
    facts, cameras, types, images = tables
    series = reports.traffic_time_series_of(facts, cameras).orderBy("timestamp").collect()
    assert [(r["timestamp"].strftime("%H:%M"), r["total_vehicles"], r["avg_inference"]) for r in series] == [
        ("08:00", 45, 100.0),
        ("09:00", 59, 100.0),
        ("23:00", 14, 60.0),
        ("23:30", 0, 5.0),
    ]
    catalog = reports.frame_catalog_of(images, facts, cameras).collect()
    columns = ("rank", "image_id", "filename", "file_size_bytes", "camera_id", "location", "congestion_level", "total_vehicles")
    assert sorted(tuple(r[c] for c in columns) for r in catalog) == [
        (1, "img-e5", "e5.jpg", 100, "CAM-HN-002", "Lang Ha", "Low", 0),
        (2, "img-e4", "e4.jpg", 100, "CAM-HN-002", "Lang Ha", "Low", 14),
        (3, "img-e2", "e2.jpg", 100, "CAM-HN-001", "Kim Ma", "Medium", 44),
        (4, "img-e3", "e3.jpg", 100, "CAM-HN-001", "Kim Ma", "Medium", 15),
        (5, "img-e1", "e1.jpg", 100, "CAM-HN-001", "Kim Ma", "High", 45),
    ]
    overall = {r["congestion_level"]: r["frame_count"] for r in reports.congestion_overall_of(facts).collect()}
    assert overall == {"High": 1, "Medium": 3, "Low": 2}
    mix = {r["vehicle_type_name"]: r["total_count"] for r in reports.vehicle_mix_of(facts, cameras, types).collect()}
    assert mix == {"Car": 49, "Motorcycle": 55, "Bus": 4, "Truck": 3, "Pedestrian": 7}
    assert sum(mix.values()) == 118


def test_share_and_latest_rows(tables):
    facts, _, types, _ = tables
    share = {(r["camera_id"], r["congestion_level"]): r["percentage"] for r in reports.congestion_share_of(facts).collect()}
    assert share == {
        ("CAM-HN-001", "Medium"): "66.67%",
        ("CAM-HN-001", "High"): "33.33%",
        ("CAM-HN-002", "Low"): "100%",
        ("CAM-UNKNOWN", "Medium"): "100%",
    }
    latest = reports.latest_flow_records_of(facts, types).orderBy("rank").collect()
    names = ["Car", "Motorcycle", "Bus", "Truck", "Pedestrian"]
    assert [(r["timestamp"].strftime("%H:%M"), r["vehicle_type_name"], r["count"], r["inference_time_ms"]) for r in latest] == [
        *(("23:30", name, 0, 5) for name in names),
        *(("23:00", name, n, 60) for name, n in zip(names, (4, 9, 0, 1, 0))),
    ]
    one_camera = {r["congestion_level"]: r["frame_count"] for r in reports.congestion_overall_of(facts, "CAM-HN-001").collect()}
    assert one_camera == {"High": 1, "Medium": 2}


def test_camera_filter_of_each_report(tables):
    facts, cameras, types, images = tables
    one = "CAM-HN-002"
    for made in (
        reports.vehicle_summary_of(facts, cameras, types, one),
        reports.congestion_by_camera_of(facts, one),
        reports.traffic_time_series_of(facts, cameras, one),
        reports.frame_catalog_of(images, facts, cameras, one),
    ):
        assert {r["camera_id"] for r in made.collect()} == {one}
    assert {r["vehicle_type_name"]: r["total_count"] for r in reports.vehicle_mix_of(facts, cameras, types, one).collect()}["Motorcycle"] == 9
    assert reports.frame_catalog_of(images, facts, cameras, "cam-hn-002").count() == 0


def test_display_headings(tables):
    directory = reports.with_display_labels(reports.camera_directory_of(tables[1]), reports.CAMERA_TABLE_LABELS)
    assert directory.columns == list(reports.CAMERA_TABLE_LABELS.values())
