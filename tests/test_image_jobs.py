"""Jobs that run a model over stored images do each image once."""

from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.operators.facts import current_facts
from roadcount.plans import image_jobs
from roadcount.plans.warehouse import Warehouse
from roadcount.sources.tables import SourceTables
from tests.test_follow_up import OBJECTS
from tests.test_recovery import NIGHT


def byte_detector():
    def detect(content):
        if not content:
            raise ValueError("an empty image")
        return list(content)

    return detect


def test_a_new_detector_counts_loaded_frames_once(spark, tmp_path, small_dir):
    t = SourceTables(spark, small_dir)
    # frames 0 and 1 share an image, that of 2 fails, that of 3 is gone; frame 0 was loaded twice
    loads = [("e0", "i0", 1), ("e0", "i0", 2), ("e1", "i0", 1), ("e2", "i2", 1), ("e3", "i3", 1)]
    facts = [(e, NIGHT, "C", k, 9 * b, "High", i, 5, b) for e, i, b in loads for k in range(1, 6)]
    facts = spark.createDataFrame(facts, t.flow_facts.select(*schemas.STORED_FACT_COLUMNS).schema)
    images = [(i, "a.jpg", f"s3://b/{i} ü.jpg", 1, "image/jpeg", NIGHT, 1) for i in ("i0", "i2", "i3")]
    images = spark.createDataFrame(images, schemas.WAREHOUSE_IMAGES)
    contents = {"i0": b"\x02\x07\x07", "i2": b"", "unknown": b"\x02"}
    objects = spark.createDataFrame([(f"s3://b/{i} ü.jpg", "b", f"{i} ü.jpg", "image/jpeg", c, NIGHT) for i, c in contents.items()], OBJECTS)
    wh = Warehouse(spark, str(tmp_path / "wh"), external_facts=facts, external_images=images)
    assert image_jobs.remeasure(wh, objects, byte_detector, "v1") == 3
    for detector, batch in (("v1", None), ("v2", 4), ("v2", None)):
        current = current_facts(wh.facts()).collect()
        counts = {r.event_id: [f["count"] for f in sorted(current, key=lambda f: f.vehicle_type_id) if f.event_id == r.event_id] for r in current}
        assert counts == {"e0": [1, 0, 0, 2, 0], "e1": [1, 0, 0, 2, 0], "e2": [9] * 5, "e3": [9] * 5}
        assert {r.congestion_level for r in current if r.event_id == "e0"} == {"Low"}
        assert image_jobs.remeasure(wh, objects, byte_detector, detector) == batch
    assert wh.facts().count() == 25 + 20
    errors = wh.read_committed("remeasured", image_jobs.REMEASURED).where(F.col("detector") == "v1")
    assert {r.event_id: r.error for r in errors.collect()} == {"e0": None, "e1": None, "e2": "ValueError: an empty image"}


def test_images_are_masked_once(spark, tmp_path):
    def objects(*contents):
        return spark.createDataFrame([(f"s3://b/{n} ü", "b", f"{n} ü", "image/png", c, NIGHT) for n, c in enumerate(contents)], OBJECTS)

    def masker(shortest, sign):
        def mask(content):
            if len(content) < shortest:
                raise ValueError("too short")
            return sign * len(content)

        return lambda: mask

    store = image_jobs.MaskedStore(spark, str(tmp_path))
    assert store.masked().count() == store.failed().count() == 0
    store.add(objects(b"face", b"face", b"x", b""), masker(2, b"a"))
    assert sorted((r.s3_key, bytes(r.content)) for r in store.masked().collect()) == [("0 ü", b"aaaa"), ("1 ü", b"aaaa")]
    assert sorted((r.s3_uri, r.error, r.content) for r in store.failed().collect()) == [(f"s3://b/{n} ü", "ValueError: too short", None) for n in (2, 3)]
    store.add(objects(b"face", b"face", b"x", b"", b"new"), masker(1, b"b"))
    assert sorted(bytes(r.content) for r in store.masked().collect()) == [b"aaaa", b"aaaa", b"b", b"bbb"]
    assert [r.s3_key for r in store.failed().collect()] == ["3 ü"]
