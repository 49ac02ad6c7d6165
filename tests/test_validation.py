"""Frames with issues wait outside the warehouse until the issues are gone."""

import json

from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.plans import validation
from roadcount.plans.warehouse import Warehouse
from tests.test_follow_up import RULES, RUNS, stored
from tests.test_recovery import NIGHT, deliveries, event


def test_held_back_frames_are_loaded_later(spark, tmp_path):
    changes = [{}, {"capture_timestamp": ""}, {"camera_id": "new"}, {"camera_id": "far"}, {"camera_id": "nowhere", "capture_timestamp": "x"}, {"camera_id": "cam-1"}, {}]
    events = [event(n, **c) for n, c in enumerate(changes)]
    table = deliveries(spark, [*map(json.dumps, events), json.dumps(events[2]), "junk"])
    runs = spark.createDataFrame([("image-0", NIGHT, None, 1, None), ("image-6", NIGHT, [2] * 65_536, 1, None)], RUNS)
    places = {"CAM-1": (1.0, 1.0), "far": (1.0, 181.0), "nowhere": (None, float("nan"))}

    def load(batch, **more):
        registry = [(c, " untidy", *p, NIGHT, batch) for c, p in (places | more).items()]
        found = validation.load_sound_frames(wh, table, stored(spark, events), runs, spark.createDataFrame([], RULES), spark.createDataFrame(registry, schemas.DIM_CAMERAS))
        issues = {int(r.event_id[6:]): r.issues for r in validation.quarantined(wh).collect()}
        return found, issues, {int(r.event_id[6:]) for r in wh.facts().collect()}

    wh = Warehouse(spark, str(tmp_path / "wh"))
    held = {1: ["capture_time"], 2: ["camera_unregistered"], 3: ["camera_coordinates"], 4: ["capture_time", "camera_coordinates"], 5: ["camera_unregistered"], 6: ["count"]}
    assert load(1) == (1, held, {0})
    assert load(1)[1:] == (held, {0})
    assert wh.read("quarantine", validation.QUARANTINE).count() == 6
    held[4] = ["capture_time"]
    del held[2], held[3]
    assert load(2, new=(2.0, 2.0), far=(1.0, 18.0), nowhere=(0.0, 0.0))[1:] == (held, {0, 2, 3})
    assert wh.facts().count() == 15 and wh.images().count() == 3 and wh.rejects().count() == 1
    assert wh.facts().where(F.col("event_id") == "event-0").agg(F.sum("count")).first()[0] == 0
