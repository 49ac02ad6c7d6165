"""Joining a stream of frames with a stream of detector runs."""

import datetime as dt
import json
import random

import pytest

from roadcount import schemas
from roadcount.streaming.run_join import JoinedFrames, start_run_join
from tests.test_follow_up import RULES, RUNS, stored
from tests.test_recovery import NIGHT, event

MINUTE = dt.timedelta(minutes=1)


def made_up_streams():
    r = random.Random(8)
    events = [event(n, image_id=f"image-{n % 25}") for n in range(30)]
    times = sorted(NIGHT + MINUTE * r.randrange(400) for _ in events)
    runs = sorted((NIGHT + MINUTE * r.randrange(-60, 500), f"image-{r.randrange(25)}") for _ in range(40))
    runs += [(times[-1] + 60 * MINUTE, "image-4"), (times[-1] + 61 * MINUTE, "image-3")]  # just in time, and too late
    expected = {}
    for e, at in zip(events, times):
        near = [t for t, image in runs if image == e["image_id"] and abs(t - at) <= 60 * MINUTE]
        expected[e["event_id"]] = min(near, default=None)
    frames = [(n, at, json.dumps(e).encode()) for n, (e, at) in enumerate(zip(events, times))]
    return events, frames + [(99, times[-1], frames[0][2])], [(i, t, [2], 1, None) for t, i in runs], expected


@pytest.mark.parametrize("cuts", [[(31, 0), (0, 42)], [(0, 42), (31, 0)], [(9, 20), (2, 1), (20, 21)]])
def test_runs_are_found_wherever_the_streams_are_cut(spark, tmp_path, cuts):
    events, frames, runs, expected = made_up_streams()
    table = JoinedFrames(spark, str(tmp_path), stored(spark, events), spark.createDataFrame([], RULES))
    before = set()
    for number, (n, m) in enumerate(cuts):
        part, frames = frames[:n], frames[n:]
        part_runs, runs = runs[:m], runs[m:]
        batch = spark.createDataFrame(part, schemas.FRAME_EVENTS).unionByName(spark.createDataFrame(part_runs, RUNS), allowMissingColumns=True)
        for _ in range(2 if len(cuts) == 3 else 1):  # a repeated micro-batch changes nothing
            table.add(batch, number)
        after = {tuple(f) for f in table.settled().collect()}
        assert before <= after
        before = after
    found = table.all_frames().collect()
    assert len(found) == 30 and {f.event_id: f.run_at for f in found} == expected
    assert all((f.count_source, f.total == 1) == ("model", True) if f.run_at else f.count_source == "profile" for f in found)
    assert None in expected.values() and len(set(expected.values())) > 5


def test_a_restarted_join_goes_on(spark, tmp_path):
    events, frames, runs, expected = made_up_streams()
    table = JoinedFrames(spark, str(tmp_path / "table"), stored(spark, events), spark.createDataFrame([], RULES))
    for frame_part, run_part in ((frames[:12], runs[:30]), (frames[12:], runs[30:])):
        spark.createDataFrame(frame_part, schemas.FRAME_EVENTS).coalesce(1).write.mode("append").parquet(str(tmp_path / "queue"))
        spark.createDataFrame(run_part, RUNS).coalesce(1).write.mode("append").parquet(str(tmp_path / "runs"))
        start_run_join(table, str(tmp_path / "queue"), str(tmp_path / "runs")).awaitTermination()
    assert {f.event_id: f.run_at for f in table.all_frames().collect()} == expected
