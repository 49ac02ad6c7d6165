"""Bucketed sequence operators against a plain sort, on made-up frames that cross
hour buckets, skip hours and tie on time."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadcount.operators.sequence import hour_bucket, runs, sessions, with_previous

ORDER = ["timestamp", "event_id"]


def _frames(spark):
    rng = random.Random(7)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for cam in ("CAM-A", "CAM-B", "CAM-C"):
        t = start
        for i in range(300 if cam == "CAM-A" else 40):
            step = rng.choice([0, 1, 7, 30, 400, 3 * 3600, 9 * 3600]) if cam != "CAM-C" else 3600 * 5
            t = t + dt.timedelta(seconds=step)
            rows.append((cam, t, f"e{cam[-1]}{i:04d}", rng.choice([0, 0, 0, 3, 50, 60])))
    return rows, spark.createDataFrame(rows, "camera_id string, timestamp timestamp_ntz, event_id string, total long")


def _by_camera(rows):
    out = {}
    for cam, ts, eid, total in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        out.setdefault(cam, []).append((ts, eid, total))
    return out


def test_previous_row(spark):
    rows, df = _frames(spark)
    got = {(r["camera_id"], r["event_id"]): (r["prev_timestamp"], r["prev_event_id"]) for r in with_previous(df, "camera_id", ORDER, ORDER, hour_bucket()).collect()}
    for cam, seq in _by_camera(rows).items():
        for i, (ts, eid, _) in enumerate(seq):
            assert got[(cam, eid)] == ((seq[i - 1][0], seq[i - 1][1]) if i else (None, None))


def test_runs_cross_buckets(spark):
    rows, df = _frames(spark)
    members = runs(df, "camera_id", ORDER, F.col("total") == 0, hour_bucket()).collect()
    first = {}
    for r in sorted(members, key=lambda r: (r["timestamp"], r["event_id"])):
        first.setdefault((r["camera_id"], r["run"]), r["event_id"])
    got = {(r["camera_id"], r["event_id"]): first[r["camera_id"], r["run"]] for r in members}
    expected = {}
    for cam, seq in _by_camera(rows).items():
        start = None
        for ts, eid, total in seq:
            if total == 0:
                start = start or eid
                expected[(cam, eid)] = start
            else:
                start = None
    assert got == expected


def test_sessions_split_on_gaps(spark):
    rows, df = _frames(spark)
    tagged = sessions(df, "camera_id", "timestamp", "event_id", 15 * 60, hour_bucket()).collect()
    got = {(r["camera_id"], r["event_id"]): r["session_start"]["event_id"] for r in tagged}
    expected = {}
    for cam, seq in _by_camera(rows).items():
        start, prev = None, None
        for ts, eid, _ in seq:
            if prev is None or (ts - prev).total_seconds() > 15 * 60:
                start = eid
            expected[(cam, eid)] = start
            prev = ts
    assert got == expected
