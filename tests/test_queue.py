"""Queue validation and work items against the row-by-row Python statement."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadcount.plans import frames
from roadcount.session import stored
from roadcount.sources import queue
from tests import pyref


def _deliveries(folder):
    t = pq.read_table(os.path.join(folder, "frame_events.parquet")).to_pylist()
    return [(r["delivery_id"], r["body"]) for r in t]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_reject_reasons_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = {}
    for did, body in _deliveries(path):
        why, _ = pyref.reason(body)
        if why:
            expected[did] = why
    got = {r["delivery_id"]: r["reason"] for r in frames.reject_malformed_events(spark, path).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_work_items_match_python(spark, request, folder):
    path = request.getfixturevalue(folder)
    expected = pyref.work_items(_deliveries(path))
    got = {r["event_id"]: r.asDict() for r in frames.event_work_items(spark, path).collect()}
    assert set(got) == set(expected)
    for eid, item in expected.items():
        assert got[eid] == item, eid


def test_made_up_bodies(spark):
    # made-up queue bodies covering each rejection rule
    good = b'{"event_id":"e","image_id":"i","filename":"f","s3_uri":"s3://b/k","bucket":"b","s3_key":"k","file_size_bytes":"12","mime_type":"m","uploaded_at":"2024-01-01T00:00:00"}'
    bodies = {
        1: b"\xffA",
        2: b"{bad",
        3: b"[1]",
        4: b"null",
        5: b"5",
        6: b"{'a':'x'}",
        7: b"",
        8: good.replace(b'"s3_key":"k",', b""),
        9: good.replace(b'"12"', b"12.5"),
        10: good.replace(b"2024-01-01T00:00:00", b"2024-02-30T01:00:00"),
        11: good + b" trailing",
        12: b"\xef\xbb\xbf" + good,
        13: good,
        14: good.replace(b'"file_size_bytes":"12"', b'"file_size_bytes":null'),
        15: good.replace(b'"filename":"f"', b'"filename":7'),
    }
    rows = [(k, None, v) for k, v in bodies.items()]
    df = spark.createDataFrame(rows, "delivery_id long, enqueued_at timestamp_ntz, body binary")
    from roadcount.sources import queue

    got = {r["delivery_id"]: r["reason"] for r in queue.malformed_deliveries(df).collect()}
    expected = {k: pyref.reason(v)[0] for k, v in bodies.items() if pyref.reason(v)[0]}
    assert got == expected
    assert got[8] == "missing:s3_key" and got[9] == "bad_type:file_size_bytes" and got[10] == "bad_uploaded_at"
    items = queue.event_work_items_of(df).collect()
    assert len(items) == 1 and items[0]["file_size_bytes"] == 12 and items[0]["camera_id"] == "CAM-UNKNOWN"


def test_time_parsing_matches_python(spark):
    texts = [
        "2024-01-01", "2024-01-01T08:15", "2024-01-01T08:15:30", "2024-01-01T08:15:30.5",
        "2024-01-01T08:15:30.123456", "2024-01-01T08:15:30+07:00", "2024-01-01T08:15:30-03:30",
        "2024-01-01T08:15Z", "2024-02-30T01:00:00", "2024-01-01T24:00:00", "2024-01-01T08:60",
        "20240101T081530", "2024-01-01 08:15:30", "01/02/2024 08:15", "junk", "", " 2024-01-01",
        "2024-01-01t08:15", "2024-01-01T08:15:30.1234567", "2024-1-1T8:5", "2024",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r["text"]: (r["local_time"], r["utc_time"], r["hour"]) for r in frames.parsed_times(df).collect()}
    for t in texts:
        local, utc, _ = pyref.parse_time(t)
        assert got[t] == (local, utc, local.hour if local else None), t


def test_deliveries_of_one_file_are_parsed_by_several_tasks(spark, tmp_path):
    # made up for the test: the bodies are malformed events of realistic length
    rows = spark.range(40_000).selectExpr("id AS delivery_id", "timestamp_ntz'2026-01-01' AS enqueued_at", "cast(concat('{\"note\": \"', array_join(transform(sequence(1, 10), x -> md5(concat(id, ' ', x))), ''), '\"}') AS binary) AS body")
    rows.coalesce(1).write.parquet(str(tmp_path / "queue"))
    parsed = stored(queue.parsed_deliveries(spark.read.parquet(str(tmp_path / "queue"))), str(tmp_path / "parsed"))
    assert parsed.where("reason = 'missing:event_id'").count() == 40_000
    assert parsed.select(F.input_file_name()).distinct().count() > 1  # a file per task
