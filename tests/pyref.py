"""Plain-Python statements of the queue, time and measurement rules, row by row,
used as brute-force references for the Spark jobs on small tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

REQUIRED = ["event_id", "image_id", "filename", "s3_uri", "bucket", "s3_key", "file_size_bytes", "mime_type", "uploaded_at"]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\Z", re.ASCII)


def parse_time(text):
    """(local, utc, has_offset) or (None, None, None)."""
    if text is None:
        return None, None, None
    m = ISO.match(text)
    if not m:
        return None, None, None
    y, mo, d, hh, mi, ss, frac, off = m.groups()
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None, None, None
    try:
        local = dt.datetime(int(y), int(mo), int(d), hh, mi, ss, int((frac or "").ljust(6, "0") or 0))
    except ValueError:
        return None, None, None
    minutes = 0
    if off and off != "Z":
        sign = -1 if off[0] == "-" else 1
        minutes = sign * (int(off[1:3]) * 60 + int(off[4:6]))
    return local, local - dt.timedelta(minutes=minutes), off is not None


def reason(body: bytes):
    try:
        text = body.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    if text.startswith("﻿"):
        return "not_json", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    for k in REQUIRED:
        if obj.get(k) is None:
            return f"missing:{k}", None
    for k in REQUIRED:
        v = obj[k]
        if k == "file_size_bytes":
            ok = (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, str) and re.fullmatch(r"[0-9]+", v, re.ASCII) is not None)
        else:
            ok = isinstance(v, str)
        if not ok:
            return f"bad_type:{k}", None
    if parse_time(obj["uploaded_at"])[1] is None:
        return "bad_uploaded_at", None
    return None, obj


def work_items(deliveries):
    """deliveries: iterable of (delivery_id, body). Returns event_id -> item dict."""
    items = {}
    counts = {}
    for did, body in sorted(deliveries, key=lambda r: r[0]):
        why, obj = reason(body)
        if why:
            continue
        eid = obj["event_id"]
        counts[eid] = counts.get(eid, 0) + 1
        if eid in items:
            continue
        up_local, up_utc, _ = parse_time(obj["uploaded_at"])
        size = obj["file_size_bytes"]
        items[eid] = {
            "event_id": eid,
            "image_id": obj["image_id"],
            "filename": obj["filename"],
            "s3_uri": obj["s3_uri"],
            "bucket": obj["bucket"],
            "s3_key": obj["s3_key"],
            "file_size_bytes": int(size),
            "mime_type": obj["mime_type"],
            "source": obj.get("source"),
            "uploaded_at": up_utc.replace(microsecond=0),
            "camera_id": "CAM-UNKNOWN" if obj.get("camera_id") is None else obj["camera_id"],
            "capture_timestamp": obj["uploaded_at"] if obj.get("capture_timestamp") is None else obj["capture_timestamp"],
            "delivery_id": did,
        }
    for eid, item in items.items():
        item["deliveries"] = counts[eid]
    return items


RANGES = {
    1: {"peak": (15, 30), "night": (0, 3), "normal": (5, 15)},
    2: {"peak": (40, 80), "night": (1, 5), "normal": (15, 35)},
    3: {"peak": (2, 6), "night": (0, 0), "normal": (0, 2)},
    4: {"peak": (1, 3), "night": (1, 4), "normal": (0, 2)},
    5: {"peak": (5, 15), "night": (0, 1), "normal": (2, 6)},
}
CLASS_OF_TYPE = {1: 2, 2: 3, 3: 5, 4: 7, 5: 0}


def day_part(hour: int) -> str:
    if 7 <= hour <= 9 or 17 <= hour <= 19:
        return "peak"
    if hour >= 22 or hour <= 5:
        return "night"
    return "normal"


def estimate(event_id: str, camera_id: str, capture: str, rules: dict) -> dict[int, int]:
    local = parse_time(capture)[0]
    part = day_part(local.hour if local else 12)
    out = {}
    for t, ranges in RANGES.items():
        lo, hi = ranges[part]
        h = int(hashlib.md5(f"{event_id}:{t}".encode()).hexdigest()[:8], 16)
        raw = lo + h % (hi - lo + 1)
        rule = rules.get((camera_id, t))
        out[t] = raw if rule is None else max(0, (raw * rule[0]) // rule[1] + rule[2])
    return out


def level(total: int) -> str:
    return "High" if total >= 45 else "Medium" if total >= 15 else "Low"


def measure(items: dict, object_keys: set, runs: list, rules: dict) -> dict:
    """runs: (image_id, run_at, class_ids, elapsed_ms, error). Returns event_id -> frame."""
    latest = {}
    for image_id, run_at, class_ids, elapsed, error in runs:
        if image_id not in latest or run_at > latest[image_id][0]:
            latest[image_id] = (run_at, class_ids, elapsed, error)
    frames = {}
    for eid, it in items.items():
        run = latest.get(it["image_id"])
        has_obj = (it["bucket"], it["s3_key"]) in object_keys
        failed_run = run is not None and run[3] is not None
        if not has_obj or failed_run:
            source, counts = "failed", {t: 0 for t in RANGES}
        elif run is not None:
            source, counts = "model", {t: sum(1 for c in (run[1] or []) if c == CLASS_OF_TYPE[t]) for t in RANGES}
        else:
            source, counts = "profile", estimate(eid, it["camera_id"], it["capture_timestamp"], rules)
        utc = parse_time(it["capture_timestamp"])[1]
        fact_time = (utc or it["uploaded_at"]).replace(microsecond=0)
        total = sum(counts.values())
        frames[eid] = {
            "counts": counts,
            "total": total,
            "level": level(total),
            "source": source,
            "fact_time": fact_time,
            "inference_time_ms": (run[2] if run is not None else 0) if source != "profile" else None,
        }
    return frames
