"""Order-insensitive comparison of result tables."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd

TABLES = [
    "uploads",
    "frame_events",
    "frame_objects",
    "detector_outputs",
    "camera_registry",
    "vehicle_types",
    "camera_rules",
    "image_registry",
    "flow_facts",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 9))
    if isinstance(v, np.ndarray):
        return ("list", tuple(_norm(x) for x in v.tolist()))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, pd.Timestamp):
        return ("ts", v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("ts", datetime.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (bool,)):
        return ("bool", v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return ("num", round(float(v), 9))
    if type(v).__name__.startswith("float"):
        return _norm(float(v))
    if type(v).__name__ == "bool_":
        return ("bool", bool(v))
    if isinstance(v, bytes):
        return ("bytes", v)
    return ("str", str(v))


def _missing_to_none(x):
    """pandas marks SQL nulls as None, NaN or NaT; floats keep NaN (a real value)."""
    if x is None or x is pd.NaT:
        return None
    if isinstance(x, (list, tuple, bytes, str, np.ndarray)):
        return x
    if x is pd.NA:
        return None
    return x


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_missing_to_none(x)) for x in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([list(r) for r in df.collect()], columns=df.columns, dtype=object)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]) -> None:
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
