"""Ordered sequences per key (a camera's frames in time order) without putting a
whole key in one task.

A window partitioned by camera alone sends every frame of a camera to one task,
and one camera may hold a large share of all frames. Here rows are windowed per
(key, time bucket) instead, and only the bucket edges are stitched together:
each bucket is reduced to one summary row (its last row, or its last marker), the
summaries are ordered per key - one row per non-empty bucket, so a few thousand
rows per key and year at hourly buckets - and joined back on (key, bucket), which
reuses the partitioning of the row-level window. A bucket's size is bounded by
how fast one camera can send frames, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcount.functions.timeparse import truncate_to_hour

BUCKET = "_bucket"


def hour_bucket(ts: str = "timestamp") -> Column:
    return truncate_to_hour(F.col(ts))


def with_previous(df: DataFrame, key: str, order: list[str], values: list[str], bucket: Column) -> DataFrame:
    """Adds ``prev_<v>`` for each ``v`` in ``values``: the value on the previous row
    of the same key in ``order`` (null on the key's first row)."""
    b = df.withColumn(BUCKET, bucket)
    row = F.struct(*[F.col(c).alias(c) for c in values])
    w = Window.partitionBy(key, BUCKET).orderBy(*order)
    staged = b.withColumn("_prev_in", F.lag(row).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last_rows = b.groupBy(key, BUCKET).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    carry = last_rows.select(
        key, BUCKET, F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET)).alias("_carry")
    )
    joined = staged.join(carry, [key, BUCKET], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in"))
    return joined.select(*df.columns, *[prev.getField(c).alias(f"prev_{c}") for c in values])


def with_last_marker(df: DataFrame, key: str, order: list[str], marker: Column, bucket: Column, name: str) -> DataFrame:
    """Adds ``name``: the last non-null ``marker`` at or before each row of its key
    in ``order`` (a running "last value, ignoring nulls")."""
    b = df.withColumn(BUCKET, bucket).withColumn("_mark", marker)
    w = Window.partitionBy(key, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = b.withColumn("_in", F.last("_mark", ignorenulls=True).over(w))
    # max_by skips rows whose ordering is null, so unmarked rows never win
    all_buckets = b.groupBy(key, BUCKET).agg(
        F.max_by("_mark", F.when(F.col("_mark").isNotNull(), F.struct(*order))).alias("_bucket_mark")
    )
    before = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = all_buckets.select(key, BUCKET, F.last("_bucket_mark", ignorenulls=True).over(before).alias("_carry"))
    joined = staged.join(carry, [key, BUCKET], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(name))


def runs(df: DataFrame, key: str, order: list[str], flag: Column, bucket: Column, name: str = "run") -> DataFrame:
    """Rows where ``flag`` holds, each tagged with ``name``, which is the same within a
    maximal run of consecutive flagged rows of the key and differs between its runs: the
    order values of the last row before the run, null if there is none."""
    broken_by = F.when(~F.coalesce(flag, F.lit(False)), F.struct(*order))
    return with_last_marker(df, key, order, broken_by, bucket, name).where(flag)


def sessions(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int, bucket: Column, name: str = "session_start") -> DataFrame:
    """Tags each row with the first row of its session: a new session starts when
    a row comes more than ``gap_seconds`` after the previous row of its key."""
    order = [ts, tiebreak]
    prev = with_previous(df, key, order, [ts], bucket)
    gap = F.timestamp_diff("MICROSECOND", F.col(f"prev_{ts}"), F.col(ts))
    start = F.col(f"prev_{ts}").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    marked = with_last_marker(prev, key, order, F.when(start, F.struct(*order)), bucket, name)
    return marked.drop(f"prev_{ts}")
