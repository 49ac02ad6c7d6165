"""Congestion level and day part of a frame."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcount import rules


def congestion_level(total: Column, high_at: int = rules.HIGH_AT, medium_at: int = rules.MEDIUM_AT) -> Column:
    """'High' for total >= high_at, 'Medium' for total >= medium_at, else 'Low'."""
    return F.when(total >= high_at, F.lit("High")).when(total >= medium_at, F.lit("Medium")).otherwise(F.lit("Low"))


def _in_ranges(hour: Column, ranges) -> Column:
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | hour.between(lo, hi)
    return cond


def day_part(hour: Column) -> Column:
    """'peak', 'night' or 'normal' from a wall-clock hour (null hours are not expected)."""
    return (
        F.when(_in_ranges(hour, rules.PEAK_HOURS), F.lit("peak"))
        .when(_in_ranges(hour, rules.NIGHT_HOURS), F.lit("night"))
        .otherwise(F.lit("normal"))
    )


def capture_hour(local_time: Column) -> Column:
    """Hour of a parsed capture time; the noon default when it did not parse."""
    return F.coalesce(F.hour(local_time), F.lit(rules.UNPARSED_HOUR))
