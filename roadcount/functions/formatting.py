"""Rounding and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves to even, on the scaled value.

    ``rint(x * 10^d) / 10^d`` matches the usual database ``round`` on doubles, which
    ``bround`` (decimal rounding of the double's exact value) does not always do.
    """
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def percent_text(x: Column) -> Column:
    """Shortest decimal text of a number, then '%': 66.67 -> '66.67%', 100.0 -> '100%'."""
    as_text = x.cast("decimal(20,2)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_text, r"0+$", ""), r"\.$", "")
    return F.concat(F.when(as_text.contains("."), trimmed).otherwise(as_text), F.lit("%"))


def display_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
