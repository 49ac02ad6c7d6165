"""Stable identifiers and reproducible pseudo-random picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_uuid(*parts: Column, namespace: str) -> Column:
    """A UUID-shaped id from SHA-256 of ``namespace`` and the parts.

    Retries of one upload carry the same key, so they get the same ids.
    """
    digest = F.sha2(F.concat_ws("\u0000", F.lit(namespace), *parts), 256)
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )


def md5_prefix_number(text: Column) -> Column:
    """First 8 hex digits of MD5 of the UTF-8 text, as an unsigned integer (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(key: Column, seed: int) -> Column:
    """A value in [0, 1) that depends only on the key and the seed."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40))
