"""Strict ISO-8601 parsing of untrusted time text, and zone-free truncation.

Accepted forms: ``YYYY-MM-DD``, or ``YYYY-MM-DDThh:mm`` optionally followed by
``:ss``, optionally ``.`` and 1 to 6 digits, optionally ``Z`` or ``+hh:mm`` /
``-hh:mm``. Upper-case ``T`` and ``Z`` only, no surrounding spaces, the date must
exist, hh <= 23, mm and ss <= 59, also in the offset. Compact forms, slashes and a space separator are
rejected. Spark's own casts are more lenient (they accept ``2024`` or
``2024-1-1T8:5``), hence the regular-expression guard. Once the guard holds, every
part sits at a known position, so the parts are cut with substrings, and
``try_make_timestamp_ntz`` rejects dates that do not exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The accepted shape, for a raw SQL string. It ends in \z: $ would let a line end pass.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)


def _int(text: str) -> str:
    """SQL for the number in ``text``, null where there is none: parts are cut before
    the shape is known to fit."""
    return f"try_cast({text} AS INT)"


def with_parsed_time(df: DataFrame, text: Column, prefix: str) -> DataFrame:
    """Adds ``{prefix}_local``, ``{prefix}_utc``, ``{prefix}_hour`` and
    ``{prefix}_has_offset`` for ``text``.

    Every intermediate part is its own column, so each step is evaluated once per
    row and the generated code stays small however the result is used. The steps
    are written as SQL expressions, one projection each.
    """
    p = f"_{prefix}"
    staged = df.withColumn(f"{p}_text", text)
    t = f"{p}_text"
    steps = [
        [
            f"{t} RLIKE r'{ISO_PATTERN}' AS {p}_ok",
            f"CASE WHEN length({t}) <= 10 THEN 0 WHEN endswith({t}, 'Z') THEN 1 "
            f"WHEN substring({t}, -6, 1) IN ('+', '-') THEN 6 ELSE 0 END AS {p}_olen",
        ],
        [
            f"CASE WHEN {p}_ok THEN substring({t}, 1, length({t}) - {p}_olen) END AS {p}_core",
            f"CASE WHEN {p}_olen = 6 THEN (CASE WHEN substring({t}, -6, 1) = '-' THEN -1 ELSE 1 END) "
            f"* ({_int(f"substring({t}, -5, 2)")} * 60 + {_int(f"substring({t}, -2, 2)")}) ELSE 0 END AS {p}_omin",
        ],
        [
            f"CASE WHEN length({p}_core) > 10 THEN {_int(f"substring({p}_core, 12, 2)")} ELSE 0 END AS {p}_hh",
            f"CASE WHEN length({p}_core) > 10 THEN {_int(f"substring({p}_core, 15, 2)")} ELSE 0 END AS {p}_mi",
            f"CASE WHEN length({p}_core) >= 19 THEN substring({p}_core, 18, 2) ELSE '00' END AS {p}_ss",
            f"CASE WHEN length({p}_core) > 20 THEN substring({p}_core, 21, 6) ELSE '' END AS {p}_frac",
        ],
        [
            f"CASE WHEN {p}_core IS NOT NULL AND {p}_hh <= 23 AND {p}_mi <= 59 AND {_int(f"{p}_ss")} <= 59 THEN "
            f"try_make_timestamp_ntz({_int(f"substring({p}_core, 1, 4)")}, {_int(f"substring({p}_core, 6, 2)")}, "
            f"{_int(f"substring({p}_core, 9, 2)")}, {p}_hh, {p}_mi, "
            f"cast(concat({p}_ss, '.', rpad({p}_frac, 6, '0')) AS decimal(8, 6))) END AS {prefix}_local",
        ],
        [
            f"CASE WHEN {prefix}_local IS NOT NULL THEN {prefix}_local - make_dt_interval(0, 0, {p}_omin, 0) END AS {prefix}_utc",
            f"hour({prefix}_local) AS {prefix}_hour",
            f"CASE WHEN {prefix}_local IS NOT NULL THEN {p}_olen > 0 END AS {prefix}_has_offset",
        ],
    ]
    for exprs in steps:
        staged = staged.selectExpr("*", *exprs)
    return staged.drop(*[f"{p}_{c}" for c in ("text", "ok", "olen", "core", "omin", "hh", "mi", "ss", "frac")])


def truncate_to_second(ts: Column) -> Column:
    """Drop the fraction of a TIMESTAMP_NTZ value, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts))


def truncate_to_hour(ts: Column) -> Column:
    """Start of the hour of a TIMESTAMP_NTZ value, independent of the session zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def iso_text(ts: Column) -> Column:
    """ISO-8601 text with microseconds, as events carry upload times."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
