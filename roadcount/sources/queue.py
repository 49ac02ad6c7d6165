"""The frame queue: classify deliveries, quarantine malformed ones, and parse the
rest into one typed work item per distinct frame event.

A delivery is ``(delivery_id, enqueued_at, body)``; the body is meant to be a UTF-8
JSON object. Validation runs in the JVM on Spark's VARIANT type: the body is parsed
as the single element of a JSON array (``[`` body ``]``), which rejects
empty, truncated, single-quoted and byte-order-marked bodies, and once more as the value
of an object: the parser ignores text after a closed value, and no text can close both. The
work is split into a few projections so each expensive step (the JSON parse, the
field lookups, the time parse) runs once per row. Bodies that repeat a key are accepted,
the last value counting; Spark allows this by a session setting, which is switched on here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.timeparse import truncate_to_second, with_parsed_time

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
OPTIONAL_KEYS = ("source", "camera_id", "capture_timestamp")


def _get(value: Column, path: str, target: str = "variant") -> Column:
    return F.try_variant_get(value, path, target)


def _present(key: str) -> Column:
    f = F.col(f"f_{key}")
    return f.isNotNull() & ~F.is_variant_null(f)


def _string(key: str) -> Column:
    return _get(F.col(f"f_{key}"), "$", "string")


def usable(key: str) -> str:
    """SQL telling whether a required key has a value of the right type."""
    if key != "file_size_bytes":
        return f"coalesce(k_{key} = 'STRING', false)"
    integer_kinds = ", ".join(f"'{t}'" for t in INTEGER_TYPES)
    return (
        f"coalesce(k_{key} IN ({integer_kinds}) OR k_{key} RLIKE r'^DECIMAL[(](19|[23][0-9]),0[)]\\z' "
        f"OR (k_{key} = 'STRING' AND try_variant_get(f_{key}, '$', 'string') RLIKE r'^[0-9]+\\z'), false)"
    )


def classify_deliveries(frame_events: DataFrame) -> DataFrame:
    """Every delivery with its event fields and ``reason``.

    ``reason`` is null for a valid delivery, else the first of: ``not_utf8``,
    ``not_json``, ``not_object``, ``missing:<key>``, ``bad_type:<key>``,
    ``bad_uploaded_at``. Keys are matched case-sensitively; extra and optional keys
    never cause a rejection. Field columns are ``f_<key>`` (VARIANT) and
    ``k_<key>`` (the VARIANT type name).
    """
    frame_events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keys = list(rules.REQUIRED_EVENT_KEYS) + list(OPTIONAL_KEYS)
    staged = frame_events.select("delivery_id", "enqueued_at", "body").selectExpr(
        "*",
        "is_valid_utf8(body) AS utf8",
        "try_parse_json(concat('[', CASE WHEN is_valid_utf8(body) THEN cast(body AS STRING) END, ']')) AS wrapped",
        "try_parse_json(concat('{\"event\":', CASE WHEN is_valid_utf8(body) THEN cast(body AS STRING) END, '}')) IS NOT NULL AS closed",
    )
    staged = staged.selectExpr(
        "delivery_id",
        "enqueued_at",
        "body",
        "utf8",
        "CASE WHEN try_variant_get(wrapped, '$[0]', 'variant') IS NOT NULL AND closed "
        "AND try_variant_get(wrapped, '$[1]', 'variant') IS NULL "
        "THEN try_variant_get(wrapped, '$[0]', 'variant') END AS event",
    )
    staged = staged.selectExpr(
        "*",
        "startswith(schema_of_variant(event), 'OBJECT') AS is_object",
        *[f"try_variant_get(event, '$.{k}', 'variant') AS f_{k}" for k in keys],
    )
    staged = staged.selectExpr(
        "*",
        *[f"schema_of_variant(f_{k}) AS k_{k}" for k in rules.REQUIRED_EVENT_KEYS],
        "try_variant_get(f_uploaded_at, '$', 'string') AS uploaded_text",
    )
    timed = with_parsed_time(staged, F.col("uploaded_text"), "uploaded")

    branches = ["WHEN NOT utf8 THEN 'not_utf8'", "WHEN event IS NULL THEN 'not_json'", "WHEN NOT is_object THEN 'not_object'"]
    for k in rules.REQUIRED_EVENT_KEYS:
        branches.append(f"WHEN f_{k} IS NULL OR is_variant_null(f_{k}) THEN 'missing:{k}'")
    for k in rules.REQUIRED_EVENT_KEYS:
        branches.append(f"WHEN NOT {usable(k)} THEN 'bad_type:{k}'")
    branches.append("WHEN uploaded_utc IS NULL THEN 'bad_uploaded_at'")
    return timed.selectExpr("*", f"CASE {' '.join(branches)} END AS reason")


def emit_where(df: DataFrame, keep: Column, fields: list[Column]) -> DataFrame:
    """A flat-map: one row of ``fields`` for each input row where ``keep`` holds.

    Written as a zero-or-one-row generator rather than a filter on purpose: a
    filter on a derived column is pushed down through the projections and would
    re-evaluate the JSON parse inside its condition, while predicates cannot pass
    below a generator, so the parse runs exactly once per delivery.
    """
    return df.select(F.inline(F.when(keep, F.array(F.struct(*fields)))))


def malformed_deliveries(frame_events: DataFrame) -> DataFrame:
    """One row per delivery whose body is not a usable frame event, with its reason."""
    return rejected_of(classify_deliveries(frame_events))


def rejected_of(classified: DataFrame) -> DataFrame:
    """Malformed deliveries of an already classified frame."""
    return emit_where(
        classified,
        F.col("reason").isNotNull(),
        [F.col("delivery_id"), F.col("enqueued_at"), F.col("reason"), F.col("body")],
    )


def valid_deliveries(frame_events: DataFrame, keep_body: bool = True) -> DataFrame:
    """Valid deliveries as typed rows, one per delivery (resends included).

    Optional fields: an absent or null ``camera_id`` becomes CAM-UNKNOWN and an
    absent or null ``capture_timestamp`` the uploaded_at text; empty strings stay.
    ``source`` is null when absent. A digit-string file size reads as its number.
    """
    return typed_of(classify_deliveries(frame_events), keep_body)


def _typed_fields() -> list[Column]:
    """The fields of a classified delivery as typed columns, null where they don't fit."""
    size = F.when(F.col("k_file_size_bytes") == "STRING", _string("file_size_bytes").try_cast("bigint")).otherwise(
        _get(F.col("f_file_size_bytes"), "$", "bigint")
    )
    return [
        F.col("delivery_id"),
        *[_string(k).alias(k) for k in ("event_id", "image_id", "filename", "s3_uri", "bucket", "s3_key")],
        size.alias("file_size_bytes"),
        _string("mime_type").alias("mime_type"),
        F.when(_present("source"), _string("source")).alias("source"),
        truncate_to_second(F.col("uploaded_utc")).alias("uploaded_at"),
        F.when(_present("camera_id"), _string("camera_id")).otherwise(F.lit(rules.DEFAULT_CAMERA)).alias("camera_id"),
        F.when(_present("capture_timestamp"), _string("capture_timestamp"))
        .otherwise(F.col("uploaded_text"))
        .alias("capture_timestamp"),
    ]


def typed_of(classified: DataFrame, keep_body: bool = True) -> DataFrame:
    """Valid deliveries of an already classified frame, as typed rows (with the
    raw body and enqueue time only when ``keep_body``)."""
    fields = _typed_fields()
    if keep_body:
        fields += [F.col("enqueued_at"), F.col("body")]
    return emit_where(classified, F.col("reason").isNull(), fields)


def parsed_deliveries(frame_events: DataFrame) -> DataFrame:
    """Every delivery with its ``reason`` and typed fields, and the raw body of malformed
    ones: all that a load needs, in plain columns that are small to store.

    Parsing costs far more than moving a delivery, so deliveries are spread over all tasks
    first, however few files hold them.
    """
    classified = classify_deliveries(frame_events.repartition("delivery_id"))
    return classified.select(*_typed_fields(), "enqueued_at", "reason", F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"))


WORK_ITEM_COLUMNS = [
    "event_id",
    "image_id",
    "filename",
    "s3_uri",
    "bucket",
    "s3_key",
    "file_size_bytes",
    "mime_type",
    "source",
    "uploaded_at",
    "camera_id",
    "capture_timestamp",
    "delivery_id",
]


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """One work item per event_id: the values of its lowest delivery_id, plus the
    number of valid deliveries of the event.

    A single hash aggregation with a partial (map-side) phase, so resends of one
    event are combined before the shuffle.
    """
    values = [c for c in WORK_ITEM_COLUMNS if c != "event_id"]
    first = F.min_by(F.struct(*values), F.col("delivery_id"))
    return (
        deliveries.groupBy("event_id")
        .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
        .select("event_id", *[F.col(f"first.{c}").alias(c) for c in values], F.col("deliveries").cast("bigint"))
    )


def event_work_items_of(frame_events: DataFrame) -> DataFrame:
    """One typed work item per distinct event among valid queue bodies."""
    return first_deliveries(valid_deliveries(frame_events, keep_body=False))


def duplicate_deliveries_of(frame_events: DataFrame) -> DataFrame:
    """Valid deliveries that repeat an event delivered earlier in the queue.

    ``first_delivery_id`` is the event's lowest valid delivery and ``same_body``
    tells whether the bytes equal those of that first delivery.
    """
    valid = valid_deliveries(frame_events).select("delivery_id", "event_id", "body")
    firsts = valid.groupBy("event_id").agg(
        F.min_by(F.struct("delivery_id", "body"), F.col("delivery_id")).alias("first")
    )
    return (
        valid.join(firsts, "event_id")
        .where(F.col("delivery_id") > F.col("first.delivery_id"))
        .select(
            "delivery_id",
            "event_id",
            F.col("first.delivery_id").alias("first_delivery_id"),
            (F.col("body") == F.col("first.body")).alias("same_body"),
        )
    )
