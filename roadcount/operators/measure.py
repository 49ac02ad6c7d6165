"""Frame measurement: detector counts, day-part estimates, the fallback between
them, congestion grading and the expansion into five fact rows.

Everything is built-in expressions and joins; no Python runs per row. The camera
rule table is pivoted to one row per camera.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcount import rules
from roadcount.functions.grading import capture_hour, congestion_level, day_part
from roadcount.functions.ids import md5_prefix_number
from roadcount.functions.timeparse import truncate_to_second, with_parsed_time
from roadcount.operators.dimensions import keep_latest


def _equals(k: int):
    # a one-argument lambda: Spark reads a second parameter as the element index
    return lambda x: x == F.lit(k)


def class_counts(class_ids: Column) -> dict[str, Column]:
    """Number of elements equal to each class's detector id (nulls and other ids ignored)."""
    return {name: F.size(F.filter(class_ids, _equals(rules.DETECTOR_CLASS_IDS[name]))) for name in rules.CLASS_COLUMNS}


def count_detections(detector_outputs: DataFrame) -> DataFrame:
    """Five class counts per detector run; null counts and ``failed`` when the run
    produced no class list."""
    failed = F.col("class_ids").isNull()
    counts = class_counts(F.col("class_ids"))
    cols = [F.when(~failed, counts[n]).cast("int").alias(n) for n in rules.CLASS_COLUMNS]
    total = sum((counts[n] for n in rules.CLASS_COLUMNS[1:]), counts[rules.CLASS_COLUMNS[0]])
    return detector_outputs.select(
        "image_id", "run_at", *cols, F.when(~failed, total).cast("int").alias("total"), failed.alias("failed")
    )


def latest_runs(detector_outputs: DataFrame, key: str | list[str] = "image_id") -> DataFrame:
    """The latest run (greatest run_at) per ``key``, with its class counts.

    ``run_failed`` is true when that run reported an error.
    """
    keys = [key] if isinstance(key, str) else key
    runs = detector_outputs.select(*keys, "run_at", "class_ids", "elapsed_ms", "error")
    latest = keep_latest(runs, keys, order="run_at")
    counts = class_counts(F.col("class_ids"))
    return latest.select(
        *keys,
        "run_at",
        "elapsed_ms",
        F.col("error").isNotNull().alias("run_failed"),
        *[F.coalesce(counts[n], F.lit(0)).cast("int").alias(f"model_{n}") for n in rules.CLASS_COLUMNS],
    )


def stored_object_keys(frame_objects: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (bucket, s3_key) pairs of stored objects; the bytes are never read."""
    return frame_objects.select(*within, "bucket", "s3_key").distinct().withColumn("has_object", F.lit(True))


def objects_of_batch(items: DataFrame, frame_objects: DataFrame) -> DataFrame:
    """Stored objects within the range of the batch's keys. Keys begin with the upload
    date, so files of other days are not read."""
    keys = items.agg(F.min("s3_key").alias("least"), F.max("s3_key").alias("greatest")).first()
    return frame_objects.where(F.col("s3_key").between(F.lit(keys["least"]), F.lit(keys["greatest"])))


def runs_of_batch(items: DataFrame, detector_outputs: DataFrame) -> DataFrame:
    """The detector runs of the batch's images, so that only these are aggregated."""
    return detector_outputs.join(items.select("image_id").distinct(), "image_id", "left_semi")


def with_day_part(items: DataFrame) -> DataFrame:
    """Adds the parsed capture time (``capture_local``, ``capture_utc``), ``hour``
    (wall clock of capture, noon when unparsed) and ``day_part``."""
    parsed = with_parsed_time(items, F.col("capture_timestamp"), "capture").drop("capture_hour", "capture_has_offset")
    return parsed.withColumn("hour", capture_hour(F.col("capture_local"))).withColumn("day_part", day_part(F.col("hour")))


def _rule_table(camera_rules: DataFrame) -> DataFrame:
    """One row per camera: num/den/delta columns per class (null when no rule)."""
    aggs = []
    for type_id, name in rules.VEHICLE_CLASSES:
        for part in ("num", "den", "delta"):
            aggs.append(F.max(F.when(F.col("vehicle_type_id") == type_id, F.col(part))).alias(f"{part}_{name}"))
    return camera_rules.groupBy("camera_id").agg(*aggs)


def _raw_estimate(event_id: Column, part: Column, type_id: int, name: str) -> Column:
    h = md5_prefix_number(F.concat(event_id, F.lit(f":{type_id}")))
    expr = None
    for dp, (lo, hi) in rules.ESTIMATE_RANGES[name].items():
        value = F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))
        expr = F.when(part == dp, value) if expr is None else expr.when(part == dp, value)
    return expr.cast("int")


def estimate_counts(items: DataFrame, camera_rules: DataFrame) -> DataFrame:
    """Reproducible day-part estimates per event, then the camera adjustments.

    raw = lo + (h mod (hi - lo + 1)), h from MD5 of '<event_id>:<type>'. A camera
    rule (num, den, delta) turns raw into max(0, floor(raw * num / den) + delta).
    """
    staged = with_day_part(items)
    estimated = staged.select(
        "*", *[_raw_estimate(F.col("event_id"), F.col("day_part"), t, n).alias(f"raw_{n}") for t, n in rules.VEHICLE_CLASSES]
    )
    adjusted = estimated.join(_rule_table(camera_rules), "camera_id", "left")
    outs = []
    for _, name in rules.VEHICLE_CLASSES:
        raw = F.col(f"raw_{name}").cast("bigint")
        ruled = F.greatest(
            F.lit(0), F.floor(raw * F.col(f"num_{name}") / F.col(f"den_{name}")).cast("bigint") + F.col(f"delta_{name}")
        )
        outs.append(F.when(F.col(f"num_{name}").isNull(), raw).otherwise(ruled).cast("int").alias(name))
    keep = [c for c in staged.columns]
    return adjusted.select(*keep, *outs)


def detector_fallback(
    items: DataFrame, frame_objects: DataFrame, detector_outputs: DataFrame, run_key: str = "image_id", within: tuple[str, ...] = ()
) -> DataFrame:
    """Per event: whether its object exists, its latest detector run, and the count
    source: 'failed' (no object, or the latest run failed), 'model' (a run without
    error), else 'profile'. Runs belong to images, or to events by ``run_key``. Rows of the
    three tables meet only where their ``within`` columns are equal.
    """
    with_object = items.join(stored_object_keys(frame_objects, within), [*within, "bucket", "s3_key"], "left")
    with_run = with_object.join(latest_runs(detector_outputs, [*within, run_key]), [*within, run_key], "left")
    has_object = F.coalesce(F.col("has_object"), F.lit(False))
    run_failed = F.col("run_failed")
    source = (
        F.when(~has_object | F.coalesce(run_failed, F.lit(False)), F.lit(rules.SOURCE_FAILED))
        .when(F.col("run_at").isNotNull(), F.lit(rules.SOURCE_MODEL))
        .otherwise(F.lit(rules.SOURCE_PROFILE))
    )
    return with_run.withColumn("has_object", has_object).withColumn("count_source", source)


def measure_frames(
    items: DataFrame,
    frame_objects: DataFrame,
    detector_outputs: DataFrame,
    camera_rules: DataFrame,
    run_key: str = "image_id",
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Measure every work item: five class counts, total, level, source, fact time
    and inference time.

    Counts come from the latest detector run ('model'), the day-part estimate
    ('profile') or are zero ('failed'). The fact time is the UTC capture time,
    else the upload time, truncated to whole seconds. The ``within`` columns (see
    ``detector_fallback``) come first in the result.
    """
    decided = detector_fallback(items, frame_objects, detector_outputs, run_key, within)
    estimated = estimate_counts(decided, camera_rules)
    src = F.col("count_source")
    counts = {}
    for _, name in rules.VEHICLE_CLASSES:
        counts[name] = (
            F.when(src == rules.SOURCE_MODEL, F.col(f"model_{name}"))
            .when(src == rules.SOURCE_PROFILE, F.col(name))
            .otherwise(F.lit(0))
            .cast("int")
        )
    total = sum((counts[n] for n in rules.CLASS_COLUMNS[1:]), counts[rules.CLASS_COLUMNS[0]])
    fact_time = truncate_to_second(F.coalesce(F.col("capture_utc"), F.col("uploaded_at")))
    inference = F.when(src == rules.SOURCE_PROFILE, F.lit(0)).otherwise(F.coalesce(F.col("elapsed_ms"), F.lit(0))).cast("bigint")
    return estimated.select(
        *within,
        "event_id",
        "image_id",
        "camera_id",
        fact_time.alias("fact_time"),
        *[counts[n].alias(n) for n in rules.CLASS_COLUMNS],
        total.cast("int").alias("total"),
        congestion_level(total).alias("congestion_level"),
        src.alias("count_source"),
        inference.alias("inference_time_ms"),
    )


def frame_fact_rows(frames: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Five fact rows per measured frame (types 1 to 5), zero counts included, after the
    ``within`` columns."""
    per_type = F.array(
        *[F.struct(F.lit(t).alias("vehicle_type_id"), F.col(n).alias("count")) for t, n in rules.VEHICLE_CLASSES]
    )
    return frames.select(
        *within,
        "event_id",
        F.inline(per_type),
        F.col("fact_time").alias("timestamp"),
        "camera_id",
        "image_id",
        "congestion_level",
        "count_source",
        "inference_time_ms",
    ).select(
        *within,
        "event_id",
        F.col("vehicle_type_id").cast("int").alias("vehicle_type_id"),
        "timestamp",
        "camera_id",
        "image_id",
        F.col("count").cast("int").alias("count"),
        "congestion_level",
        "count_source",
        "inference_time_ms",
    )
