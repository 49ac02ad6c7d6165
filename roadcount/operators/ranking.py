"""Ranks over a total order.

``small_rank`` is a plain window over the whole input and belongs on results whose
size is bounded by the dimensions (cameras x types, a top-k). ``distributed_rank``
ranks outputs that grow with the data without gathering them in one task: it
range-partitions on the order, numbers rows inside each partition, and adds the
row counts of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcount.session import checkpointed


def small_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """1-based row number over ``order`` in a single window (bounded inputs only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def distributed_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, kind: str = "int") -> DataFrame:
    """1-based row number over ``order`` for inputs of any size; ``kind`` bigint allows
    for more than two billion rows.

    The range-partitioned, sorted data is checkpointed (to the session's checkpoint
    folder) so the per-partition counts and the numbering see the same rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    placed = placed.withColumn("_local", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)).drop("_pos")
    placed = checkpointed(placed)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # one row per partition of this job: a bounded broadcast
    ranked = placed.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast(kind)).drop(
        "_part", "_local", "_offset"
    )
