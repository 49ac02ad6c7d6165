"""Writing job results as Parquet tables under the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcount.session import new_run_folder


def write_table(df: DataFrame, path: str, partition_by: str | None = None, partition_date_of: str | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path``; partitioned by ``partition_by`` or by the
    date of the timestamp column ``partition_date_of`` (as ``event_date``)."""
    writer_df = df
    parts = []
    if partition_date_of:
        writer_df = writer_df.withColumn("event_date", F.to_date(F.col(partition_date_of)))
        # rows of a date together, so that each date gets few files
        writer_df = writer_df.repartitionByRange("event_date", partition_date_of)
        parts = ["event_date"]
    elif partition_by:
        parts = [partition_by]
    writer = writer_df.write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path


def stored_copy(df: DataFrame, name: str, partition_by: str | None = None, partition_date_of: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder for this run and return the stored table,
    with the same columns in the same order."""
    path = write_table(df, new_run_folder(df.sparkSession, name), partition_by, partition_date_of)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Write ``df`` as the partition ``column=value`` of the table at ``path``, in place of
    what it held; no other partition is touched."""
    rows = df.withColumn(column, F.lit(value).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
