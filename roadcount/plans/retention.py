"""Retention: keep the most recent days of facts and drop whole older date
partitions, leaving kept partitions untouched."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount import schemas
from roadcount.session import new_run_folder
from roadcount.sources.tables import SourceTables


class DatedFactTable:
    """A fact table this run writes, partitioned by ``event_date``.

    Only partitions written by this object can be purged, so retention never
    removes files it did not create.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[str] = set()

    def write(self, facts: DataFrame) -> None:
        rows = facts.withColumn("event_date", F.to_date(F.col("timestamp")))
        n = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.repartitionByRange(n, "event_date", "camera_id", "timestamp").write.mode("errorifexists").partitionBy("event_date").parquet(self.path)
        self._written |= {name for name in self._partition_names() if name.startswith("event_date=")}

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _partition_names(self) -> list[str]:
        root, fs = self._fs()
        return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]

    def purge_before(self, keep_days: int) -> dt.date | None:
        """Delete date partitions older than (latest date - (keep_days - 1)).

        The latest date comes from partition metadata alone. Returns the cutoff.
        """
        latest = self.read().agg(F.max("event_date").alias("d")).first()["d"]
        if latest is None:
            return None
        cutoff = latest - dt.timedelta(days=keep_days - 1)
        root, fs = self._fs()
        jvm = self.spark.sparkContext._jvm
        for name in sorted(self._written):
            day = dt.date.fromisoformat(name.split("=", 1)[1])
            if day < cutoff:
                fs.delete(jvm.org.apache.hadoop.fs.Path(root, name), True)
                self._written.discard(name)
        return cutoff


def retention_purge(spark: SparkSession, source: str, keep_days: int = 14) -> DataFrame:
    """Write the stored facts as a date-partitioned table, purge partitions older
    than ``keep_days`` days before the latest date, and return what remains."""
    table = DatedFactTable(spark, new_run_folder(spark, "retained_facts"))
    table.write(SourceTables(spark, source).flow_facts.select(*schemas.STORED_FACT_COLUMNS))
    table.purge_before(keep_days)
    return table.read().select(*schemas.STORED_FACT_COLUMNS)
