"""Recompute the six dashboard results together and store them for readers.

Readers scan small stored tables instead of the facts. A refresh writes all results to a
new folder and then publishes a summary that names it, so readers never see old and new
results mixed, and keep the old ones if a refresh fails. It runs on demand, after a load
(the streaming frame job can call it per micro-batch), or when a reader finds the results
too old.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.plans import reports
from roadcount.plans.loading import run_drain
from roadcount.plans.warehouse import complete_versions, last_version, publish_version, version_path
from roadcount.session import new_run_folder
from roadcount.sources.tables import SourceTables


def dashboard_results(flow_facts, image_registry, camera_registry, vehicle_types) -> dict[str, DataFrame]:
    """The six dashboard results as lazy DataFrames."""
    return {
        "kpi_overview": reports.kpi_figures(image_registry, flow_facts),
        "camera_directory": reports.camera_directory_of(camera_registry),
        "vehicle_summary": reports.vehicle_summary_of(flow_facts, camera_registry, vehicle_types),
        "congestion_by_camera": reports.congestion_by_camera_of(flow_facts),
        "traffic_time_series": reports.traffic_time_series_of(flow_facts, camera_registry),
        "frame_catalog": reports.frame_catalog_rows(image_registry, flow_facts, camera_registry),
    }


# The column of each result that adds up to its total; the directory has none.
TOTALS = {
    "kpi_overview": "total_vehicles",
    "vehicle_summary": "total_count",
    "congestion_by_camera": "frame_count",
    "traffic_time_series": "total_vehicles",
    "frame_catalog": "total_vehicles",
}


class StoredReports:
    """The dashboard results under one folder. ``compute`` gives them from the present
    state of the tables."""

    def __init__(self, spark: SparkSession, root: str, compute: Callable[[], dict[str, DataFrame]]):
        self.spark, self.root, self.compute = spark, root.rstrip("/"), compute
        self._written: dict[int, str] = {}  # folders of the versions that this object stored

    def refresh(self) -> DataFrame:
        """Recompute and publish all results: (report, rows, total, path, refreshed_at)."""
        now = time.time()
        folder = f"{self.root}/results/{int(now * 1000)}"
        rows = []
        for name, df in self.compute().items():
            path = f"{folder}/{name}"
            df.write.parquet(path)
            rows.append(self._size(name, path).select("*", F.lit(path).alias("path"), F.lit(now).alias("refreshed_at")))
        version = publish_version(reduce(DataFrame.unionByName, rows).coalesce(1), f"{self.root}/published")
        self._written[version] = folder
        return self.summary()

    def _size(self, name: str, path: str) -> DataFrame:
        """Number of rows and total of a stored result."""
        total = F.coalesce(F.sum(TOTALS[name]), F.lit(0)) if name in TOTALS else F.lit(None)
        stored = self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"), total.cast("bigint").alias("total"))
        return stored.select(F.lit(name).alias("report"), "rows", "total")

    def summary(self) -> DataFrame | None:
        """What is published now, or None before the first refresh."""
        last = last_version(self.spark, f"{self.root}/published")
        return None if last is None else self.spark.read.parquet(version_path(f"{self.root}/published", last))

    def versions(self) -> list[int]:
        """The versions that can still be read, newest first."""
        return list(complete_versions(self.spark, f"{self.root}/published"))

    def stored(self) -> DataFrame:
        """The size of every result still stored: report, version, is_current, rows, total."""
        sizes = []
        for version in self.versions():
            published = self.spark.read.parquet(version_path(f"{self.root}/published", version)).select("report", "path")
            marks = [F.lit(version).alias("version"), F.lit(not sizes).alias("is_current")]
            sizes += [self._size(r["report"], r["path"]).select("report", *marks, "rows", "total") for r in published.collect()]
        return reduce(DataFrame.unionByName, sizes)

    def clean_up(self, keep: int = 2) -> list[int]:
        """Delete all but the newest ``keep`` versions, the current one at least staying. The
        older of those kept let running readers finish.

        Only versions that this object stored are deleted. Returns the replaced versions that
        other runs left, so that their owner can remove them.
        """
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        replaced = self.versions()[max(keep, 1) :]
        for version in replaced:
            if version in self._written:
                # the summary goes first: whoever finds one also finds its results
                for path in (version_path(f"{self.root}/published", version), self._written[version]):
                    folder = jvm.org.apache.hadoop.fs.Path(path)
                    folder.getFileSystem(conf).delete(folder, True)
        return [v for v in replaced if v not in self._written]

    def read(self, max_age_seconds: float = 10) -> dict[str, DataFrame]:
        """All six results of one refresh, recomputed first if they are older than that."""
        summary = self.summary()
        if summary is None or time.time() - summary.first()["refreshed_at"] > max_age_seconds:
            summary = self.refresh()
        return {r["report"]: self.spark.read.parquet(r["path"]) for r in summary.collect()}


def refresh_reports(spark: SparkSession, source: str) -> DataFrame:
    """Store the dashboard results of a source folder: (report, rows, path)."""
    t = SourceTables(spark, source)
    compute = lambda: dashboard_results(t.flow_facts, t.image_registry, t.camera_registry, t.vehicle_types)
    return StoredReports(spark, new_run_folder(spark, "dashboard"), compute).refresh().select("report", "rows", "path")


def refresh_reports_after_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the pending frames, then store the dashboard results of the warehouse as it is
    afterwards: (report, rows, total)."""
    t = SourceTables(spark, source)
    wh, _ = run_drain(spark, source, "refresh_reports_after_load")
    compute = lambda: dashboard_results(wh.facts(), wh.images(), t.camera_registry, t.vehicle_types)
    return StoredReports(spark, wh.path("dashboard"), compute).refresh().select("report", "rows", "total")
