"""Run one job from the command line and write its result as Parquet.

    python -m roadcount plans.reports.congestion_share --source /data/tables --out /data/out/share
    python -m roadcount plans.loading.drain_frame_queue --source /data/tables --out /data/out/added

``job`` is the dotted path of a function taking (spark, source) inside this package.
"""

from __future__ import annotations

import argparse
import importlib

from roadcount.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadcount")
    parser.add_argument("job", help="dotted path of a job, e.g. plans.reports.kpi_overview")
    parser.add_argument("--source", required=True, help="folder holding the input tables as {name}.parquet")
    parser.add_argument("--out", help="folder to write the result to (Parquet); prints it when absent")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; the cluster default when absent")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"roadcount.{module_name}"), function_name)
    spark = build_session(args.master)
    result = job(spark, args.source)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
