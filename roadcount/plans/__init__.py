"""Jobs: reports, audits, rollups, alerts, approximate answers, loads and ingestion.

Each job module holds DataFrame-level functions (inputs are DataFrames, output is
a lazy DataFrame) and a thin form taking ``(spark, source)``, where ``source`` is a
folder holding the input tables as ``{name}.parquet``.
"""
