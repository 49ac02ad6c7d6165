"""Reference SQL (DuckDB dialect) stating what some jobs return, one ``.sql`` file
per result in this folder, named for the result. Tables are referenced by their
input names. The tests run each statement on DuckDB over the same Parquet tables
and compare it with the Spark job, as a check by an independent engine."""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Map of result name to its SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
