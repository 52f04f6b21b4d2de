"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``<query>.sql`` file beside the operators computes the query's result
directly from the stored tables registered under their own names; the test
suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("leaklens.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("leaklens.operators").iterdir() if p.name.endswith(".sql"))
