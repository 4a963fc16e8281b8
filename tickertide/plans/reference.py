"""Reference SQL for the jobs whose result SQL can state directly.

Each ``sql/<job>.sql`` file computes what the job of that name returns,
over tables registered as views under their own names. The test suite runs
them on DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files("tickertide.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("tickertide.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
