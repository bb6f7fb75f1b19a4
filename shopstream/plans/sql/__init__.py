"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file states what one report returns in plain SQL over
the input tables registered as views under their own names. The test suite
runs these files in DuckDB and compares the results with the Spark reports.
They are written independently of the Spark code: distinct counts and joins
where the Spark plans use cheaper equivalents.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL text of report ``name``, or None when the report has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
