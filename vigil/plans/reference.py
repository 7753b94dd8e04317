"""Reference SQL (DuckDB dialect) stating the result of some jobs.

Each ``<name>.sql`` file beside the job modules computes the rows of the job
of the same name over the source tables registered as views (``reports``,
``report_pages``, ``label_pages``, ``flag_cache``).  Tests compare the jobs
with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
