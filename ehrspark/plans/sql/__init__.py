"""Independent SQL statements of what study jobs compute, for checking jobs against another engine.

Each ``<job>.sql`` states a job's result in plain SQL over the raw extract
tables (registered as views under their table names). The statements use
DuckDB's dialect and are read with ``job_sql``.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all jobs with an SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
