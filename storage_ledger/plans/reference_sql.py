"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``sql/<job>.sql`` states in plain SQL what the job of that name returns,
reading views named after the tables. Tests run both and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return resources.files("storage_ledger.plans.sql").joinpath(f"{job}.sql").read_text()


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("storage_ledger.plans.sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
