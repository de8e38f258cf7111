"""Independent SQL statements of what some jobs return, one ``<job>.sql`` file per job.

Each statement runs on DuckDB over the curation tables registered as views under their table
names. They state the results in plain SQL so the Spark plans can be checked against them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
