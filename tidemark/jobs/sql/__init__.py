"""Plain SQL statements (DuckDB dialect) that state what some jobs return.

Each ``<job>.sql`` reads the raw tables by their names and computes the
job's result independently of Spark; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
