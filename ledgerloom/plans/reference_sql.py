"""Plain SQL statements of what some jobs return, kept as executable specs.

Each ``<job>.sql`` file in this folder states the result of the job of the
same name over views named after the ledger tables. They are written for
DuckDB and are used to check the Spark jobs, never to run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
