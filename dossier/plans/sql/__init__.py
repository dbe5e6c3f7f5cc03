"""Reference SQL for the flat-output queries, one file per query.

Each file states in DuckDB SQL, over views named after the raw tables, what
its query returns; the tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def nested_names() -> list[str]:
    """Queries with nested or array columns, whose SQL the tests compare value by value."""
    folder = resources.files(__name__).joinpath("nested")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def read_nested(name: str) -> str:
    return resources.files(__name__).joinpath("nested", f"{name}.sql").read_text(encoding="utf-8")
