"""Reference SQL (DuckDB dialect) stating what several entry points return.

Each ``<name>.sql`` file is a query over the tables of a table folder,
registered as views under their names.  The test suite runs them to check
the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for entry point ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
