"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file computes the same result as the job of that name
over the same tables registered as views under their table names.  Tests
run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
