"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job whose result it states; the tables are
registered as views under their own names before it runs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
