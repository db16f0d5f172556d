"""Reference SQL of the jobs, one file per job, for checking them on DuckDB.

Each file states what its job returns in the most literal form (raw
self-joins and plain windows over the input tables, which are visible as
views named like the tables), so it checks the distributed rewrites.  The
analysis window is derived from the newest catalogue snapshot, exactly as
the jobs derive it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
