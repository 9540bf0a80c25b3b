"""Plain-SQL statements of what several jobs return, kept beside the jobs as ``.sql``
files. They read the input tables by name (acquisitions, acq_channels, posts,
cell_samples, score_requests) and are used to check the Spark jobs on another engine."""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files("tessera.plans").iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The SQL statement of job ``name``."""
    return resources.files("tessera.plans").joinpath(f"{name}.sql").read_text()
