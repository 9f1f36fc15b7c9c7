"""Reference SQL for the study's queries, as DuckDB statements.

Each ``sql/<name>.sql`` file states, over the raw source tables registered as
views under their own names, what one query returns. The statements are an
independent second implementation used to check the Spark jobs; they are not
used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return resources.files("regiopanel.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """All reference statements available."""
    folder = resources.files("regiopanel.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
