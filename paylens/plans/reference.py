"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, reading
the input tables ``game_payments``, ``paid_users`` and
``paid_user_updates`` as views) what the job of the same name returns.
The statements are deliberately written differently from the Spark jobs,
with unions and joins instead of generators, so that agreement is
evidence rather than repetition.  ``{{job}}`` inside a statement stands for the
statement of that job.
"""

from __future__ import annotations

import re
from importlib import resources


def _folder():
    return resources.files("paylens.plans").joinpath("sql")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in _folder().iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name``."""
    text = _folder().joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m[1]), text)
