"""Column names that don't clash with those of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added to those that ``df`` has in any case."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out
