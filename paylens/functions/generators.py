"""Row generators: emit zero or more typed rows per input row.

A set of UNION ALL branches that all read the same relation becomes one
generator over a conditional array, so the relation (and any window over
it) is computed once instead of once per branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "_keep"


def conditional_rows(branches: list[tuple[Column, dict[str, Column]]]) -> Column:
    """An array of structs, one per branch whose condition is true.

    Each branch is ``(condition, {column: expression})`` and all branches
    must produce the same columns with compatible types.  A NULL condition
    counts as false, as in a ``WHERE`` clause.
    """
    structs = [
        F.struct(cond.alias(_KEEP), *[expr.alias(name) for name, expr in cols.items()])
        for cond, cols in branches
    ]
    return F.filter(F.array(*structs), lambda r: F.coalesce(r[_KEEP], F.lit(False)))


def explode_rows(df: DataFrame, keep: list[str], rows: Column) -> DataFrame:
    """Select ``keep`` columns plus the fields of every generated row."""
    return df.select(*keep, F.inline(rows)).drop(_KEEP)
