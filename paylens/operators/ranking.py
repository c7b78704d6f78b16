"""Exact running totals over a global order without a single-partition
window.

A global ``Window.orderBy`` sends every row to one task.  Instead, rows
are first collapsed to one row per distinct value (ties become a count, so
a value shared by a third of the users is one row), the distinct values
are cut into value ranges by approximate quantiles, each range is summed
independently in its own window partition, and the ranges' totals (one
row per range, a bounded number) give the offsets that make the sums
global.  The result is exact; only the balance of the ranges is
approximate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.scratch import materialize

DEFAULT_RANGES = 64


def _range_index(value: Column, bounds: list[float]) -> Column:
    if not bounds:
        return F.lit(0)
    return reduce(lambda acc, b: acc + F.when(value > F.lit(b), 1).otherwise(0), bounds, F.lit(0))


def running_totals_by_value(
    values: DataFrame,
    value_col: str,
    measures: list[str],
    descending: bool = False,
    ranges: int = DEFAULT_RANGES,
) -> tuple[DataFrame, dict]:
    """Add inclusive running sums of ``measures`` in ``value_col`` order, and
    return them with the sum of each measure over all rows.

    ``values`` must hold one row per distinct value of ``value_col``.  For
    each measure ``m`` the output has ``cum_m``: the sum of ``m`` over all
    rows whose value comes before or at this row's value in the chosen
    direction.  Two small driver round trips are made: the range bounds
    (``ranges - 1`` numbers) and the per-range totals (``ranges`` rows).
    """
    values = materialize(values)
    as_double = F.col(value_col).cast("double")
    probs = [i / ranges for i in range(1, ranges)]
    bound_row = values.agg(F.percentile_approx(as_double, probs, 10000).alias("b")).first()
    bounds = sorted(set(bound_row["b"] or [])) if bound_row else []
    idx = _range_index(as_double, bounds)
    if descending:
        idx = F.lit(len(bounds)) - idx
    ranged = values.withColumn("_range", idx)
    totals = ranged.groupBy("_range").agg(*[F.sum(m).alias(m) for m in measures]).collect()
    by_range = {r["_range"]: r for r in totals}
    offsets = {m: [] for m in measures}
    running = {m: 0 for m in measures}
    for i in range(len(bounds) + 1):
        for m in measures:
            offsets[m].append(running[m])
            v = by_range[i][m] if i in by_range and by_range[i][m] is not None else 0
            running[m] = running[m] + v
    order = F.col(value_col).desc() if descending else F.col(value_col).asc()
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = ranged
    for m in measures:
        offset = F.element_at(F.array(*[F.lit(o) for o in offsets[m]]), F.col("_range") + 1)
        out = out.withColumn(f"cum_{m}", F.sum(m).over(w) + offset.cast(values.schema[m].dataType))
    return out.drop("_range"), running
