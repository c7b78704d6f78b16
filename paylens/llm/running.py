"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.sources.scratch import stored


def with_offset(df: DataFrame, group: str, chunk: str, order: list[str], value: str, out: str) -> DataFrame:
    """Add the sum of ``value`` over the rows that come before a row in its
    group, in the order of ``chunk`` and then ``order``.

    Only the rows of one chunk of one group are ever sorted together; the totals
    of earlier chunks come from a table with a row for each chunk.  The group
    must not be null.
    """
    totals = df.groupBy(group, chunk).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = stored(
        totals.select(group, chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")), "chunk-totals"
    )
    inside = Window.partitionBy(group, chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(totals, [group, chunk])
        .withColumn(out, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_before")
    )
