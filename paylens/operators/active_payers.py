"""Payers of any range of days, from stored sketches.

A sketch per day and game stands for the users who paid in it.  Sketches of several
days or games merge without counting a user twice, so any range is answered from a
table that grows with the calendar and the games, and payments are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key

#: 2**14 buckets, a standard error of 0.8%.
SKETCH_SIZE = 14


def payer_sketches(current: DataFrame) -> DataFrame:
    """``(payment_date, game_key, payers)``: a mergeable sketch of the users who paid
    on a day in a game."""
    return current.groupBy("payment_date", game_key("game_name").alias("game_key")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("payers")
    )


def _estimate():
    return F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double").alias("active_payers")


def payers_between(sketches: DataFrame, first, last, *by: str) -> DataFrame:
    """Estimated payers from ``first`` to ``last``, both included, for each value of
    the columns ``by``."""
    return sketches.filter(F.col("payment_date").between(first, last)).groupBy(*by).agg(_estimate())


def rolling_active_payers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimated payers of the ``days`` that end with each date, per game and overall.

    Dates run to the last payment date; a game has rows only where its window holds a
    payment.  Each sketch is merged into the ``days`` windows that it belongs to; all
    games of a day are merged first.
    """
    scoped = sketches.select("payment_date", F.lit("game").alias("scope"), "game_key", "payers")
    overall = sketches.groupBy("payment_date").agg(F.hll_union_agg("payers").alias("payers"))
    no_game = F.lit(None).cast("string").alias("game_key")
    scoped = scoped.union(overall.select("payment_date", F.lit("all").alias("scope"), no_game, "payers"))
    last = sketches.select(F.max("payment_date")).scalar()
    until = F.least(F.date_add("payment_date", days - 1), last)
    windows = scoped.withColumn("active_date", F.explode(F.sequence("payment_date", until)))
    return windows.groupBy("active_date", "scope", "game_key").agg(_estimate())
