"""Lasting shifts in the monthly revenue of games.

Spark sums the payments to one amount per game and month.  Each game's series, as long
as the calendar, is then cut by an exact search.
"""

from __future__ import annotations

from decimal import Decimal
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key
from paylens.operators.monthly import horizon_month, with_month
from paylens.schemas import MONEY_SUM
from paylens.sources.scratch import materialize


def level_runs(amounts: list[int], min_months: int = 3) -> list[int]:
    """Where the runs of a series of whole amounts begin.

    The cut minimises the squared differences of months from their run's mean, plus a
    price for each run: the mean squared difference between neighbouring months, times
    the logarithm of the length.  Of equally good cuts, that with the fewest runs and
    then the earliest starts is taken.
    """
    n = len(amounts)
    steps = [(b - a) ** 2 for a, b in zip(amounts, amounts[1:])]
    price = sum(steps) / len(steps) * log(n) if steps else 0.0
    sums, squares = [0], [0]
    for x in amounts:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    best = {0: (0.0, 0, ())}  # by end: cost, runs and their starts
    for end in range(min_months, n + 1):
        options = []
        for start, (cost, runs, starts) in best.items():
            size = end - start
            if size >= min_months:
                spread = size * (squares[end] - squares[start]) - (sums[end] - sums[start]) ** 2
                options.append((cost + spread / size + price, runs + 1, (*starts, start)))
        if options:
            best[end] = min(options)
    return list(best[n][2]) if n >= min_months else [0]


def revenue_level_shifts(current: DataFrame, min_months: int = 3) -> DataFrame:
    """The runs of months in which each game's revenue kept one level, with the change
    of the mean from the run before.

    A game's series goes from its first paid month to the latest of all games, unpaid
    months count as 0.
    """
    monthly = materialize(
        with_month(current)
        .groupBy(game_key("game_name").alias("game_key"), "payment_month")
        .agg(F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )
    series = monthly.groupBy("game_key").agg(
        F.min("payment_month").alias("first"), F.collect_list(F.struct("payment_month", "revenue")).alias("paid")
    )
    series = series.withColumn("last", horizon_month(monthly))

    def cut(batches):
        for batch in batches:
            rows = []
            for game, first, paid, last in batch[["game_key", "first", "paid", "last"]].itertuples(index=False):
                months = pd.date_range(first, last, freq="MS").date
                known = {r["payment_month"]: int(r["revenue"] * 100) for r in paid}
                amounts = [known.get(month, 0) for month in months]
                starts, before = level_runs(amounts, min_months), None
                for start, end in zip(starts, [*starts[1:], len(months)]):
                    mean = float(Decimal(sum(amounts[start:end])) / (100 * (end - start)))
                    rows.append((game, months[start], months[end - 1], mean, None if before is None else mean - before))
                    before = mean
            yield pd.DataFrame(rows, columns=["game_key", "start_month", "end_month", "mean_revenue", "change"])

    return series.mapInPandas(cut, "game_key string, start_month date, end_month date, mean_revenue double, change double")
