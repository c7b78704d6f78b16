"""Monthly revenue series and the data set's calendar bounds.

All aggregations run with map-side partial aggregation, so a user holding
a large share of the payments is reduced to one row per month on each
map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key, month_start, months_between_months
from paylens.schemas import MONEY_SUM


def with_month(payments: DataFrame) -> DataFrame:
    """Add ``payment_month``, the first day of the payment's month."""
    return payments.withColumn("payment_month", month_start("payment_date"))


def monthly_user_revenue(current: DataFrame) -> DataFrame:
    """Revenue and payment count per user and calendar month.

    ``revenue`` is the sum of non-NULL amounts, NULL when every amount of
    the month is NULL.
    """
    return (
        with_month(current)
        .groupBy("user_id", "payment_month")
        .agg(
            F.sum("revenue_amount_usd").cast(MONEY_SUM).alias("revenue"),
            F.count(F.lit(1)).alias("payments"),
        )
    )


def monthly_user_game_revenue(current: DataFrame) -> DataFrame:
    """Revenue per month, user and game, with spellings of a game merged.

    The game is the delivered name trimmed and lower-cased; NULL is its own
    game.  ``total_revenue`` is NULL when every amount is NULL.
    """
    return (
        with_month(current)
        .withColumn("game_name", game_key("game_name"))
        .groupBy("payment_month", "user_id", "game_name")
        .agg(F.sum("revenue_amount_usd").cast(MONEY_SUM).alias("total_revenue"))
    )


def paid_months(current: DataFrame) -> DataFrame:
    """Distinct (user_id, payment_month) pairs with any current payment."""
    return with_month(current).select("user_id", "payment_month").distinct()


def horizon_month(monthly: DataFrame) -> Column:
    """The latest paid month of the data set as a scalar subquery column.

    Spark runs the subquery once and feeds its value to every row, so the
    horizon never forces all rows through one partition.
    """
    return monthly.select(F.max("payment_month")).scalar()


def first_month(monthly: DataFrame) -> Column:
    """The earliest paid month of the data set as a scalar subquery column."""
    return monthly.select(F.min("payment_month")).scalar()


def dataset_horizon(current: DataFrame) -> DataFrame:
    """One row: first and latest payment month and the months they span."""
    return (
        current.agg(
            F.min(month_start("payment_date")).alias("first_month"),
            F.max(month_start("payment_date")).alias("horizon_month"),
        )
        .withColumn("months", months_between_months("horizon_month", "first_month") + 1)
    )
