"""Which purchase each refund reverses.

Refunds choose in order of date, and each takes the latest purchase still free.  So
purchases and refunds of one user, game and amount pair up like brackets: a purchase
opens one, a refund closes the one opened last.  Brackets that belong together lie at
the same depth, next to each other.

The depth at the start of a day comes from daily counts.  Within a day, rows are
numbered on their own.  An account with a large share of all payments is thereby split
by day and depth, and no task sees all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import game_key

SERIES = ["user_id", "game", "size"]


def refund_purchase_matches(current: DataFrame) -> DataFrame:
    """One row per refund among the current payments, with the purchase it reverses.

    A refund reverses the latest free purchase of the same user, game and amount, dated
    no later than itself; of several on a day, the one with the largest id.
    ``purchase_id`` and ``purchase_date`` are null if none is free.  Spellings of a game
    count as one, and payments without a game belong together.  Amounts of zero or null
    are neither purchase nor refund.
    """
    amount = F.col("revenue_amount_usd")
    # A mark before the name keeps payments without a game apart from an empty name.
    game = F.coalesce(F.concat(F.lit("="), game_key("game_name")), F.lit(""))
    rows = current.filter(amount != 0).select(
        "payment_id",
        "user_id",
        "payment_date",
        "revenue_amount_usd",
        game.alias("game"),
        F.abs(amount).alias("size"),
        (amount < 0).alias("is_refund"),
    )
    days = rows.groupBy(*SERIES, "payment_date").agg(
        F.count_if(~F.col("is_refund")).alias("purchases"), F.count_if("is_refund").alias("refunds")
    )
    series = Window.partitionBy(*SERIES)
    earlier = series.orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)
    opened = F.sum(F.col("purchases") - F.col("refunds")).over(earlier)
    # Series without a refund have nothing to match, so their purchases go no further.
    days = (
        days.withColumn("depth", F.coalesce(opened, F.lit(0)))
        .withColumn("all_refunds", F.sum("refunds").over(series))
        .filter(F.col("all_refunds") > 0)
        .select(*SERIES, "payment_date", "depth", "purchases")
    )
    in_day = Window.partitionBy(*SERIES, "payment_date", "is_refund").orderBy("payment_id")
    placed = rows.join(days, [*SERIES, "payment_date"]).withColumn("place", F.row_number().over(in_day))
    closes = F.col("depth") + F.col("purchases") - F.col("place") + 1
    placed = placed.withColumn("level", F.when(F.col("is_refund"), closes).otherwise(F.col("depth") + F.col("place")))
    level = Window.partitionBy(*SERIES, "level").orderBy("payment_date", "is_refund")
    before = F.lag(F.struct("payment_id", "payment_date", "is_refund")).over(level)
    purchase = F.when(~F.col("before.is_refund"), F.col("before"))
    return (
        placed.withColumn("before", before)
        .filter("is_refund")
        .withColumn("purchase", purchase)
        .select(
            "payment_id",
            "user_id",
            F.col("payment_date").alias("refund_date"),
            "revenue_amount_usd",
            F.col("purchase.payment_id").alias("purchase_id"),
            F.col("purchase.payment_date").alias("purchase_date"),
        )
    )
