"""What was known when each month was closed.

A month closes a few days after its end.  A payment version that arrives later is
booked in the first month still open, so that closed months never change.

Each valid version makes two entries: one that adds its amount in the first month open
when it arrived, and one that takes it back in the first month open when its successor
arrived.  The sum of the entries up to a month is what was known at that month's close.
So one window over ``payment_id`` is enough, and no month's state is rebuilt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import game_key, month_start, months_between_months, utc_date
from paylens.functions.generators import conditional_rows, explode_rows
from paylens.operators.feed import is_valid
from paylens.schemas import MONEY_SUM
from paylens.sources.scratch import materialize

CLOSE_LAG_DAYS = 5


def first_open_month(arrival, close_lag_days: int = CLOSE_LAG_DAYS) -> Column:
    """The first month not yet closed at an instant.  Months close at midnight, UTC,
    ``close_lag_days`` days after the first day of the next month."""
    return month_start(F.date_sub(utc_date(arrival), close_lag_days))


def _entries(payments: DataFrame, close_lag_days: int) -> DataFrame:
    """The entries of every valid version.  ``sign`` is 1 or -1, and ``is_current`` marks
    the entry that no later version takes back.  No payment is booked before its own
    month.  The entries of copies cancel out."""
    arrivals = Window.partitionBy("payment_id").orderBy("loaded_at")
    versions = payments.withColumn("next_loaded_at", F.lead("loaded_at").over(arrivals)).filter(is_valid())
    versions = versions.withColumn("payment_month", month_start("payment_date")).withColumn(
        "amount", F.coalesce("revenue_amount_usd", F.lit(0))
    )
    replaced = F.col("next_loaded_at").isNotNull()

    def entry(arrival: str, sign: int, is_current: Column) -> dict[str, Column]:
        booked = F.greatest("payment_month", first_open_month(arrival, close_lag_days))
        return {"booking_month": booked, "sign": F.lit(sign), "is_current": is_current}

    rows = conditional_rows(
        [(F.lit(True), entry("loaded_at", 1, ~replaced)), (replaced, entry("next_loaded_at", -1, F.lit(False)))]
    )
    return explode_rows(versions, ["payment_id", "user_id", "game_name", "payment_month", "amount"], rows)


def month_journal(payments: DataFrame, close_lag_days: int = CLOSE_LAG_DAYS) -> DataFrame:
    """Postings of each payment by the month they are booked in.

    ``original`` is the balance at the close of the payment's own month, ``adjustment``
    each change booked later.  Postings of zero are left out, and null amounts count as
    zero.  The grouping keeps the partitions of the window, so it shuffles nothing.
    """
    amount = F.sum(F.col("sign") * F.col("amount")).cast("decimal(19,2)")
    entry = F.when(F.col("booking_month") == F.col("payment_month"), "original").otherwise("adjustment")
    return (
        _entries(payments, close_lag_days)
        .groupBy("payment_id", "payment_month", "booking_month")
        .agg(amount.alias("amount"))
        .filter(F.col("amount") != 0)
        .select("payment_id", "payment_month", "booking_month", entry.alias("entry"), "amount")
    )


def _known_spans(cells: DataFrame, key: str) -> DataFrame:
    """Per user and value of ``key``, the spans of booking months, ``since`` to before
    ``until``, in which the user had a known payment with it."""
    by_key = Window.partitionBy("user_id", key).orderBy("booking_month")
    counts = cells.groupBy("user_id", key, "booking_month").agg(F.sum("payments").alias("change"))
    counts = counts.withColumn("known", F.sum("change").over(by_key) > 0)
    turns = counts.withColumn("before", F.coalesce(F.lag("known").over(by_key), F.lit(False)))
    turns = turns.filter(F.col("known") != F.col("before"))
    return (
        turns.withColumn("until", F.lead("booking_month").over(by_key))
        .filter("known")
        .select("user_id", key, F.col("booking_month").alias("since"), "until")
    )


def payer_month_snapshots(payments: DataFrame, close_lag_days: int = CLOSE_LAG_DAYS) -> DataFrame:
    """What was known of each payer at the close of every month they paid in, and what
    they did next.

    The features change no more once the month is closed, so models that learn from them
    see nothing that came later.  The outcomes, ``paid_next_3`` and ``revenue_next_12``,
    come from the payments as they stand now; they are null where the feed doesn't reach
    far enough.  Null amounts count as zero, and a null game is no game.

    Entries are summed per user, game and month before any user's rows meet, so the
    largest account has as many rows as the calendar and its games allow.
    """
    signed = F.col("sign") * F.col("amount")
    cells = materialize(
        _entries(payments.withColumn("game_name", game_key("game_name")), close_lag_days)
        .groupBy("user_id", "game_name", "payment_month", "booking_month")
        .agg(
            F.sum("sign").alias("payments"),
            F.sum(signed).alias("revenue"),
            F.count_if("is_current").alias("payments_now"),
            F.sum(F.when(F.col("is_current"), F.col("amount"))).alias("revenue_now"),
        )
    )
    in_month = F.col("payment_month") == F.col("booking_month")
    booked = cells.groupBy("user_id", F.col("booking_month").alias("month")).agg(
        F.sum("payments").alias("payments"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(in_month, F.col("payments"))).alias("month_payments"),
        F.sum(F.when(in_month, F.col("revenue"))).alias("month_revenue"),
    )
    now = cells.groupBy("user_id", F.col("payment_month").alias("month")).agg(
        F.sum("payments_now").alias("payments_now"), F.sum("revenue_now").alias("revenue_now")
    )
    span = F.struct("payment_month", "since", "until").alias("span")
    months = _known_spans(cells, "payment_month").select("user_id", F.col("since").alias("month"), span)
    game_turns = _known_spans(cells.filter(F.col("game_name").isNotNull()), "game_name").select(
        "user_id",
        F.inline(
            F.array(
                F.struct(F.col("since").alias("month"), F.lit(1).alias("games")),
                F.struct(F.col("until").alias("month"), F.lit(-1).alias("games")),
            )
        ),
    )
    rows = booked
    for part in (now, months, game_turns.filter(F.col("month").isNotNull())):
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = ["payments", "revenue", "month_payments", "month_revenue", "payments_now", "revenue_now", "games"]
    rows = rows.groupBy("user_id", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums], F.collect_list("span").alias("spans")
    )
    number = F.year("month") * 12 + F.month("month")
    user = Window.partitionBy("user_id")
    so_far = user.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = lambda months: user.orderBy("number").rangeBetween(1, months)
    horizon = cells.filter(F.col("payments_now") > 0).select(F.max("payment_month")).scalar()
    months_left = months_between_months(horizon, "month")
    rows = (
        rows.withColumn("number", number)
        .withColumn("payments", F.sum("payments").over(so_far))
        .withColumn("revenue", F.sum("revenue").over(so_far))
        .withColumn("games", F.sum("games").over(so_far))
        .withColumn("spans", F.flatten(F.collect_list("spans").over(so_far)))
        .withColumn("later_payments", F.coalesce(F.sum("payments_now").over(ahead(3)), F.lit(0)))
        .withColumn("later_revenue", F.coalesce(F.sum("revenue_now").over(ahead(12)), F.lit(0)))
        .filter(F.col("month_payments") > 0)
    )
    known = F.filter("spans", lambda s: s["until"].isNull() | (s["until"] > F.col("month")))
    return rows.withColumn("known_months", F.transform(known, lambda s: s["payment_month"])).select(
        "user_id",
        F.col("month").alias("payment_month"),
        "month_payments",
        F.col("month_revenue").cast(MONEY_SUM).alias("month_revenue"),
        "payments",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.size("known_months").cast("long").alias("paid_months"),
        F.array_min("known_months").alias("first_month"),
        "games",
        F.when(months_left >= 3, F.col("later_payments") > 0).alias("paid_next_3"),
        F.when(months_left >= 12, F.col("later_revenue")).cast(MONEY_SUM).alias("revenue_next_12"),
    )
