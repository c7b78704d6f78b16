"""Operators over the raw payment feed.

The feed delivers every version of a payment: re-delivered copies (equal
``payment_id`` and ``loaded_at``, equal in every column), later corrections
(same ``payment_id``, later ``loaded_at``) and invalid rows.  The *current*
payments are, per ``payment_id``, the latest version, kept only when it
passes validation.  Every revenue table is built from them.

Deduplication is a ``row_number`` over ``payment_id`` ordered by
``loaded_at``.  Spark turns ``row_number() = 1`` into a partial
``WindowGroupLimit`` that drops superseded versions before the shuffle,
and column pruning reaches the Parquet scan, so only the columns a caller
uses are shuffled.  ``payment_id`` is never skewed: a payment has few
versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import game_key, month_start, utc_date, utc_midnight
from paylens.schemas import MONEY_SUM


def _newest_first():
    return Window.partitionBy("payment_id").orderBy(F.col("loaded_at").desc())


def _oldest_first():
    return Window.partitionBy("payment_id").orderBy(F.col("loaded_at").asc())


def latest_versions(payments: DataFrame) -> DataFrame:
    """Per ``payment_id`` the row with the latest ``loaded_at``; copies once."""
    return (
        payments.withColumn("_version", F.row_number().over(_newest_first()))
        .filter(F.col("_version") == 1)
        .drop("_version")
    )


def rejection_reason() -> Column:
    """First failed validation check of a payment version, NULL if valid."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
        .when(F.col("payment_date").isNull(), F.lit("null_payment_date"))
        .when(F.col("payment_date") > utc_date("loaded_at"), F.lit("future_payment_date"))
    )


def is_valid() -> Column:
    """A version is valid when it names a user and a date not after arrival."""
    return (
        F.col("user_id").isNotNull()
        & F.col("payment_date").isNotNull()
        & (F.col("payment_date") <= utc_date("loaded_at"))
    )


def current_payments(payments: DataFrame) -> DataFrame:
    """The current, validated payments: one row per kept ``payment_id``.

    The six feed columns are returned unchanged (game names as delivered,
    NULL amounts kept).  The result does not depend on row order, and
    re-delivered copies change nothing.
    """
    return latest_versions(payments).filter(is_valid())


def current_with_first_amount(payments: DataFrame) -> DataFrame:
    """Current payments with ``first_amount``, the amount of the earliest version,
    valid or not.

    One window, ordered by arrival, finds both ends of a payment's versions.
    """
    versions = payments.withColumn("first_amount", F.first("revenue_amount_usd").over(_oldest_first()))
    versions = versions.withColumn("_next", F.lead("loaded_at").over(_oldest_first()))
    return versions.filter(F.col("_next").isNull() & is_valid()).drop("_next")


def payment_quarantine(payments: DataFrame) -> DataFrame:
    """Latest versions that fail validation, with the first failed check.

    Together with :func:`current_payments` this partitions the latest
    versions by ``payment_id``; older versions are never listed.
    """
    return (
        latest_versions(payments)
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
    )


def quarantine_beside(payments: DataFrame, current: DataFrame) -> DataFrame:
    """The quarantine (see :func:`payment_quarantine`), given the ``current`` payments.

    A payment without a current row has an invalid latest version, so only invalid
    versions are compared, and of the current payments only the ids are shuffled.
    """
    return payment_quarantine(payments.filter(rejection_reason().isNotNull())).join(
        current.select("payment_id"), "payment_id", "left_anti"
    )


def payments_as_of(payments: DataFrame, as_of) -> DataFrame:
    """Current payments as the feed knew them at instant ``as_of``."""
    return current_payments(payments.filter(F.col("loaded_at") <= F.lit(as_of)))


def duplicate_deliveries(payments: DataFrame) -> DataFrame:
    """Payment versions delivered more than once, with their copy count."""
    return (
        payments.groupBy("payment_id", "loaded_at")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("payment_date").alias("payment_date"),
            F.any_value("revenue_amount_usd").alias("revenue_amount_usd"),
        )
        .filter(F.col("copies") > 1)
    )


def payment_corrections(payments: DataFrame) -> DataFrame:
    """Payments with two or more versions: first and current amounts.

    Versions are distinct ``loaded_at`` values; copies count once.  No
    validation is applied.
    """
    change = (F.col("current_amount") - F.col("first_amount")).cast("decimal(19,2)")
    return (
        payments.groupBy("payment_id")
        .agg(
            F.count_distinct("loaded_at").alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by("revenue_amount_usd", "loaded_at").alias("first_amount"),
            F.max_by("revenue_amount_usd", "loaded_at").alias("current_amount"),
            F.max_by("user_id", "loaded_at").alias("user_id"),
        )
        .filter(F.col("versions") >= 2)
        .select(
            "payment_id",
            "user_id",
            "versions",
            "first_loaded_at",
            "last_loaded_at",
            "first_amount",
            "current_amount",
            change.alias("change"),
        )
    )


def _with_version_context(payments: DataFrame) -> DataFrame:
    """Add first arrival, next version arrival and the latest-version flag.

    One window over ``payment_id`` ordered by arrival serves all three.
    Of several copies of the latest version exactly one has no successor.
    """
    whole = _oldest_first().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        payments.withColumn("first_loaded_at", F.min("loaded_at").over(whole))
        .withColumn("next_loaded_at", F.lead("loaded_at").over(_oldest_first()))
        .withColumn("is_latest", F.col("next_loaded_at").isNull())
    )


def late_arrivals_by_month(payments: DataFrame, late_after_days: int = 2) -> DataFrame:
    """How late current payments reached the feed, per payment month.

    A payment's delay is the days from its ``payment_date`` to the UTC date
    of its first arrival (the earliest version).  Late means a delay above
    ``late_after_days``.
    """
    cur = (
        _with_version_context(
            payments.select("payment_id", "user_id", "payment_date", "revenue_amount_usd", "loaded_at")
        )
        .filter(F.col("is_latest") & is_valid())
        .withColumn("delay_days", F.datediff(utc_date("first_loaded_at"), F.col("payment_date")))
        .withColumn("is_late", F.col("delay_days") > late_after_days)
    )
    late_amount = F.when(F.col("is_late"), F.coalesce("revenue_amount_usd", F.lit(0)))
    return (
        cur.groupBy(month_start("payment_date").alias("payment_month"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(F.col("is_late"), 1)).alias("late_payments"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
            F.coalesce(F.sum(late_amount), F.lit(0)).cast(MONEY_SUM).alias("late_revenue"),
        )
        .withColumn("late_share", F.col("late_payments") / F.col("payments"))
        .select("payment_month", "payments", "late_payments", "late_share", "max_delay_days", "late_revenue")
    )


def restated_months(payments: DataFrame, close_lag_days: int = 5) -> DataFrame:
    """How much each month's revenue changed after the month was closed.

    A month M closes at the first instant of the next month plus
    ``close_lag_days`` (UTC).  A version is what the feed knew at M's close
    when it arrived before the close and its successor (if any) did not.
    Each version is therefore attributed to at most one close, found with a
    single window over ``payment_id``; no per-month snapshot is rebuilt.
    """
    v = _with_version_context(
        payments.select("payment_id", "user_id", "payment_date", "revenue_amount_usd", "loaded_at")
    )
    month = month_start("payment_date")
    close = utc_midnight(F.date_add(F.add_months(month, 1), close_lag_days))
    v = v.withColumn("payment_month", month).withColumn("close_at", close)
    amount = F.coalesce("revenue_amount_usd", F.lit(0))
    known_at_close = (
        is_valid()
        & (F.col("loaded_at") < F.col("close_at"))
        & (F.col("next_loaded_at").isNull() | (F.col("next_loaded_at") >= F.col("close_at")))
    )
    now = F.col("is_latest") & is_valid()
    agg = v.groupBy("payment_month").agg(
        F.coalesce(F.sum(F.when(known_at_close, amount)), F.lit(0)).cast(MONEY_SUM).alias("revenue_at_close"),
        F.sum(F.when(now, amount)).cast(MONEY_SUM).alias("revenue_now"),
        F.count(F.when(now, 1)).alias("_now_rows"),
        F.count(F.when(now & (F.col("first_loaded_at") >= F.col("close_at")), 1)).alias("late_payments"),
    )
    return agg.filter(F.col("_now_rows") > 0).select(
        "payment_month",
        "revenue_at_close",
        "revenue_now",
        (F.col("revenue_now") - F.col("revenue_at_close")).cast(MONEY_SUM).alias("restatement"),
        "late_payments",
    )


def game_name_catalog(payments: DataFrame) -> DataFrame:
    """Every spelling of a game mapped to one canonical game with usage.

    The key ignores case and surrounding spaces; the canonical name is the
    most frequent exact spelling, ties going to the smallest by code point.
    Both aggregations pre-aggregate before the shuffle, so the top title
    holding a large share of the rows does not land in one task unreduced.
    """
    named = payments.filter(F.col("game_name").isNotNull()).withColumn("game_key", game_key("game_name"))
    spellings = (
        named.groupBy("game_key", "game_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("game_key")
        .agg(
            F.min_by("game_name", F.struct((-F.col("n")).alias("neg_n"), F.col("game_name"))).alias(
                "canonical_name"
            ),
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("rows"),
        )
    )
    users = named.groupBy("game_key").agg(F.count_distinct("user_id").alias("users"))
    return spellings.join(users, "game_key").select("game_key", "canonical_name", "spellings", "rows", "users")
