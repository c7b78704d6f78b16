"""The revenue factor model.

One row per user and paid month, plus one zero-revenue row in the month
after the last payment of a user who stopped before the data set's
horizon.  Each row attributes the change in revenue against the user's
previous row to exactly one factor: new users, expansion, contraction or
churn.

Plan: current payments are summed per user and month (partial
aggregation), the horizon arrives as a one-value scalar subquery, and a
single window per user ordered by month yields the previous revenue, the
first and last month and the final revenue.  The padding row is produced
by a generator from the user's last row, so no self-join or second window
is needed; every factor is then a plain column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import months_between_months, not_equal_or_unknown
from paylens.functions.generators import conditional_rows, explode_rows
from paylens.operators.feed import current_payments
from paylens.operators.monthly import horizon_month, paid_months, with_month
from paylens.schemas import MONEY_SUM
from paylens.sources.scratch import materialize

NEW_USER = "new user revenue"
EXPANSION = "expansion revenue"
CONTRACTION = "contraction revenue"
CHURN = "churn revenue"
UNCHANGED = "without changes"

FACTOR_COLUMNS = [
    "user_id",
    "payment_month",
    "engagement_month",
    "churn_month",
    "revenue",
    "new_user_revenue",
    "expansion_revenue",
    "contraction_revenue",
    "churn_revenue",
    "revenue_changes",
    "revenue_change_factors",
    "game_name",
    "language",
    "has_older_device_model",
    "age",
    "lifetime_in_month",
]
FULL_LIFETIME_COLUMNS = [
    "user_id",
    "payment_month",
    "engagement_month",
    "churn_month",
    "revenue",
    "revenue_changes",
    "revenue_change_factors",
    "lifetime_in_month",
]


def _by_month():
    return Window.partitionBy("user_id").orderBy("payment_month")


def _whole_user():
    return _by_month().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def factor_monthly_revenue(current: DataFrame) -> DataFrame:
    """Revenue per user and paid month with NULL amounts counted as 0."""
    return (
        with_month(current)
        .groupBy("user_id", "payment_month")
        .agg(F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )


def user_series(monthly: DataFrame, horizon: Column) -> DataFrame:
    """Per paid month: previous revenue and the user's whole-series facts.

    ``prev_revenue`` is the revenue of the previous paid row, or the row's
    own revenue on the first row.  ``last_paid_month`` and
    ``final_revenue`` describe the user's last paid row.
    """
    return monthly.select(
        "user_id",
        "payment_month",
        "revenue",
        F.coalesce(F.lag("revenue").over(_by_month()), F.col("revenue")).alias("prev_revenue"),
        F.min("payment_month").over(_whole_user()).alias("engagement_month"),
        F.max("payment_month").over(_whole_user()).alias("last_paid_month"),
        F.last("revenue").over(_whole_user()).alias("final_revenue"),
        horizon.alias("horizon_month"),
    )


def _closing(series: DataFrame) -> Column:
    return F.col("last_paid_month") < F.col("horizon_month")


def padded_series(series: DataFrame) -> DataFrame:
    """Add the zero row after the last paid month of churned users.

    Gaps between paid months stay unfilled.  The padding row compares with
    the last paid row, so its previous revenue is that row's revenue.
    """
    is_last = F.col("payment_month") == F.col("last_paid_month")
    real = {
        "payment_month": F.col("payment_month"),
        "revenue": F.col("revenue"),
        "prev_revenue": F.col("prev_revenue"),
        "is_padding": F.lit(False),
    }
    padding = {
        "payment_month": F.add_months("payment_month", 1),
        "revenue": F.lit(0).cast(MONEY_SUM),
        "prev_revenue": F.col("revenue"),
        "is_padding": F.lit(True),
    }
    rows = conditional_rows([(F.lit(True), real), (is_last & _closing(series), padding)])
    keep = ["user_id", "engagement_month", "last_paid_month", "final_revenue", "horizon_month"]
    return explode_rows(series, keep, rows)


def churn_month_of(padded: DataFrame) -> Column:
    """Month of the user's final row when its revenue is 0, else NULL.

    The final row is the padding row of a user who stopped before the
    horizon, otherwise the last paid row (a real zero there counts too).
    """
    stopped = F.col("last_paid_month") < F.col("horizon_month")
    return F.when(stopped, F.add_months("last_paid_month", 1)).when(
        F.col("final_revenue") == 0, F.col("last_paid_month")
    )


def lifetime_months(lifetime: str = "wrapped") -> Column:
    """Months from engagement to churn, or to the month after the horizon.

    ``lifetime='wrapped'`` keeps only the month part of the span (modulo 12);
    ``lifetime='total'`` counts whole months without wrapping.
    """
    end = F.coalesce(F.col("churn_month"), F.add_months("horizon_month", 1))
    span = months_between_months(end, "engagement_month")
    if lifetime == "wrapped":
        return (span % 12).cast("int")
    if lifetime == "total":
        return span
    raise ValueError("lifetime must be 'wrapped' or 'total'")


def _factor_columns(df: DataFrame, lifetime: str) -> DataFrame:
    month = F.col("payment_month")
    revenue = F.col("revenue")
    prev = F.col("prev_revenue")
    change = (revenue - prev).cast(MONEY_SUM)
    outside_churn = not_equal_or_unknown(month, F.col("churn_month"))
    factors = {
        "new_user_revenue": F.when(month == F.col("engagement_month"), revenue),
        "expansion_revenue": F.when((revenue > prev) & outside_churn, change),
        "contraction_revenue": F.when((revenue < prev) & outside_churn, change),
        "churn_revenue": F.when(month == F.col("churn_month"), change),
    }
    df = df.withColumns({k: v.cast(MONEY_SUM) for k, v in factors.items()})
    total = sum((F.coalesce(F.col(k), F.lit(0)) for k in factors), F.lit(0))
    label = (
        F.when(F.col("new_user_revenue").isNotNull(), F.lit(NEW_USER))
        .when(F.col("expansion_revenue").isNotNull(), F.lit(EXPANSION))
        .when(F.col("contraction_revenue").isNotNull(), F.lit(CONTRACTION))
        .when(F.col("churn_revenue").isNotNull(), F.lit(CHURN))
        .otherwise(F.lit(UNCHANGED))
    )
    return df.withColumns(
        {
            "revenue_changes": total.cast(MONEY_SUM),
            "revenue_change_factors": label,
            "lifetime_in_month": lifetime_months(lifetime),
        }
    )


def factor_monthly_from_games(monthly_game: DataFrame) -> DataFrame:
    """Factor-model monthly revenue from per-game monthly totals.

    Lets a job that also builds the ledger share one aggregation of the
    current payments: a month's revenue is the sum of its games' totals
    with NULL totals counted as 0.
    """
    return monthly_game.groupBy("user_id", "payment_month").agg(
        F.sum(F.coalesce("total_revenue", F.lit(0))).cast(MONEY_SUM).alias("revenue")
    )


def factor_rows(current: DataFrame, lifetime: str = "wrapped") -> DataFrame:
    """Factor rows without user attributes, over current payments."""
    return factor_rows_from_monthly(factor_monthly_revenue(current), lifetime)


def factor_rows_from_monthly(
    monthly: DataFrame, lifetime: str = "wrapped", horizon: Column | None = None
) -> DataFrame:
    """Factor rows from (user_id, payment_month, revenue) with NULLs as 0.

    The monthly table is materialized first: the horizon and the per-user
    windows both read it, and the feed behind it is processed once.  A
    caller that recomputes only some users passes the data set's
    ``horizon`` explicitly.
    """
    monthly = materialize(monthly)
    if horizon is None:
        horizon = horizon_month(monthly)
    padded = padded_series(user_series(monthly, horizon))
    padded = padded.withColumn("churn_month", churn_month_of(padded))
    return _factor_columns(padded, lifetime)


def build_factors(current: DataFrame, users: DataFrame, lifetime: str = "wrapped") -> DataFrame:
    """The factor table with user attributes, over current payments.

    Attributes come from ``users`` (one row per user), NULL when absent;
    the join runs last so that attributes never multiply rows before the
    windows.
    """
    return attach_attributes(factor_rows(current, lifetime), users)


def attach_attributes(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The columns of the factor table, for factor rows without user attributes."""
    attrs = users.select("user_id", "game_name", "language", "has_older_device_model", "age")
    return rows.join(attrs, "user_id", "left").select(*FACTOR_COLUMNS)


def revenue_factors(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue factor table over the raw feed, lifetime modulo 12."""
    return build_factors(current_payments(payments), users, "wrapped")


def revenue_factors_full_lifetime(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue factor table with lifetime in whole months, no wrapping."""
    return factor_rows(current_payments(payments), "total").select(*FULL_LIFETIME_COLUMNS)


def factor_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The user-months that differ between two factor tables.

    ``change`` is ``added``, ``removed`` or ``changed``; both sides' figures stand
    beside each other, NULL on a side without the row.  Applying the rows to
    ``before`` gives ``after``.
    """
    key, figures = ["user_id", "payment_month"], ["revenue", "revenue_changes", "revenue_change_factors"]
    side = lambda df, name: df.select(*key, F.struct(*figures).alias(name))
    joined = side(before, "before").join(side(after, "after"), key, "full_outer")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    names = {"revenue": "revenue", "revenue_changes": "revenue_changes", "revenue_change_factors": "factor"}
    return joined.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        *key,
        change.alias("change"),
        *[F.col(f"{name}.{c}").alias(f"{out}_{name}") for c, out in names.items() for name in ("before", "after")],
    )


def churn_padding(current: DataFrame) -> DataFrame:
    """Monthly revenue series with the churn padding row marked."""
    monthly = materialize(factor_monthly_revenue(current))
    padded = padded_series(user_series(monthly, horizon_month(monthly)))
    return padded.select("user_id", "payment_month", "revenue", "is_padding")


def user_closing_month(current: DataFrame) -> DataFrame:
    """Last paid month and the month the factor model books churn in."""
    months = materialize(paid_months(current))
    last = months.groupBy("user_id").agg(F.max("payment_month").alias("last_paid_month"))
    horizon = horizon_month(months)
    return last.select(
        "user_id",
        "last_paid_month",
        F.when(F.col("last_paid_month") < horizon, F.add_months("last_paid_month", 1))
        .otherwise(F.col("last_paid_month"))
        .alias("next_month"),
        (F.col("last_paid_month") == horizon).alias("active_at_horizon"),
    )


def user_engagement(current: DataFrame) -> DataFrame:
    """Per user: first and last paid month, churn month and lifetime."""
    monthly = materialize(factor_monthly_revenue(current))
    series = user_series(monthly, horizon_month(monthly))
    last_rows = series.filter(F.col("payment_month") == F.col("last_paid_month"))
    last_rows = last_rows.withColumn("churn_month", churn_month_of(last_rows))
    return last_rows.select(
        "user_id",
        "engagement_month",
        "last_paid_month",
        "churn_month",
        lifetime_months("total").alias("lifetime_months"),
        lifetime_months("wrapped").alias("lifetime_wrapped"),
    )
