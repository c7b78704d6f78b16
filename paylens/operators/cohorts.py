"""Cohort, retention and activity-state tables.

Activity is read from distinct (user, month) pairs, which are reduced
map-side, so the hot account is a few dozen rows here.  Tables indexed by
(cohort, offset) or by months of life are bounded by the number of
calendar months squared, independent of the number of payments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions import months_between_months
from paylens.functions.generators import conditional_rows, explode_rows
from paylens.operators.monthly import horizon_month, with_month
from paylens.schemas import MONEY_SUM
from paylens.sources.scratch import materialize


def _by_user():
    return Window.partitionBy("user_id")


def _user_months():
    return Window.partitionBy("user_id").orderBy("payment_month")


def user_month_revenue(current: DataFrame) -> DataFrame:
    """r(u, M): sum of non-NULL amounts per user and paid month, 0 if none."""
    return (
        with_month(current)
        .groupBy("user_id", "payment_month")
        .agg(F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    )


def with_cohort(user_months: DataFrame) -> DataFrame:
    """Add the user's first paid month and the month offset from it."""
    return user_months.withColumn("cohort_month", F.min("payment_month").over(_by_user())).withColumn(
        "month_offset", months_between_months("payment_month", "cohort_month")
    )


def _cohort_grid(cohorts: DataFrame, horizon: Column) -> DataFrame:
    """Every (cohort, offset) with cohort + offset not after the horizon."""
    return cohorts.withColumn(
        "month_offset",
        F.explode(F.sequence(F.lit(0), months_between_months(horizon, "cohort_month"))),
    )


def _cohort_cells(current: DataFrame) -> tuple[DataFrame, DataFrame, Column]:
    """Per (cohort, offset): active users and revenue; per cohort: size."""
    um = materialize(user_month_revenue(current))
    horizon = horizon_month(um)
    cells = (
        with_cohort(um)
        .groupBy("cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
    )
    sizes = cells.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_users").alias("cohort_size"), F.col("revenue").alias("first_revenue")
    )
    grid = _cohort_grid(sizes, horizon).join(cells, ["cohort_month", "month_offset"], "left")
    return grid, sizes, horizon


def retention_matrix(current: DataFrame) -> DataFrame:
    """Share of each first-payment cohort paying again k months later."""
    grid, _, _ = _cohort_cells(current)
    active = F.coalesce("active_users", F.lit(0)).cast("long")
    return grid.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        active.alias("active_users"),
        (active.cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )


def revenue_retention_matrix(current: DataFrame) -> DataFrame:
    """Revenue of each cohort k months later, and its share of month 0."""
    grid, _, _ = _cohort_cells(current)
    revenue = F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM)
    share = F.when(
        F.col("first_revenue") != 0,
        revenue.cast("double") / F.col("first_revenue").cast("double"),
    )
    return grid.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        revenue.alias("revenue"),
        share.alias("revenue_share"),
    )


def cohort_ltv(current: DataFrame) -> DataFrame:
    """Cumulative revenue per cohort user by months since first payment.

    The running sum is a window per cohort over at most the number of
    months in the calendar.
    """
    grid, _, _ = _cohort_cells(current)
    w = Window.partitionBy("cohort_month").orderBy("month_offset").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.sum(F.coalesce("revenue", F.lit(0))).over(w).cast(MONEY_SUM)
    return grid.select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        cumulative.alias("cumulative_revenue"),
    ).withColumn("ltv", F.col("cumulative_revenue").cast("double") / F.col("cohort_size").cast("double"))


def _month_spine(lo: Column, hi: Column, spark_df: DataFrame) -> DataFrame:
    """One row per month start from ``lo`` to ``hi`` (scalar columns); none if
    ``hi`` comes first."""
    months = F.when(lo <= hi, F.sequence(lo, F.greatest(lo, hi), F.expr("INTERVAL 1 MONTH")))
    return spark_df.sparkSession.range(1).select(F.explode(months).alias("payment_month"))


def net_revenue_retention(current: DataFrame) -> DataFrame:
    """Net and gross revenue retention of last month's paying users.

    Each base row is a user's paid month P with r > 0; the next month's
    revenue comes from the user's next paid row when it is the adjacent
    month, so no dense user-by-month table is built.
    """
    um = materialize(user_month_revenue(current))
    lo = um.select(F.min("payment_month")).scalar()
    hi = horizon_month(um)
    w = _user_months()
    base = (
        um.withColumn("next_month", F.lead("payment_month").over(w))
        .withColumn("next_revenue", F.lead("revenue").over(w))
        .filter(F.col("revenue") > 0)
        .select(
            F.add_months("payment_month", 1).alias("payment_month"),
            F.col("revenue").alias("base"),
            F.when(F.col("next_month") == F.add_months("payment_month", 1), F.col("next_revenue"))
            .otherwise(F.lit(0))
            .alias("kept"),
        )
    )
    gross = F.least(F.greatest(F.col("kept"), F.lit(0)), F.col("base"))
    agg = base.groupBy("payment_month").agg(
        F.count(F.lit(1)).alias("base_users"),
        F.sum("base").cast(MONEY_SUM).alias("base_revenue"),
        F.sum("kept").cast(MONEY_SUM).alias("retained_revenue"),
        F.sum(gross).alias("_gross"),
    )
    spine = _month_spine(F.add_months(lo, 1), hi, um)
    out = spine.join(agg, "payment_month", "left")
    base_revenue = F.coalesce("base_revenue", F.lit(0)).cast(MONEY_SUM)
    return out.select(
        "payment_month",
        F.coalesce("base_users", F.lit(0)).cast("long").alias("base_users"),
        base_revenue.alias("base_revenue"),
        F.coalesce("retained_revenue", F.lit(0)).cast(MONEY_SUM).alias("retained_revenue"),
        F.try_divide(F.col("retained_revenue").cast("double"), F.col("base_revenue").cast("double")).alias("nrr"),
        F.try_divide(F.col("_gross").cast("double"), F.col("base_revenue").cast("double")).alias("grr"),
    )


def _activity(current: DataFrame) -> DataFrame:
    """Distinct paid months per user with the previous and next paid month."""
    um = materialize(with_month(current).select("user_id", "payment_month").distinct())
    w = _user_months()
    return um.withColumn("prev_month", F.lag("payment_month").over(w)).withColumn(
        "next_month", F.lead("payment_month").over(w)
    )


def monthly_churn_rate(current: DataFrame) -> DataFrame:
    """New, retained, returning and churned payers per month, with the
    churn rate over last month's active users."""
    act = _activity(current)
    hi = horizon_month(act)
    lo = act.select(F.min("payment_month")).scalar()
    month = F.col("payment_month")
    adjacent_prev = F.col("prev_month") == F.add_months(month, -1)
    churns = F.col("next_month").isNull() | (F.col("next_month") != F.add_months(month, 1))

    def counts(on, active, new, retained, returning, churned):
        return {
            "payment_month": on,
            "active": F.lit(active),
            "new": new.cast("int"),
            "retained": retained.cast("int"),
            "returning": returning.cast("int"),
            "churned": F.lit(churned),
        }

    rows = conditional_rows(
        [
            (
                F.lit(True),
                counts(
                    month,
                    1,
                    F.col("prev_month").isNull(),
                    F.coalesce(adjacent_prev, F.lit(False)),
                    F.col("prev_month").isNotNull() & ~adjacent_prev,
                    0,
                ),
            ),
            (churns, counts(F.add_months(month, 1), 0, F.lit(False), F.lit(False), F.lit(False), 1)),
        ]
    )
    per_month = explode_rows(act, [], rows).groupBy("payment_month").agg(
        F.sum("active").cast("long").alias("active_users"),
        F.sum("new").cast("long").alias("new_users"),
        F.sum("retained").cast("long").alias("retained_users"),
        F.sum("returning").cast("long").alias("returning_users"),
        F.sum("churned").cast("long").alias("churned_users"),
    )
    prev_active = per_month.select(
        F.add_months("payment_month", 1).alias("payment_month"), F.col("active_users").alias("prev_active")
    )
    spine = _month_spine(lo, hi, act)
    out = spine.join(per_month, "payment_month", "left").join(prev_active, "payment_month", "left")

    def n(c):
        return F.coalesce(c, F.lit(0)).cast("long").alias(c)

    return out.select(
        "payment_month",
        n("active_users"),
        n("new_users"),
        n("retained_users"),
        n("returning_users"),
        n("churned_users"),
        F.when(
            F.col("payment_month") > lo,
            F.try_divide(F.coalesce("churned_users", F.lit(0)).cast("double"), F.col("prev_active").cast("double")),
        ).alias("churn_rate"),
    )


def user_status_timeline(current: DataFrame) -> DataFrame:
    """Dense monthly status of every payer from first payment to horizon.

    Each paid month emits itself and the unpaid months up to the next paid
    month (or the horizon), so the dense table is generated per row with
    no join against a calendar.
    """
    um = materialize(user_month_revenue(current))
    hi = horizon_month(um)
    w = _user_months()
    df = (
        um.withColumn("prev_month", F.lag("payment_month").over(w))
        .withColumn("next_month", F.lead("payment_month").over(w))
        .withColumn("first_month", F.min("payment_month").over(_by_user()))
        .withColumn("_gap_end", F.coalesce(F.add_months("next_month", -1), hi))
    )
    month = F.col("payment_month")
    status = (
        F.when(F.col("prev_month").isNull(), F.lit("new"))
        .when(F.col("prev_month") == F.add_months(month, -1), F.lit("retained"))
        .otherwise(F.lit("returned"))
    )
    gap_end = F.col("_gap_end")
    unpaid = F.when(
        gap_end > month, F.sequence(F.add_months(month, 1), gap_end, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))
    paid_row = F.struct(month.alias("m"), status.alias("status"), F.col("revenue").alias("revenue"))
    gap_rows = F.transform(
        unpaid,
        lambda m: F.struct(
            m.alias("m"),
            F.when(m == F.add_months(month, 1), F.lit("churned")).otherwise(F.lit("dormant")).alias("status"),
            F.lit(0).cast(MONEY_SUM).alias("revenue"),
        ),
    )
    rows = df.select("user_id", "first_month", F.inline(F.concat(F.array(paid_row), gap_rows)))
    return rows.select(
        "user_id",
        F.col("m").alias("payment_month"),
        "status",
        "revenue",
        months_between_months("m", "first_month").alias("months_since_first"),
    )


def payer_survival_curve(current: DataFrame) -> DataFrame:
    """Kaplan-Meier survival by months since first payment.

    Per user, t is the paid span in months; users whose last paid month is
    the horizon are censored.  The per-t table has one row per month of
    possible life, so the cumulative steps run over a calendar-bounded
    table.
    """
    act = materialize(
        with_month(current)
        .groupBy("user_id")
        .agg(F.min("payment_month").alias("first_month"), F.max("payment_month").alias("last_month"))
    )
    hi = act.select(F.max("last_month")).scalar()
    per_user = act.select(
        (months_between_months("last_month", "first_month") + 1).alias("months"),
        (F.col("last_month") < hi).alias("event"),
    )
    per_t = per_user.groupBy("months").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("event"), 1)).alias("churned"),
        F.count(F.when(~F.col("event"), 1)).alias("censored"),
    )
    max_t = per_t.select(F.max("months")).scalar()
    spine = per_t.sparkSession.range(1).select(F.explode(F.sequence(F.lit(1), max_t)).alias("months"))
    table = spine.join(per_t, "months", "left").fillna(0, ["users", "churned", "censored"])
    # A calendar-bounded table (one row per possible month of life): an
    # ordered window over it is cheap whatever the number of payments.
    from_t = Window.orderBy(F.col("months").desc()).rowsBetween(Window.unboundedPreceding, 0)
    up_to_t = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, 0)
    table = table.withColumn("at_risk", F.sum("users").over(from_t))
    step = 1 - F.col("churned").cast("double") / F.col("at_risk").cast("double")
    table = table.withColumn("_log", F.when(step > 0, F.log(step))).withColumn("_zero", (step <= 0).cast("int"))
    survival = F.when(F.max("_zero").over(up_to_t) > 0, F.lit(0.0)).otherwise(
        F.exp(F.coalesce(F.sum("_log").over(up_to_t), F.lit(0.0)))
    )
    return table.select(
        F.col("months").cast("int").alias("months"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("churned").cast("long").alias("churned"),
        F.col("censored").cast("long").alias("censored"),
        survival.alias("survival"),
    )


STATES = ["active", "lapsed_1", "lapsed_long"]


def status_transition_counts(current: DataFrame) -> DataFrame:
    """Counts of monthly transitions between activity states (9 columns).

    Derived from each paid month and the gap to the next paid month (or to
    the horizon), in closed form: a gap of g unpaid months contributes one
    active-to-lapsed_1 step, then, when g >= 2, one lapsed_1-to-lapsed_long
    step and g - 2 lapsed_long self-steps, and finally a step back to
    active when the user returns.
    """
    act = _activity(current)
    hi = horizon_month(act)
    month = F.col("payment_month")
    nxt = F.col("next_month")
    at_horizon = month >= hi
    stays = nxt == F.add_months(month, 1)
    gap_end = F.coalesce(F.add_months(nxt, -1), hi)
    g = months_between_months(gap_end, month)
    returns = nxt.isNotNull()
    in_gap = ~at_horizon & ~F.coalesce(stays, F.lit(False))

    def n(cond, value=F.lit(1)):
        return F.sum(F.when(cond, value).otherwise(0)).cast("long")

    return act.agg(
        n(~at_horizon & F.coalesce(stays, F.lit(False))).alias("active__active"),
        n(in_gap).alias("active__lapsed_1"),
        F.lit(0).cast("long").alias("active__lapsed_long"),
        n(in_gap & (g == 1) & returns).alias("lapsed_1__active"),
        F.lit(0).cast("long").alias("lapsed_1__lapsed_1"),
        n(in_gap & (g >= 2)).alias("lapsed_1__lapsed_long"),
        n(in_gap & (g >= 2) & returns).alias("lapsed_long__active"),
        F.lit(0).cast("long").alias("lapsed_long__lapsed_1"),
        n(in_gap & (g >= 2), g - 2).alias("lapsed_long__lapsed_long"),
    )


def stationary_distribution(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row-normalised transition matrix and its stationary distribution.

    Rows without outgoing transitions stay NaN in the matrix and are
    treated as absorbing when solving ``pi = pi P`` with ``sum(pi) = 1``.
    """
    counts = counts.astype(float)
    totals = counts.sum(axis=1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        p = counts / totals
    solve_p = np.where(np.isnan(p), np.eye(len(p)), p)
    a = np.vstack([solve_p.T - np.eye(len(p)), np.ones(len(p))])
    b = np.zeros(len(p) + 1)
    b[-1] = 1.0
    pi, *_ = np.linalg.lstsq(a, b, rcond=None)
    return p, pi


def status_markov_steady_state(current: DataFrame) -> DataFrame:
    """Transition probabilities between activity states and the long-run
    share of payers in each state.

    The transition counts are one aggregate row computed by Spark; the
    3-by-3 chain is then solved on the driver.
    """
    row = status_transition_counts(current).first()
    counts = np.array([[row[f"{a}__{b}"] or 0 for b in STATES] for a in STATES])
    p, pi = stationary_distribution(counts)

    def val(x):
        return None if np.isnan(x) else float(x)

    data = [(s, val(p[i][0]), val(p[i][1]), val(p[i][2]), float(pi[i])) for i, s in enumerate(STATES)]
    schema = T.StructType(
        [T.StructField("state", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ["p_to_active", "p_to_lapsed_1", "p_to_lapsed_long", "stationary_share"]]
    )
    return current.sparkSession.createDataFrame(data, schema)
