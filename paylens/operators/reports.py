"""Dashboard tables: monthly KPIs, revenue bridges, segment and game
figures, daily revenue, refund rates and the model reconciliation.

Distinct user counts are computed from pre-aggregated (group, user) rows,
so a user holding a large share of the payments contributes one row per
group and map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key
from paylens.functions.generators import conditional_rows, explode_rows
from paylens.operators import factors as fm
from paylens.operators import ledger as lm
from paylens.operators.monthly import monthly_user_game_revenue, with_month
from paylens.schemas import MONEY_SUM
from paylens.sources.scratch import materialize


def _money_total(c: str = "revenue_amount_usd"):
    """Sum of non-NULL amounts, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def _ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def monthly_kpis(current: DataFrame) -> DataFrame:
    """Revenue, paying users and revenue per paying user per month."""
    per_user = with_month(current).groupBy("payment_month", "user_id").agg(
        F.sum("revenue_amount_usd").alias("r")
    )
    return (
        per_user.groupBy("payment_month")
        .agg(_money_total("r").alias("revenue"), F.count(F.lit(1)).alias("paid_users"))
        .withColumn("arpu", _ratio("revenue", "paid_users"))
    )


def game_monthly_kpis(current: DataFrame) -> DataFrame:
    """Revenue, payments, payers and revenue per payer per game and month,
    with spellings of a game merged into one key."""
    per_user = (
        with_month(current)
        .withColumn("game_key", game_key("game_name"))
        .groupBy("payment_month", "game_key", "user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue_amount_usd").alias("r"))
    )
    return (
        per_user.groupBy("payment_month", "game_key")
        .agg(
            F.sum("n").alias("payments"),
            F.count(F.lit(1)).alias("payers"),
            _money_total("r").alias("revenue"),
        )
        .withColumn("arppu", _ratio("revenue", "payers"))
    )


def daily_revenue(current: DataFrame) -> DataFrame:
    """Revenue, payments, payers and refunds per calendar day."""
    per_user = current.groupBy("payment_date", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue_amount_usd").alias("r"),
        F.count(F.when(F.col("revenue_amount_usd") < 0, 1)).alias("refunds"),
    )
    return per_user.groupBy("payment_date").agg(
        F.sum("n").alias("payments"),
        F.count(F.lit(1)).alias("payers"),
        _money_total("r").alias("revenue"),
        F.sum("refunds").alias("refunds"),
    )


def refund_rates(current: DataFrame) -> DataFrame:
    """Refund and zero-amount rates per game and month."""
    amount = F.col("revenue_amount_usd")
    df = with_month(current).withColumn("game_key", game_key("game_name"))
    return (
        df.groupBy("payment_month", "game_key")
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast(MONEY_SUM).alias("gross"),
            (-F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))).cast(MONEY_SUM).alias("refunded"),
            F.count(F.when(amount < 0, 1)).alias("refund_count"),
            F.count(F.when(amount == 0, 1)).alias("zero_count"),
            F.count(F.when(amount.isNull(), 1)).alias("null_count"),
        )
        .withColumn(
            "refund_ratio",
            F.when(F.col("gross") != 0, _ratio("refunded", "gross")),
        )
    )


def factor_bridge(factor_rows: DataFrame, by: tuple[str, ...] = ("payment_month",)) -> DataFrame:
    """Totals of the four factors, the net change and the number of rows
    carrying each label, for each month or other group."""
    label = F.col("revenue_change_factors")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM).alias(c)

    def count_of(name, text):
        return F.count(F.when(label == text, 1)).alias(name)

    return factor_rows.groupBy(*by).agg(
        total("new_user_revenue"),
        total("expansion_revenue"),
        total("contraction_revenue"),
        total("churn_revenue"),
        F.coalesce(F.sum("revenue_changes"), F.lit(0)).cast(MONEY_SUM).alias("net_change"),
        F.count(F.lit(1)).alias("users"),
        count_of("new_users", fm.NEW_USER),
        count_of("expanding_users", fm.EXPANSION),
        count_of("contracting_users", fm.CONTRACTION),
        count_of("churned_users", fm.CHURN),
        count_of("unchanged_users", fm.UNCHANGED),
    )


def ledger_bridge(ledger_rows: DataFrame) -> DataFrame:
    """Monthly MRR bridge: one column per movement type and the net change
    over every type except ``revenue``."""
    kind = F.col("revenue_type")
    amount = F.col("revenue_amount")
    sums = [
        F.coalesce(F.sum(F.when(kind == t, amount)), F.lit(0)).cast(MONEY_SUM).alias(t)
        for t in [lm.REVENUE, lm.NEW_MRR, lm.EXPANSION, lm.CONTRACTION, lm.BACK_FROM_CHURN, lm.CHURN]
    ]
    net = F.coalesce(F.sum(F.when(kind != lm.REVENUE, amount)), F.lit(0)).cast(MONEY_SUM).alias("net_change")
    return ledger_rows.groupBy("payment_month").agg(*sums, net)


def export_totals(factor_rows: DataFrame, ledger_rows: DataFrame) -> DataFrame:
    """Rows, users and revenue per month of the factor table and of the ledger, to
    check an export against the monthly figures."""

    def totals(rows: DataFrame, name: str, revenue: Column) -> DataFrame:
        return rows.groupBy(F.lit(name).alias("table_name"), "payment_month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )

    booked = F.when(F.col("revenue_type") == lm.REVENUE, F.col("revenue_amount"))
    return totals(factor_rows, "revenue_factors", F.col("revenue")).union(totals(ledger_rows, "revenue_ledger", booked))


def user_movements(ledger_rows: DataFrame) -> DataFrame:
    """Users gained, lost, regained and paying per month of the ledger.

    Rows are first reduced to one per month and user with a flag per
    type, so a user with rows in two games counts once.
    """
    kind = F.col("revenue_type")

    def flag(t):
        return F.max(F.when(kind == t, 1).otherwise(0))

    per_user = ledger_rows.groupBy("payment_month", "user_id").agg(
        flag(lm.NEW_MRR).alias("is_new"),
        flag(lm.CHURN).alias("is_churned"),
        flag(lm.BACK_FROM_CHURN).alias("is_returned"),
        flag(lm.REVENUE).alias("is_paying"),
    )
    return per_user.groupBy("payment_month").agg(
        F.sum("is_new").cast("long").alias("new_users"),
        F.sum("is_churned").cast("long").alias("churned_users"),
        F.sum("is_returned").cast("long").alias("returned_users"),
        F.sum("is_paying").cast("long").alias("paying_users"),
    )


SEGMENT_DIMENSIONS = ["game_name", "language", "has_older_device_model", "age"]


def segment_kpis(current: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly revenue, payers and ARPU by each user attribute and overall.

    Payments are first summed per month and user, so each payer is one row
    per month; the users join then runs on that reduced table and a single
    grouping-sets aggregation produces every segment and the totals.
    """
    per_user = with_month(current).groupBy("payment_month", "user_id").agg(
        F.sum("revenue_amount_usd").alias("r")
    )
    attrs = users.select("user_id", *SEGMENT_DIMENSIONS)
    joined = per_user.join(attrs, "user_id", "left")
    sets = [["payment_month", d] for d in SEGMENT_DIMENSIONS] + [["payment_month"]]
    grouped = joined.groupingSets(sets, "payment_month", *SEGMENT_DIMENSIONS).agg(
        _money_total("r").alias("revenue"),
        F.count(F.lit(1)).alias("paid_users"),
        *[F.grouping(d).alias(f"_g_{d}") for d in SEGMENT_DIMENSIONS],
    )
    # grouping(d) is 0 exactly for the dimension the row is grouped on.
    label = F.lit("all")
    for d in SEGMENT_DIMENSIONS:
        label = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(label)
    return grouped.select(
        "payment_month",
        label.alias("grouping"),
        *SEGMENT_DIMENSIONS,
        "revenue",
        "paid_users",
        _ratio("revenue", "paid_users").alias("arpu"),
    )


def cohort_lifetime(full_lifetime_rows: DataFrame) -> DataFrame:
    """Users, churned users and lifetime per first-payment month."""
    per_user = full_lifetime_rows.filter(F.col("payment_month") == F.col("engagement_month"))
    return per_user.groupBy("engagement_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("churn_month").alias("churned_users"),
        F.avg(F.col("lifetime_in_month").cast("double")).alias("mean_lifetime_months"),
        F.max("lifetime_in_month").alias("max_lifetime_months"),
    )


def month_spine(first, last) -> Column:
    """Every month start from ``first`` to ``last`` inclusive, exploded."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def model_reconciliation(current: DataFrame) -> DataFrame:
    """True monthly revenue change next to the net change of each model.

    All three models are derived from one per-game monthly aggregate of the
    current payments, so the feed is deduplicated and aggregated once and
    the three branches reuse that exchange.
    """
    games = materialize(monthly_user_game_revenue(current))
    monthly = fm.factor_monthly_from_games(games)
    kpis = games.groupBy("payment_month").agg(_money_total("total_revenue").alias("revenue"))
    factor_net = (
        fm.factor_rows_from_monthly(monthly)
        .groupBy("payment_month")
        .agg(F.sum("revenue_changes").cast(MONEY_SUM).alias("net_factors"))
    )
    # Both ledgers book the same movements, so one pass gives both amounts.
    both = zip(lm.movement_rules("whole")[1:], lm.movement_rules("delta")[1:])
    rules = [(when, {**row, "delta_amount": other["revenue_amount"]}) for (when, row), (_, other) in both]
    ledger_net = (
        explode_rows(lm.paid_month_neighbours(games), [], conditional_rows(rules))
        .groupBy("payment_month")
        .agg(
            F.sum("revenue_amount").cast(MONEY_SUM).alias("net_ledger"),
            F.sum("delta_amount").cast(MONEY_SUM).alias("net_delta"),
        )
    )

    bounds = kpis.agg(F.min("payment_month").alias("lo"), F.max("payment_month").alias("hi"))
    spine = bounds.select(month_spine(F.col("lo"), F.add_months("hi", 1)).alias("payment_month"))
    prev = kpis.select(F.add_months("payment_month", 1).alias("payment_month"), F.col("revenue").alias("prev_rev"))
    out = (
        spine.join(kpis, "payment_month", "left")
        .join(prev, "payment_month", "left")
        .join(factor_net, "payment_month", "left")
        .join(ledger_net, "payment_month", "left")
    )
    true_change = (F.coalesce("revenue", F.lit(0)) - F.coalesce("prev_rev", F.lit(0))).cast(MONEY_SUM)
    return out.select(
        "payment_month",
        "revenue",
        true_change.alias("true_change"),
        "net_factors",
        "net_ledger",
        "net_delta",
        (F.col("net_delta") == true_change).alias("delta_matches"),
    )
