"""Approximate aggregates and reproducible sampling for dashboards.

Approximate distinct counts use HyperLogLog++ sketches and quantiles use
Greenwald-Khanna summaries; both are merged partially on each map task,
so the shuffle carries one small sketch per group and task instead of
(group, user) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions import game_key
from paylens.operators.cohorts import user_month_revenue
from paylens.operators.monthly import with_month
from paylens.schemas import MONEY_SUM

# Relative standard deviation of the distinct-count sketches: 1%, well
# inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_monthly_payers(current: DataFrame) -> DataFrame:
    """Approximate distinct payers and exact revenue per month."""
    return with_month(current).groupBy("payment_month").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_paid_users"),
        F.coalesce(F.sum("revenue_amount_usd"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def approx_payers_by_segment(current: DataFrame, users: DataFrame) -> DataFrame:
    """Approximate distinct payers and exact payments per game and language.

    Payments are reduced to one row per (user, game) before the users join,
    so the join and the sketches run on the reduced table.
    """
    per_user = (
        current.withColumn("game_key", game_key("game_name"))
        .groupBy("user_id", "game_key")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_user.join(users.select("user_id", "language"), "user_id", "left")
    return joined.groupBy("game_key", "language").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("approx_payers"),
        F.sum("n").cast("long").alias("payments"),
    )


def approx_revenue_quantiles(current: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of monthly revenue per
    paying user."""
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        user_month_revenue(current)
        .groupBy("payment_month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "payment_month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def user_sample_draw(user_id, seed: int):
    """A uniform number in [0, 1) that depends only on the user id and seed."""
    h = F.xxhash64(user_id, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sampled_user_audit(current: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every current payment of a reproducible random sample of users.

    A user is chosen when a hash of (user id, seed) falls below
    ``fraction``: the choice needs no shuffle and is the same on every run.
    """
    return current.filter(user_sample_draw(F.col("user_id"), seed) < F.lit(fraction))
