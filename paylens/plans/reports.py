"""Jobs of the dashboard, cohort and behaviour tables.  Each takes a
session and the folder holding the input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import (
    active_payers,
    approx,
    baskets,
    behaviour,
    cohorts,
    factors,
    feed,
    ledger,
    level_shifts,
    reports,
)
from paylens.sources import load_tables
from paylens.sources.published import replace_table
from paylens.sources.scratch import scratch_root


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return feed.current_payments(load_tables(spark, folder).payments)


def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, paying users and ARPU."""
    return reports.monthly_kpis(_current(spark, folder))


def game_monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, payments, payers and ARPPU per game and month."""
    return reports.game_monthly_kpis(_current(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, payments, payers and refunds per day."""
    return reports.daily_revenue(_current(spark, folder))


def refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Refund and zero-amount rates per game and month."""
    return reports.refund_rates(_current(spark, folder))


def factor_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue bridge of the factor model."""
    return reports.factor_bridge(factors.factor_rows(_current(spark, folder)))


def cohort_factor_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue bridge of the factor model for each month and first-payment cohort."""
    return reports.factor_bridge(factors.factor_rows(_current(spark, folder)), ("payment_month", "engagement_month"))


def payer_game_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Payers moving from one main game to another between their paid months."""
    return behaviour.payer_game_migration(_current(spark, folder))


def ledger_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly MRR bridge of the delta ledger."""
    t = load_tables(spark, folder)
    return reports.ledger_bridge(ledger.delta_ledger(t.payments, t.users))


def user_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Users gained, lost, regained and paying per month of the ledger."""
    t = load_tables(spark, folder)
    return reports.user_movements(ledger.revenue_ledger(t.payments, t.users))


def segment_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly KPIs by game, language, device, age and overall."""
    t = load_tables(spark, folder)
    return reports.segment_kpis(feed.current_payments(t.payments), t.users)


def cohort_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime and churn per first-payment month."""
    return reports.cohort_lifetime(factors.factor_rows(_current(spark, folder), "total"))


def model_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """True monthly change against the factor, ledger and delta models."""
    return reports.model_reconciliation(_current(spark, folder))


def retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each cohort paying k months later."""
    return cohorts.retention_matrix(_current(spark, folder))


def revenue_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each cohort k months later."""
    return cohorts.revenue_retention_matrix(_current(spark, folder))


def cohort_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative revenue per cohort user by month of life."""
    return cohorts.cohort_ltv(_current(spark, folder))


def net_revenue_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly net and gross revenue retention."""
    return cohorts.net_revenue_retention(_current(spark, folder))


def monthly_churn_rate(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, returning and churned payers per month."""
    return cohorts.monthly_churn_rate(_current(spark, folder))


def user_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Dense monthly status of every payer."""
    return cohorts.user_status_timeline(_current(spark, folder))


def payer_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier survival of payers by months of life."""
    return cohorts.payer_survival_curve(_current(spark, folder))


def status_markov_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity-state transitions and their long-run shares."""
    return cohorts.status_markov_steady_state(_current(spark, folder))


def rolling_three_month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-month revenue on every paid month."""
    return behaviour.rolling_three_month_revenue(_current(spark, folder))


def inter_payment_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days between consecutive payment days per user."""
    return behaviour.inter_payment_intervals(_current(spark, folder))


def second_payment_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat payers and time to second payment per cohort."""
    return behaviour.second_payment_conversion(_current(spark, folder))


def payment_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Spending episodes separated by more than thirty quiet days."""
    return behaviour.payment_sessions(_current(spark, folder))


def open_spending_episodes(spark: SparkSession, folder: str, gap_days: int = 30) -> DataFrame:
    """Spending episodes under way, started and ended per day."""
    return behaviour.open_spending_episodes(behaviour.payment_sessions(_current(spark, folder), gap_days))


def games_paid_together(spark: SparkSession, folder: str, min_share: float = 0.0001) -> DataFrame:
    """Sets of games that the same users pay in, with their lift."""
    return baskets.games_paid_together(_current(spark, folder), min_share)


def revenue_level_shifts(spark: SparkSession, folder: str, min_months: int = 3) -> DataFrame:
    """Months in which a game's revenue moved to a lasting new level."""
    return level_shifts.revenue_level_shifts(_current(spark, folder), min_months)


def rolling_active_payers(spark: SparkSession, folder: str, days: int = 30, root: str | None = None) -> DataFrame:
    """Store payer sketches per day and game under ``root``, by default in the session's
    shared folder, and estimate the payers of the trailing ``days`` from them."""
    root = root or os.path.join(scratch_root(spark), "tables", "payer_sketches")
    sketches = replace_table(active_payers.payer_sketches(_current(spark, folder)), root, "payer_sketches")
    return active_payers.rolling_active_payers(sketches, days)


def game_switchers(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose games change between consecutive paid months."""
    return behaviour.game_switchers(_current(spark, folder))


def top_payers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The k users with the highest lifetime revenue."""
    return behaviour.top_payers(_current(spark, folder), k)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue share of the top 1, 10 and 50 percent of payers."""
    return behaviour.revenue_concentration(_current(spark, folder))


def payer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores of every payer."""
    return behaviour.payer_rfm_scores(_current(spark, folder))


def approx_monthly_payers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct payers per month."""
    return approx.approx_monthly_payers(_current(spark, folder))


def approx_payers_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct payers per game and language."""
    t = load_tables(spark, folder)
    return approx.approx_payers_by_segment(feed.current_payments(t.payments), t.users)


def approx_revenue_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of monthly revenue per payer."""
    return approx.approx_revenue_quantiles(_current(spark, folder))


def sampled_user_audit(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """All current payments of a reproducible sample of users."""
    return approx.sampled_user_audit(_current(spark, folder), fraction, seed)
