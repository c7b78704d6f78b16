"""Jobs of the revenue models: current payments, monthly series, the
factor model and the MRR ledgers.  Each takes a session and the folder
holding the input tables.  Jobs with a ``root`` replace their table there, by
default in the session's shared folder, and return it read back."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions import utc_midnight
from paylens.operators import factors, feed, ledger, month_close, monthly, refund_matches, reports
from paylens.schemas import PAYMENT_COLUMNS
from paylens.sources import load_tables
from paylens.sources.published import extend_by_months, replace_csv_tables, replace_table
from paylens.sources.scratch import materialize, scratch_root, stored
from paylens.sources.tables import PAYMENTS_TABLE, read_payments, table_path

# The user whose ledger ``user_ledger`` shows when no id is given: the reseller
# account, which holds about a tenth of all payments.
DEFAULT_LEDGER_USER = "76gMpsBGLVzAsPjrVvSWcA=="


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return feed.current_payments(load_tables(spark, folder).payments)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or os.path.join(scratch_root(spark), "tables", name)


def ingest_payments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the current payments under ``root`` and return the valid ones.

    The table ``payments`` has two partitions, so that the feed is deduplicated
    once: ``rejected=false`` are the current payments, ``rejected=true`` is the
    quarantine, with the reason.
    """
    latest = feed.latest_versions(load_tables(spark, folder).payments).withColumn("reason", feed.rejection_reason())
    latest = latest.withColumn("rejected", F.col("reason").isNotNull())
    written = replace_table(latest, _root(spark, root, "ingest_payments"), "payments", "rejected")
    return written.where("not rejected").select(*PAYMENT_COLUMNS)


def payment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Latest payment versions that fail validation, with the reason."""
    return feed.payment_quarantine(load_tables(spark, folder).payments)


def monthly_user_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and payments per user and month."""
    return monthly.monthly_user_revenue(_current(spark, folder))


def monthly_user_game_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month, user and merged game spelling."""
    return monthly.monthly_user_game_revenue(_current(spark, folder))


def dataset_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """First and latest payment month of the data set."""
    return monthly.dataset_horizon(_current(spark, folder))


def user_closing_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last paid month and factor-model churn month."""
    return factors.user_closing_month(_current(spark, folder))


def churn_padding(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly series with the churn padding rows."""
    return factors.churn_padding(_current(spark, folder))


def user_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement, last paid and churn month and lifetime per user."""
    return factors.user_engagement(_current(spark, folder))


def paid_month_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbouring paid and calendar months of each ledger group."""
    return ledger.paid_month_neighbours(monthly.monthly_user_game_revenue(_current(spark, folder)))


def payment_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unpaid months between paid months of a user."""
    return ledger.payment_gaps(_current(spark, folder))


def revenue_factors(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the revenue factor table (lifetime modulo 12) under ``root``."""
    t = load_tables(spark, folder)
    table = factors.revenue_factors(t.payments, t.users)
    return replace_table(table, _root(spark, root, "revenue_factors"), "revenue_factors")


def revenue_factors_full_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue factor table with whole-month lifetime."""
    t = load_tables(spark, folder)
    return factors.revenue_factors_full_lifetime(t.payments, t.users)


def revenue_ledger(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the MRR movement ledger with whole monthly amounts under ``root``."""
    t = load_tables(spark, folder)
    table = ledger.revenue_ledger(t.payments, t.users)
    return replace_table(table, _root(spark, root, "revenue_ledger"), "revenue_ledger")


def delta_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The reconciling MRR ledger with month-on-month change amounts."""
    t = load_tables(spark, folder)
    return ledger.delta_ledger(t.payments, t.users)


def refund_adjusted_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The MRR ledger on revenue net of refunds and corrections."""
    t = load_tables(spark, folder)
    return ledger.refund_adjusted_ledger(t.payments, t.users)


def factor_change_feed(spark: SparkSession, folder: str, since: str | None = None) -> DataFrame:
    """Factor rows that the payments loaded from ``since`` on add, change or remove.

    ``since`` is an instant, by default the start, UTC, of the latest paid month.
    """
    payments = load_tables(spark, folder).payments
    after = materialize(factors.factor_monthly_revenue(feed.current_payments(payments)))
    start = F.lit(since).cast("timestamp") if since else utc_midnight(monthly.horizon_month(after))
    before = factors.factor_rows(feed.current_payments(payments.filter(F.col("loaded_at") < start)))
    return factors.factor_changes(before, factors.factor_rows_from_monthly(after))


def dashboard_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Export the factor table and the ledger as CSV under ``root``, in place of the
    last export, and return monthly totals of what the files hold.

    Both tables come from one table of monthly revenue, so that the feed is
    deduplicated once.
    """
    t = load_tables(spark, folder)
    games = stored(monthly.monthly_user_game_revenue(feed.current_payments(t.payments)), "monthly-revenue")
    factor_rows = factors.factor_rows_from_monthly(factors.factor_monthly_from_games(games))
    tables = {
        "revenue_factors": factors.attach_attributes(factor_rows, t.users),
        "revenue_ledger": ledger.ledger_from_monthly(games, t.users),
    }
    written = replace_csv_tables(spark, _root(spark, root, "dashboard_export"), tables)
    return reports.export_totals(written["revenue_factors"], written["revenue_ledger"])


def closed_month_journal(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Post payments and their later changes to the first month still open, in the
    journal under ``root``, and return the whole journal.

    Months that were closed at an earlier run stay as they were written.  By default
    each feed, told by its folder and first arrival, has a journal of its own.
    """
    payments = read_payments(spark, table_path(folder, PAYMENTS_TABLE))
    bounds = payments.agg(
        F.min(F.unix_micros("loaded_at")).alias("first"),
        month_close.first_open_month(F.max("loaded_at")).alias("open_month"),
    ).first()
    feed_key = hashlib.sha256(f"{folder} {bounds.first}".encode()).hexdigest()[:16]
    root = root or os.path.join(_root(spark, None, "closed_month_journal"), feed_key)
    return extend_by_months(month_close.month_journal(payments), root, "journal", "booking_month", bounds.open_month)


def payer_month_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """What was known of each payer at every month's close, and what they did next."""
    return month_close.payer_month_snapshots(load_tables(spark, folder).payments)


def refund_purchase_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase that each refund reverses."""
    return refund_matches.refund_purchase_matches(_current(spark, folder))


def user_ledger(spark: SparkSession, folder: str, user_id: str = DEFAULT_LEDGER_USER) -> DataFrame:
    """The revenue ledger of one user."""
    t = load_tables(spark, folder)
    return ledger.user_ledger(t.payments, t.users, user_id)
