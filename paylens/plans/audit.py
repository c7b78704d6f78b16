"""Jobs of the data audit, the feed-quality tables, the users dimension
and the CSV extract.  Each takes a session and the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import audit, feed, users
from paylens.operators.column_types import column_types
from paylens.sources import load_tables
from paylens.sources.extract_csv import read_extract_csv, write_extract_csv
from paylens.sources.headed_csv import read_headed_csv
from paylens.sources.scratch import new_scratch_path
from paylens.sources.tables import PAYMENTS_TABLE, USER_UPDATES_TABLE, USERS_TABLE

# Instant at which ``payments_as_of`` reconstructs the table by default:
# the start of 2023 (UTC), inside the feed's arrival period.
DEFAULT_AS_OF = "2023-01-01 00:00:00+00:00"


def _tables(spark, folder):
    t = load_tables(spark, folder)
    return {PAYMENTS_TABLE: t.payments, USERS_TABLE: t.users, USER_UPDATES_TABLE: t.user_updates}


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the three inputs."""
    return audit.table_shape(_tables(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Types and NULL counts of every input column."""
    return audit.null_profile(_tables(spark, folder))


def games_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw game spellings per user."""
    return audit.games_per_user(load_tables(spark, folder).payments)


def multi_game_users(spark: SparkSession, folder: str, min_games: int = 2) -> DataFrame:
    """Users paying in two or more games."""
    return audit.multi_game_users(load_tables(spark, folder).payments, min_games)


def mean_games_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distinct games per user."""
    return audit.mean_games_per_user(load_tables(spark, folder).payments)


def exploration_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered payment with the user's registered attributes."""
    t = load_tables(spark, folder)
    return audit.exploration_extract(t.payments, t.users)


def game_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Extract rows whose game differs from the registered game."""
    return audit.game_mismatches(exploration_extract(spark, folder))


def payments_audit(spark: SparkSession, folder: str) -> DataFrame:
    """One-row audit of the extract."""
    return audit.payments_audit(exploration_extract(spark, folder))


def extract_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extract as headed CSV and read it back for the audit."""
    path = new_scratch_path(spark, "exploration-extract-csv")
    write_extract_csv(exploration_extract(spark, folder), path)
    return read_extract_csv(spark, path)


def csv_extract_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Export the extract as headed CSV, read it back without declared types, and give
    the type and the missing values found in each column."""
    path = new_scratch_path(spark, "exploration-extract-csv")
    write_extract_csv(exploration_extract(spark, folder), path)
    return column_types(read_headed_csv(spark, path))


def payment_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Payment date and arrival ranges, raw and current."""
    p = load_tables(spark, folder).payments
    return audit.payment_date_range(p, feed.current_payments(p))


def control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, payments, users and revenue, raw and current."""
    p = load_tables(spark, folder).payments
    return audit.control_totals(p, feed.current_payments(p))


def payers_without_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Payers missing from the users table."""
    t = load_tables(spark, folder)
    return audit.payers_without_profile(feed.current_payments(t.payments), t.users)


def users_without_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Registered users without current payments."""
    t = load_tables(spark, folder)
    return audit.users_without_payments(feed.current_payments(t.payments), t.users)


def payments_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Current payments as known at an instant of the feed."""
    return feed.payments_as_of(load_tables(spark, folder).payments, as_of)


def restated_months(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue changes of each month after its close."""
    return feed.restated_months(load_tables(spark, folder).payments)


def late_arrivals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival delays of current payments per month."""
    return feed.late_arrivals_by_month(load_tables(spark, folder).payments)


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Payment versions delivered more than once."""
    return feed.duplicate_deliveries(load_tables(spark, folder).payments)


def payment_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Payments corrected by later versions."""
    return feed.payment_corrections(load_tables(spark, folder).payments)


def game_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical game per spelling, with usage counts."""
    return feed.game_name_catalog(load_tables(spark, folder).payments)


def upsert_paid_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users snapshot with the change feed merged in."""
    t = load_tables(spark, folder)
    return users.upsert_paid_users(t.users, t.user_updates)


def paid_users_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of each user's attributes with validity."""
    t = load_tables(spark, folder)
    return users.paid_users_history(t.users, t.user_updates)


def clean_paid_users(spark: SparkSession, folder: str) -> DataFrame:
    """The users snapshot with standardised values."""
    return users.clean_paid_users(load_tables(spark, folder).users)


def payment_profiles_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Current payments with the user's attributes as of the payment date."""
    t = load_tables(spark, folder)
    return users.payment_profiles_as_of(feed.current_payments(t.payments), t.users, t.user_updates)


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime figures and current attributes per payer."""
    t = load_tables(spark, folder)
    current_users = users.upsert_paid_users(t.users, t.user_updates)
    return users.user_summary(feed.current_payments(t.payments), current_users)
