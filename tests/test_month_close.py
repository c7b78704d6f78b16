"""Closed months stay as they are, and refunds find their purchases."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from paylens.operators import feed
from paylens.operators.month_close import month_journal, payer_month_snapshots
from paylens.operators.refund_matches import refund_purchase_matches
from paylens.plans import reports, revenue
from paylens.schemas import PAYMENTS_SCHEMA
from paylens.sources import load_tables
from tests.fixtures import d, money, payments_df


def test_changes_are_booked_in_the_first_open_month(spark):
    """Made-up payments: one corrected after the close, one moved to another month, one
    that loses its user."""
    rows = payments_df(spark, [
        ("a", "g", "2022-01-31", 5, 1, "2022-02-05 23:59:59"), ("a", "g", "2022-01-31", 5, 1, "2022-02-05 23:59:59"),
        ("a", "g", "2022-01-31", 2, 1, "2022-02-06 00:00:00"), ("a", "g", "2022-02-02", 7, 2, "2022-02-02 10:00:00"),
        ("b", "g", "2022-01-10", 4, 3, "2022-01-11 00:00:00"), ("b", "g", "2022-02-10", 4, 3, "2022-04-01 00:00:00"),
        ("c", "g", "2022-01-10", 1, 4, "2022-01-11 00:00:00"), (None, "g", "2022-01-10", 1, 4, "2022-02-20 00:00:00"),
        ("d", "g", "2022-01-10", None, 5, "2022-01-11 00:00:00"),
    ])
    found = {(r.payment_id, r.payment_month.month, r.booking_month.month, r.entry, int(r.amount)) for r in month_journal(rows).collect()}
    assert found == {
        (1, 1, 1, "original", 5), (1, 1, 2, "adjustment", -3), (2, 2, 2, "original", 7), (3, 1, 1, "original", 4),
        (3, 1, 3, "adjustment", -4), (3, 2, 3, "adjustment", 4), (4, 1, 1, "original", 1), (4, 1, 2, "adjustment", -1),
    }


def test_journal_grows_and_keeps_closed_months(spark, small_dir, tmp_path):
    payments, root = load_tables(spark, small_dir).payments, str(tmp_path / "journal")
    closed, held = None, {}
    for step, until in enumerate(("2022-03-01", "2022-03-03", "2022-07-20", "2100-01-01")):
        folder = str(tmp_path / f"feed{step}")
        payments.where(F.col("loaded_at") < until).write.parquet(f"{folder}/game_payments.parquet")
        rows = revenue.closed_month_journal(spark, folder, root).collect()
        journal = {(r.payment_id, r.payment_month, r.booking_month): (r.entry, r.amount) for r in rows}
        assert len(journal) == len(rows)
        if closed:
            assert {k: v for k, v in journal.items() if k[2] < closed} == {k: v for k, v in held.items() if k[2] < closed}
        closed, held = d(until).replace(day=1) - dt.timedelta(days=31), journal
    assert held == {(r.payment_id, r.payment_month, r.booking_month): (r.entry, r.amount) for r in month_journal(payments).collect()}
    totals = defaultdict(Decimal)
    for (_, month, _), (_, amount) in held.items():
        totals[month] += amount
    assert totals == {r.payment_month: r.revenue for r in reports.monthly_kpis(spark, small_dir).collect()}


def test_later_rows_change_only_outcomes(spark, small_dir):
    payments = load_tables(spark, small_dir).payments
    known = lambda rows: rows.drop("paid_next_3", "revenue_next_12").where("payment_month <= '2022-05-01'")
    early = known(payer_month_snapshots(payments.where("loaded_at < timestamp'2022-06-06 00:00:00Z'"))).collect()
    assert early and sorted(early) == sorted(known(payer_month_snapshots(payments)).collect())


def by_hand(rows):
    """Let the refunds choose one after the other."""
    free = [r for r in rows if r[4] and r[4] > 0]
    key = lambda r: (r[1], r[2] and r[2].strip().lower(), abs(r[4]))
    out = {}
    for refund in sorted((r for r in rows if r[4] and r[4] < 0), key=lambda r: (r[3], r[0])):
        fitting = [p for p in free if key(p) == key(refund) and p[3] <= refund[3]]
        best = max(fitting, key=lambda p: (p[3], p[0]), default=None)
        out[refund[0]] = best and best[0]
        if best:
            free.remove(best)
    return out


def test_refunds_take_the_latest_free_purchase(spark, small_dir):
    """Made-up payments with many equal amounts, and the small table set."""
    draw = random.Random(5)
    loaded = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, draw.choice("ab"), draw.choice(["g", " G", "", None]), d("2022-03-01") + dt.timedelta(days=draw.randrange(12)),
         money(draw.choice([1, 1, 2, -1, -1, -2, 0, None])), loaded)
        for i in draw.sample(range(10_000), 600)
    ]
    current = feed.current_payments(load_tables(spark, small_dir).payments)
    for table in (spark.createDataFrame(rows, PAYMENTS_SCHEMA), current):
        expected = by_hand([tuple(r) for r in table.select(*PAYMENTS_SCHEMA.fieldNames()).collect()])
        found = refund_purchase_matches(table).collect()
        assert len(found) == len(expected) and {r.payment_id: r.purchase_id for r in found} == expected
    assert refund_purchase_matches(spark.createDataFrame([], PAYMENTS_SCHEMA)).isEmpty()


def test_an_empty_feed_closes_no_month(spark, tmp_path):
    empty, filled, root = (str(tmp_path / name) for name in ("empty", "filled", "journal"))
    spark.createDataFrame([], PAYMENTS_SCHEMA).write.parquet(f"{empty}/game_payments.parquet")
    payments_df(spark, [("a", "g", "2022-01-10", 5)]).write.parquet(f"{filled}/game_payments.parquet")
    assert [revenue.closed_month_journal(spark, folder, root).count() for folder in (empty, filled, filled)] == [0, 1, 1]
    assert payer_month_snapshots(spark.createDataFrame([], PAYMENTS_SCHEMA)).isEmpty()
