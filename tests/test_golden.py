"""Hand-derived results of the revenue models on small made-up inputs."""

from collections import Counter

import pytest

from paylens.operators import cohorts, factors, feed, reports
from paylens.plans import revenue
from tests.fixtures import CORE_PAYMENTS, CORE_USERS, d, money, payments_df, users_df

FACTOR_KEYS = [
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
    "lifetime_in_month",
]

N, E, C, CH, U = (
    "new user revenue",
    "expansion revenue",
    "contraction revenue",
    "churn revenue",
    "without changes",
)

EXPECTED_FACTORS = [
    ("u1", "2022-03", "2022-03", "2022-06", 15, 15, None, None, None, 15, N, 3),
    ("u1", "2022-04", "2022-03", "2022-06", 20, None, 5, None, None, 5, E, 3),
    ("u1", "2022-05", "2022-03", "2022-06", 12, None, None, -8, None, -8, C, 3),
    ("u1", "2022-06", "2022-03", "2022-06", 0, None, None, None, -12, -12, CH, 3),
    ("u2", "2022-05", "2022-05", None, 8, 8, None, None, None, 8, N, 2),
    ("u2", "2022-06", "2022-05", None, 8, None, None, None, None, 0, U, 2),
    ("u3", "2022-03", "2022-03", None, 30, 30, None, None, None, 30, N, 4),
    ("u3", "2022-06", "2022-03", None, 40, None, 10, None, None, 10, E, 4),
    ("u4", "2022-04", "2022-04", "2022-05", 7.5, 7.5, None, None, None, 7.5, N, 1),
    ("u4", "2022-05", "2022-04", "2022-05", 0, None, None, None, -7.5, -7.5, CH, 1),
]

EXPECTED_LEDGER = [
    ("2022-03", "u1", "g1", 15, "revenue", 15),
    ("2022-03", "u1", "g1", 15, "new_mrr", 15),
    ("2022-04", "u1", "g1", 20, "revenue", 20),
    ("2022-04", "u1", "g1", 20, "expansion_revenue", 5),
    ("2022-05", "u1", "g1", 12, "revenue", 12),
    ("2022-05", "u1", "g1", -12, "contraction_revenue", -8),
    ("2022-06", "u1", "g1", -12, "churn", -12),
    ("2022-05", "u2", "g2", 8, "revenue", 8),
    ("2022-05", "u2", "g2", 8, "new_mrr", 8),
    ("2022-06", "u2", "g2", 8, "revenue", 8),
    ("2022-07", "u2", "g2", -8, "churn", -8),
    ("2022-03", "u3", "g1", 30, "revenue", 30),
    ("2022-03", "u3", "g1", 30, "new_mrr", 30),
    ("2022-04", "u3", "g1", -30, "churn", -30),
    ("2022-06", "u3", "g1", 40, "revenue", 40),
    ("2022-06", "u3", "g1", 40, "back_from_churn_revenue", 40),
    ("2022-07", "u3", "g1", -40, "churn", -40),
    ("2022-04", "u4", "g3", 7.5, "revenue", 7.5),
    ("2022-04", "u4", "g3", 7.5, "new_mrr", 7.5),
    ("2022-05", "u4", "g3", -7.5, "churn", -7.5),
]


def month(s):
    return None if s is None else d(s + "-01")


def norm_factor(r):
    (u, m, e, c, rev, n, ex, co, ch, tot, lab, life) = r
    return (u, month(m), month(e), month(c), money(rev), money(n), money(ex), money(co), money(ch), money(tot), lab, life)


@pytest.fixture(scope="module")
def core(spark):
    return payments_df(spark, CORE_PAYMENTS), users_df(spark, CORE_USERS)


def test_factors_core(core):
    payments, users = core
    got = factors.revenue_factors(payments, users)
    rows = [tuple(r[k] for k in FACTOR_KEYS) for r in got.collect()]
    assert sorted(rows, key=str) == sorted((norm_factor(r) for r in EXPECTED_FACTORS), key=str)
    attrs = {r["user_id"]: (r["game_name"], r["language"], r["age"]) for r in got.collect()}
    assert attrs["u1"] == ("g1", "uk", 24)
    assert attrs["u4"] == (None, None, None)


def test_monthly_figures_and_reconciliation(core):
    payments, _ = core
    current = feed.current_payments(payments)
    kpis = {r.payment_month: (r.revenue, r.paid_users, r.arpu) for r in reports.monthly_kpis(current).collect()}
    assert kpis[month("2022-04")] == (money(27.5), 2, 13.75)
    rec = {r.payment_month: r for r in reports.model_reconciliation(current).collect()}
    expected = {  # true change, factors, ledger, delta
        "2022-03": (45, 45, 45, 45),
        "2022-04": (-17.5, 12.5, -2.5, -17.5),
        "2022-05": (-7.5, -7.5, -11.5, -7.5),
        "2022-06": (28, -2, 28, 28),
        "2022-07": (-48, None, -48, -48),
    }
    for m, (true, nf, nl, nd) in expected.items():
        r = rec[month(m)]
        assert (r.true_change, r.net_factors, r.net_ledger, r.net_delta) == tuple(map(money, (true, nf, nl, nd)))
        assert r.delta_matches


def test_lifetime_over_a_year(spark):
    p = payments_df(spark, [("a", "g", "2021-01-10", 5), ("a", "g", "2022-02-10", 5), ("b", "g", "2022-03-03", 1)])
    current = feed.current_payments(p)
    wrapped = {r.payment_month: r for r in factors.factor_rows(current).filter("user_id = 'a'").collect()}
    total = factors.factor_rows(current, "total").filter("user_id = 'a'").collect()
    # churned in 2022-03: 14 whole months from 2021-01
    assert {r.lifetime_in_month for r in total} == {14}
    assert {r.lifetime_in_month for r in wrapped.values()} == {2}
    assert wrapped[month("2022-02")].revenue_change_factors == U


def test_invalid_and_superseded_rows_are_dropped(spark):
    rows = [
        (None, "g", "2022-03-02", 1, 1),
        ("a", "g", None, 1, 2),
        ("a", "g", "2030-01-01", 1, 3, "2022-03-05 00:00:00"),
        ("a", "g", "2022-03-02", 1, 4, "2022-03-03 00:00:00"),
        ("a", "g", "2022-03-02", 9, 4, "2022-03-09 00:00:00"),
        ("a", "g", "2022-03-02", 9, 4, "2022-03-09 00:00:00"),
    ]
    p = payments_df(spark, rows)
    current = feed.current_payments(p).collect()
    assert [(r.payment_id, r.revenue_amount_usd) for r in current] == [(4, money(9))]
    reasons = {r.payment_id: r.reason for r in feed.payment_quarantine(p).collect()}
    assert reasons == {1: "null_user_id", 2: "null_payment_date", 3: "future_payment_date"}


def test_cohort_bridges_add_up_to_the_monthly_bridge(spark):
    made = factors.factor_rows(feed.current_payments(payments_df(spark, CORE_PAYMENTS)))
    sums = Counter()
    for r in reports.factor_bridge(made, ("payment_month", "engagement_month")).collect():
        assert r.new_users == (r.users if r.payment_month == r.engagement_month else 0)
        for name, value in r.asDict().items():
            if name not in ("payment_month", "engagement_month"):
                sums[r.payment_month, name] += value
    for r in reports.factor_bridge(made).collect():
        assert all(sums[r.payment_month, n] == v for n, v in r.asDict().items() if n != "payment_month")


def test_the_standard_ledger_user_pays(spark, small_dir):
    assert not revenue.user_ledger(spark, small_dir).isEmpty()


def test_retention_of_a_single_month_has_no_rows(spark):
    one = feed.current_payments(payments_df(spark, [("u1", "a", d("2022-03-01"), 5)]))
    assert cohorts.net_revenue_retention(one).count() == 0
