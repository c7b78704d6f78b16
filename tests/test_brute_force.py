"""Results without a SQL statement checked against brute-force versions on
small made-up histories."""

import datetime as dt
import math
import random

import numpy as np

from paylens.operators import cohorts, feed
from tests.fixtures import payments_df


def random_histories(seed=3, users=40):
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        start = rng.randrange(0, 10)
        for m in range(start, 14):
            if rng.random() < 0.55:
                rows.append((f"user{u}", "g", f"2022-{m % 12 + 1:02d}-10" if m < 12 else f"2023-{m - 11:02d}-10", 1 + rng.random() * 20))
    return rows


def month_index(d):
    return d.year * 12 + d.month


def dense_states(rows):
    paid = {}
    for u, _, date, _ in rows:
        d = dt.date.fromisoformat(date)
        paid.setdefault(u, set()).add(month_index(d))
    horizon = max(max(s) for s in paid.values())
    states = {}
    for u, months in paid.items():
        seq = []
        for m in range(min(months), horizon + 1):
            if m in months:
                seq.append("active")
            elif m - 1 in months:
                seq.append("lapsed_1")
            else:
                seq.append("lapsed_long")
        states[u] = seq
    return states, paid, horizon


def test_markov_counts_match_dense_walk(spark):
    rows = random_histories()
    states, _, _ = dense_states(rows)
    idx = {s: i for i, s in enumerate(cohorts.STATES)}
    want = np.zeros((3, 3), dtype=int)
    for seq in states.values():
        for a, b in zip(seq, seq[1:]):
            want[idx[a], idx[b]] += 1
    row = cohorts.status_transition_counts(feed.current_payments(payments_df(spark, rows))).first()
    got = np.array([[row[f"{a}__{b}"] for b in cohorts.STATES] for a in cohorts.STATES])
    assert (got == want).all()
    out = {r.state: r for r in cohorts.status_markov_steady_state(feed.current_payments(payments_df(spark, rows))).collect()}
    p = want / want.sum(axis=1, keepdims=True)
    pi = np.array([out[s].stationary_share for s in cohorts.STATES])
    assert abs(pi.sum() - 1) < 1e-9 and np.allclose(pi @ p, pi, atol=1e-9)


def test_survival_curve_matches_kaplan_meier(spark):
    rows = random_histories(seed=11)
    _, paid, horizon = dense_states(rows)
    spans = [(max(m) - min(m) + 1, max(m) < horizon) for m in paid.values()]
    got = {r.months: r for r in cohorts.payer_survival_curve(feed.current_payments(payments_df(spark, rows))).collect()}
    s = 1.0
    for t in range(1, max(t for t, _ in spans) + 1):
        at_risk = sum(1 for x, _ in spans if x >= t)
        d = sum(1 for x, e in spans if x == t and e)
        s *= 1 - d / at_risk
        assert got[t].at_risk == at_risk and got[t].churned == d
        assert math.isclose(got[t].survival, s, rel_tol=1e-9, abs_tol=1e-12)
