"""Active payers, games paid together and level shifts, against plain counts."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict
from decimal import Decimal

from paylens.operators import baskets, feed
from paylens.operators.active_payers import payers_between, payer_sketches, rolling_active_payers
from paylens.operators.level_shifts import level_runs, revenue_level_shifts
from paylens.plans import reports
from paylens.schemas import PAYMENTS_SCHEMA
from paylens.sources import load_tables

DAY = dt.timedelta(days=1)


def current_rows(spark, folder):
    current = feed.current_payments(load_tables(spark, folder).payments)
    games = current.selectExpr("user_id", "payment_date", "lower(trim(game_name)) as game")
    return current, games.distinct().collect()


def test_active_payers_of_all_windows(spark, odd_dir):
    current, rows = current_rows(spark, odd_dir)
    last = max(r.payment_date for r in rows)
    sketches = payer_sketches(current)
    for days in (1, 30):
        exact = defaultdict(set)
        for r in rows:
            for ahead in range(days):
                if (date := r.payment_date + ahead * DAY) <= last:
                    exact[date, "game", r.game].add(r.user_id)
                    exact[date, "all", None].add(r.user_id)
        found = {(r.active_date, r.scope, r.game_key): r.active_payers for r in rolling_active_payers(sketches, days).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(found[k] - len(users)) <= 0.05 * len(users) for k, users in exact.items())
    first, end = dt.date(2022, 3, 5), dt.date(2022, 9, 1)
    users = {r.user_id for r in rows if first <= r.payment_date <= end}
    assert abs(payers_between(sketches, first, end).first().active_payers - len(users)) <= 0.05 * len(users)


def test_stored_sketches_answer_for_payments(spark, small_dir, tmp_path):
    stored = reports.rolling_active_payers(spark, small_dir, days=1, root=str(tmp_path)).where("scope = 'all'")
    daily = {r[0]: r.payers for r in reports.daily_revenue(spark, small_dir).collect() if r.payers}
    assert {r.active_date: round(r.active_payers) for r in stored.collect()} == daily


def test_games_that_users_share(spark, odd_dir):
    current, rows = current_rows(spark, odd_dir)
    games = defaultdict(set)
    for r in rows:
        if r.game is not None:
            games[r.user_id].add(r.game)
    alone = Counter(g for of in games.values() for g in of)
    sets = Counter(s for of in games.values() for n in range(2, len(of) + 1) for s in itertools.combinations(sorted(of), n))
    for share in (0.0001, 0.01):
        needed = max(2, math.ceil(share * len(games)))
        expected = {s: n for s, n in sets.items() if n >= needed}
        found = baskets.games_paid_together(current, share).collect()
        assert {tuple(r.games): r.users for r in found} == expected
        for r in found:
            chance = math.prod(alone[g] / len(games) for g in r.games)
            assert math.isclose(r.lift, r.users / len(games) / chance)
    assert expected != sets
    assert baskets.games_paid_together(current.where("false")).count() == 0


def cost(amounts, starts):
    runs = [amounts[a:b] for a, b in zip(starts, [*starts[1:], len(amounts)])]
    spread = sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs)
    steps = [(b - a) ** 2 for a, b in zip(amounts, amounts[1:])]
    return spread + len(runs) * sum(steps) / len(steps) * math.log(len(amounts))


def test_runs_are_the_best_of_all_cuts():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(3, 12)
        amounts = [draw.randint(0, 9) + draw.choice([0, 0, 40]) * (i > n // 2) for i in range(n)]
        inner = itertools.chain.from_iterable(itertools.combinations(range(3, n - 2), k) for k in range(4))
        cuts = [(0, *c) for c in inner if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]
        found = level_runs(amounts)
        assert tuple(found) in cuts and math.isclose(cost(amounts, found), min(cost(amounts, c) for c in cuts), abs_tol=1e-6)
    assert level_runs([7] * 40) == [0] and level_runs([5]) == [0] and level_runs([5, 900]) == [0]


def test_planted_shift_is_found(spark):
    """Made-up games: one moves from about 100 to about 300, the other stays level."""
    draw, rows = random.Random(2), []
    for i in range(24):
        month = dt.date(2021 + i // 12, i % 12 + 1, 3)
        loaded = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
        rows.append((2 * i, "a", "Shift ", month, Decimal(100 + 200 * (i >= 10) + draw.randint(-9, 9)), loaded))
        if i >= 4:
            rows.append((2 * i + 1, "a", None, month, Decimal(50), loaded))
    found = revenue_level_shifts(spark.createDataFrame(rows, PAYMENTS_SCHEMA)).collect()
    shift = sorted((r for r in found if r.game_key == "shift"), key=lambda r: r.start_month)
    assert [(r.start_month, r.end_month) for r in shift] == [(dt.date(2021, 1, 1), dt.date(2021, 10, 1)), (dt.date(2021, 11, 1), dt.date(2022, 12, 1))]
    assert shift[0].change is None and 180 < shift[1].change < 220
    assert [(r.start_month, r.mean_revenue, r.change) for r in found if r.game_key is None] == [(dt.date(2021, 5, 1), 50.0, None)]
