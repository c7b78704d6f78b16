"""Small hand-made input tables.

All ids, games and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paylens.schemas import PAYMENTS_SCHEMA, USERS_SCHEMA, USER_UPDATES_SCHEMA


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def payments_df(spark, rows):
    """Rows of (user, game, date, amount[, payment_id[, loaded_at]]).

    Missing ids are numbered in order; a missing arrival is the day after
    the payment (or 2022-01-01 when the date is NULL).
    """
    out = []
    for i, r in enumerate(rows):
        user, game, date, amount = r[:4]
        pid = r[4] if len(r) > 4 else i + 1
        date = d(date) if isinstance(date, str) else date
        loaded = r[5] if len(r) > 5 else None
        if loaded is None:
            base = date or dt.date(2022, 1, 1)
            loaded = dt.datetime.combine(base + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        elif isinstance(loaded, str):
            loaded = ts(loaded)
        out.append((pid, user, game, date, money(amount), loaded))
    return spark.createDataFrame(out, PAYMENTS_SCHEMA)


def users_df(spark, rows):
    return spark.createDataFrame(rows, USERS_SCHEMA)


def updates_df(spark, rows):
    return spark.createDataFrame(
        [(u, g, lang, dev, age, ts(at), deleted) for u, g, lang, dev, age, at, deleted in rows],
        USER_UPDATES_SCHEMA,
    )


# The core fixture: a churned user (u1), an active user with unchanged
# revenue (u2), a user with a gap (u3), a payer missing from the users
# table (u4) and a registered user who never pays (u5).  Horizon 2022-06.
CORE_PAYMENTS = [
    ("u1", "g1", "2022-03-05", 10.00),
    ("u1", "g1", "2022-03-31", 5.00),
    ("u1", "g1", "2022-04-01", 20.00),
    ("u1", "g1", "2022-05-15", 12.00),
    ("u2", "g2", "2022-05-10", 8.00),
    ("u2", "g2", "2022-06-30", 8.00),
    ("u3", "g1", "2022-03-20", 30.00),
    ("u3", "g1", "2022-06-02", 40.00),
    ("u4", "g3", "2022-04-12", 7.50),
]
CORE_USERS = [
    ("u1", "g1", "uk", False, 24),
    ("u2", "g2", "en", True, 31),
    ("u3", "g1", "uk", False, 19),
    ("u5", "g2", "en", False, 40),
]
