"""Merging the user change feed, version history and value cleaning."""

from collections import Counter

from paylens.functions import game_key
from paylens.operators import users
from tests.fixtures import updates_df, users_df

# Made-up users and changes.
SNAPSHOT = [
    ("u1", "g1", "en", False, 30),
    ("u2", "g2", "uk", True, 41),
    ("u3", "g1", "de", False, 25),
]
CHANGES = [
    ("u1", "g1", "EN", False, 31, "2022-01-01 00:00:00", False),
    ("u1", "g9", "fr", False, 32, "2022-02-01 00:00:00", False),
    ("u1", "g9", "fr", False, 32, "2022-02-01 00:00:00", False),
    ("u2", None, None, None, None, "2022-03-01 00:00:00", True),
    ("u2", "g2", "uk", True, 42, "2022-03-01 00:00:00", False),
    ("u4", "g3", None, True, 19, "2022-01-05 00:00:00", False),
    ("u4", "g3", "pl", True, 18, "2022-01-05 00:00:00", False),
]


def test_upsert_applies_latest_change(spark):
    out = {r.user_id: tuple(r) for r in users.upsert_paid_users(users_df(spark, SNAPSHOT), updates_df(spark, CHANGES)).collect()}
    assert out["u1"] == ("u1", "g9", "fr", False, 32)
    assert "u2" not in out  # a delete wins a tie on updated_at
    assert out["u3"] == ("u3", "g1", "de", False, 25)
    assert out["u4"] == ("u4", "g3", None, True, 19)  # NULL sorts first among tied changes


def test_upsert_is_idempotent_and_order_free(spark):
    snap, upd = users_df(spark, SNAPSHOT), updates_df(spark, CHANGES)
    once = users.upsert_paid_users(snap, upd)
    twice = users.upsert_paid_users(once, upd)
    shuffled = users.upsert_paid_users(snap, updates_df(spark, list(reversed(CHANGES))).repartition(3))
    assert Counter(once.collect()) == Counter(twice.collect()) == Counter(shuffled.collect())


def test_history_versions(spark):
    hist = users.paid_users_history(users_df(spark, SNAPSHOT), updates_df(spark, CHANGES))
    u1 = sorted((r for r in hist.collect() if r.user_id == "u1"), key=lambda r: (r.valid_from is not None, r.valid_from))
    assert [r.age for r in u1] == [30, 31, 32]
    assert u1[0].valid_from is None and u1[0].valid_to == u1[1].valid_from
    assert [r.is_current for r in u1] == [False, False, True]
    u2 = [r for r in hist.collect() if r.user_id == "u2"]
    assert sorted(r.deleted for r in u2) == [False, True]
    assert not any(r.is_current for r in u2)


def test_clean_is_idempotent(spark):
    raw = users_df(
        spark,
        [
            ("a", " Crystal Orchard ", "EN", True, 0),
            ("b", "", " uk", None, 120),
            ("c", None, "De ", False, 44),
            ("d", "x", "", False, None),
        ],
    )
    once = users.clean_paid_users(raw)
    got = {r.user_id: tuple(r) for r in once.collect()}
    assert got["a"] == ("a", "Crystal Orchard", "en", True, None, True)
    assert got["b"] == ("b", None, "uk", None, None, True)
    assert got["c"] == ("c", None, "de", False, 44, False)
    assert got["d"] == ("d", "x", None, False, None, False)
    again = users.clean_paid_users(once.drop("age_was_invalid"))
    assert Counter(tuple(r)[:5] for r in again.collect()) == Counter(v[:5] for v in got.values())


def test_every_white_space_around_names_is_removed(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace() and not 0x1C <= c <= 0x1F]
    rows = spark.createDataFrame([(f"{c}Sable{c}Frontier{c}{c}",) for c in spaces], "game string")
    found = [r[0] for r in rows.select(game_key("game")).collect()]
    assert found == [f"sable{c}frontier" for c in spaces]
