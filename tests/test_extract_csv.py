"""The headed CSV export of the extract reads back exactly."""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal

from paylens.schemas import EXTRACT_SCHEMA
from paylens.sources.extract_csv import read_extract_csv, write_extract_csv
from paylens.sources.headed_csv import resolve_header

UTC = dt.timezone.utc
# Made-up extract rows with awkward text.
ROWS = [
    (1, "u,1", " Moss & Meteor", dt.date(2022, 1, 2), Decimal("12.30"), dt.datetime(2022, 1, 3, 4, 5, 6, 789012, UTC), "Moss & Meteor ", "en", True, 30),
    (2, 'quote"d', "Зоряна Пасіка", dt.date(2022, 2, 3), Decimal("-0.10"), dt.datetime(2022, 2, 4, 0, 0, 0, 1, UTC), "", None, None, None),
    (3, None, None, None, None, dt.datetime(2022, 3, 4, 23, 59, 59, 999999, UTC), None, " uk", False, 0),
    (4, "line\nbreak", "Café Automaton", dt.date(2023, 12, 31), Decimal("25000.00"), dt.datetime(2023, 12, 31, 12, 0, tzinfo=UTC), "CAFÉ", "De ", True, 999),
]


def test_roundtrip_keeps_every_value(spark):
    df = spark.createDataFrame(ROWS, EXTRACT_SCHEMA).repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="paylens-csv-"), "extract")
    write_extract_csv(df, path)
    back = read_extract_csv(spark, path)
    assert back.columns == [f.name for f in EXTRACT_SCHEMA.fields]
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in EXTRACT_SCHEMA]
    assert Counter(back.collect()) == Counter(df.collect())
    with open(next(os.path.join(path, f) for f in sorted(os.listdir(path)) if f.startswith("part-") and os.path.getsize(os.path.join(path, f)))) as f:
        header = f.readline().strip().split(",")
    assert header.count("game_name") == 2


def test_resolve_header():
    assert resolve_header(["a", "game_name", "b", "game_name", "game_name"]) == [
        "a",
        "game_name",
        "b",
        "game_name_1",
        "game_name_2",
    ]
