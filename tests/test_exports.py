"""CSV exports: types found from files, and tables that replace the last export."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from paylens.operators.column_types import column_types
from paylens.plans import reports, revenue
from paylens.sources.headed_csv import read_headed_csv, write_headed_csv
from paylens.sources.published import published_run, replace_csv_tables

VALUES = {
    "boolean": ["true", "false"],
    "int": ["7", "-2147483648", "+12"],
    "bigint": ["7", "2147483648"],
    "double": ["7", "1.50", "-2e3", "99999999999999999999"],
    "date": ["2022-02-28", "2024-02-29"],
    "timestamp": ["2022-02-28T01:02:03.000004Z", "2022-02-28 01:02:03", "2022-01-01T00:00:00.5+02:00"],
    "string": ["7", "2022-02-28"],
}


def found(df):
    return {r.column_name: (r.data_type, r.non_null, r.nulls) for r in column_types(df).collect()}


@pytest.mark.parametrize("kind", VALUES)
def test_type_of_values(spark, kind):
    rows = [(v,) for v in VALUES[kind]] + [(None,)]
    assert found(spark.createDataFrame(rows, "c string")) == {"c": (kind, len(rows) - 1, 1)}


@pytest.mark.parametrize("value", ["", " 7", "7 ", "2022-02-30", "true ", "2022-02-28 25:00:00", "1,5", "NaN"])
def test_values_that_are_text(spark, value):
    assert found(spark.createDataFrame([(value,)], "c string"))["c"][0] == "string"


def test_one_misfit_in_the_last_file_changes_the_type(spark, tmp_path):
    rows = spark.range(4000, numPartitions=8)
    for name, last in (("whole", "3999"), ("large", "3000000000"), ("text", "n/a")):
        path = str(tmp_path / name)
        values = rows.selectExpr(f"if(id = 3999, '{last}', string(id)) as n", "cast(null as string) as nothing")
        write_headed_csv(values, path, ["n", "n"])
        files = sorted(p for p in (tmp_path / name).iterdir() if p.name.startswith("part-"))
        assert len(files) == 8 and all(p.read_text().startswith("n,n\n") for p in files)
        assert last in files[-1].read_text() and not any(f"\n{last}," in p.read_text() for p in files[:-1])
        kind = {"whole": "int", "large": "bigint", "text": "string"}[name]
        assert found(read_headed_csv(spark, path)) == {"n": (kind, 4000, 0), "n_1": ("string", 0, 4000)}


def test_an_export_replaces_the_last_one(spark, tmp_path):
    rows = [
        ("a", None, Decimal("1.50"), dt.date(2022, 1, 1)), ("", " x ", Decimal("0.00"), None), (None, 'q"u,o\nte', None, dt.date(2023, 1, 1)),
        ("Зоря", "", Decimal("-12345678901234567890.10"), dt.date(2022, 2, 1)),
    ]
    first = spark.createDataFrame(rows, "a string, b string, c decimal(28,2), d date").repartition(2)
    other = spark.range(3).selectExpr("id", "id > 1 as big")
    root = str(tmp_path)
    for expected in (first, first.where("a = 'a'"), first.where("false")):
        before = published_run(spark, root)
        written = replace_csv_tables(spark, root, {"one": expected, "two": other})
        assert written["one"].schema == first.schema and published_run(spark, root) != before
        assert Counter(written["one"].collect()) == Counter(expected.collect())
        assert Counter(written["two"].collect()) == Counter(other.collect())


def test_exported_totals_follow_monthly_revenue(spark, small_dir, tmp_path):
    totals = revenue.dashboard_export(spark, small_dir, root=str(tmp_path)).collect()
    assert sorted(totals) == sorted(revenue.dashboard_export(spark, small_dir, root=str(tmp_path)).collect())
    monthly = {r.payment_month: r.revenue for r in reports.monthly_kpis(spark, small_dir).collect()}
    for table in ("revenue_factors", "revenue_ledger"):
        of = {r.payment_month: r.revenue for r in totals if r.table_name == table}
        assert monthly.items() <= of.items() and not any(v for month, v in of.items() if month not in monthly)


def test_large_partitions_are_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("paylens.sources.headed_csv.ROWS_PER_FILE", 2)
    path = tmp_path / "cut"
    write_headed_csv(spark.range(5, numPartitions=1), str(path))
    files = [p.read_text() for p in path.iterdir() if p.name.startswith("part-")]
    assert sorted(files) == ["id\n0\n1\n", "id\n2\n3\n", "id\n4\n"]
    assert sorted(r["id"] for r in read_headed_csv(spark, str(path)).collect()) == list("01234")
