"""Corrections, repeated uploads, refunds, outliers and spellings on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from revlens.command import run_command
from revlens.operators import cleaning, history
from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.plans import history as reports

NAN = float("nan")
SCHEMA = ("txn_id long, file_id long, txn_date timestamp_ntz, product string, region string, channel string, "
          "quantity double, revenue double, loaded_at timestamp_ntz")


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def line(txn, revenue, date="2024-01-05", loaded="2024-01-06", product="Rug", file=1):
    return txn, file, ts(date), product, "East", "web", 1.0, revenue, ts(loaded)


def test_the_last_version_of_a_line_holds(spark):
    rows = spark.createDataFrame([
        line(1, 10.0), line(1, 12.0, loaded="2024-02-01"),
        line(2, 5.0), line(2, NAN), line(2, None),              # same load time: the greatest valid revenue
        line(3, 7.0), line(3, None, loaded="2024-03-01"),       # taken back
        line(4, 1.0), line(4, 2.0, date="2024-02-29T23:59:59", loaded="2024-03-01"),  # moved to February
    ], SCHEMA)
    latest = history.latest_versions(rows, ROLES, "txn_id", "loaded_at")
    assert {r.txn_id: r.revenue for r in latest.collect()} == {1: 12.0, 2: 5.0, 3: None, 4: 2.0}
    got = {r.month: tuple(r)[1:] for r in history.corrected_revenue(rows, latest, ROLES).collect()}
    assert got == {dt.date(2024, 1, 31): (35.0, 17.0, 2), dt.date(2024, 2, 29): (2.0, 2.0, 1)}


def test_past_month_ends_know_only_what_was_loaded(spark):
    rows = spark.createDataFrame([line(1, 10.0, loaded="2024-01-31T23:59:59"), line(2, 4.0, loaded="2024-03-01"),
                                  line(3, 1.0, date="2024-04-02", loaded="2024-03-09"), line(4, 9.0, date=None, loaded="2025-01-01")], SCHEMA)
    got = sorted((r.as_of.month, r.month.month, r.total_revenue, r.num_orders)
                 for r in history.revenue_as_reported(rows, ROLES, "loaded_at").collect())
    assert got == [(1, 1, 10.0, 1), (2, 1, 10.0, 1), (3, 1, 14.0, 2), (3, 4, 1.0, 1)]


def test_refund_share_without_gross_revenue(spark):
    rows = spark.createDataFrame([line(1, -5.0), line(2, 0.0, date="2024-02-01"), line(3, NAN, date="2024-02-01"),
                                  line(4, 20.0, date="2024-03-01"), line(5, -5.0, date="2024-03-31")], SCHEMA)
    got = {r.month.month: tuple(r)[1:] for r in history.refunds_by_month(rows, ROLES).collect()}
    assert got == {1: (1, 5.0, 0.0, float("inf")), 2: (0, 0.0, 0.0, None), 3: (1, 5.0, 20.0, 25.0)}


def test_outliers_against_the_typical_size(spark):
    rows = spark.createDataFrame([line(i, 2.0) for i in range(3)] + [line(8, -201.0), line(9, 200.0), line(10, NAN),
                                 line(11, 9e9, product=None), line(12, 9e9, product="Lamp")], SCHEMA)
    assert [tuple(r) for r in cleaning.revenue_outliers(rows, ROLES, "txn_id").collect()] == [(8, "Rug", -201.0, 2.0)]


def test_spellings_follow_the_most_frequent_one(spark):
    names = ["Café", "Café", "Cafe\u0301", " CAFÉ ", "Cafe", "", None]
    rows = spark.createDataFrame([line(i, 1.0, product=p) for i, p in enumerate(names)], SCHEMA)
    found = cleaning.unified_names(rows, ROLES, ["product"])
    got = {r.value: (r.unified, r.num_rows, r.unified_revenue) for r in found.collect()}
    assert got == {"Café": ("Café", 2, 4.0), "Cafe\u0301": ("Café", 1, 4.0), " CAFÉ ": ("Café", 1, 4.0),
                   "Cafe": ("Cafe", 1, 1.0), "": ("", 1, 1.0)}
    unified = cleaning.with_unified_names(rows, found, ["product"])
    assert [r.product for r in unified.orderBy("txn_id").collect()] == ["Café"] * 4 + ["Cafe", "", None]


def test_stored_lines_are_those_of_the_last_upload(spark, scratch):
    files = [(1, "/a.csv", ts("2024-01-01")), (2, "/a.csv", ts("2024-01-01")), (3, "/A.csv", ts("2024-01-01")), (4, "/b.csv", ts("2024-01-01")),
             (5, "/b.csv", ts("2024-01-02"))]
    spark.createDataFrame(files, "file_id long, path string, uploaded_at timestamp_ntz").write.parquet(f"{scratch}/source_files.parquet")
    rows = [line(1, 3.0, file=1), line(2, 4.0, file=2), line(2, 4.0, file=2), line(3, 5.0, file=3), line(4, 6.0, file=4), line(5, 7.0, file=99)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/transactions.parquet")
    got = {r.path: tuple(r)[1:] for r in reports.replace_reuploads(spark, scratch, f"{scratch}/stored").collect()}
    assert got == {"/a.csv": (2, 2, 2, 8.0, 1), "/A.csv": (3, 1, 1, 5.0, 0), "/b.csv": (5, 2, 0, 0.0, 1)}
    assert sorted(r.txn_id for r in spark.read.parquet(f"{scratch}/stored").collect()) == [2, 2, 3]


def test_command_line_options_reach_the_report(spark, scratch):
    rows = [line(1, 3.0), line(2, 4.0, product="Lamp")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/lines.parquet")
    report, path = run_command(spark, [f"{scratch}/lines.parquet", "--date", "txn_date", "--output", f"{scratch}/out",
                                       "--segments", "region", "--top", "1", "--no-charts"])
    row = report.first()
    assert path.startswith(f"{scratch}/out") and row.charts == [] and [p.product for p in row.top_products] == ["Lamp"]
    with pytest.raises(SystemExit):
        run_command(spark, [f"{scratch}/lines.parquet"])
