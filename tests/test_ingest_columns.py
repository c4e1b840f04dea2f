"""Header cleaning, type inference, date parsing, dispatch and role binding."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from revlens.functions.text import clean_name, parse_revenue_date
from revlens.operators.roles import clean_header_text
from revlens.sources import csv_tables, dispatch


def _python_clean(name: str) -> str:
    return re.sub(r"[^\w]+", "_", name.strip().lower()).strip("_")


HEADERS = ["  Order Date ", "Product Name", "Total Revenue ($)", "Año Total", "OrderID", "a", "a", "", "($)",
           "Café Mug", "Café Mug", "Qty__", "__x__y", "DATE", "Revenue (€)", "Ünïcödé Väl"]


def test_clean_name_matches_python_word_rule(spark):
    df = spark.createDataFrame([(h,) for h in HEADERS], "h string")
    got = [r.c for r in df.select(clean_name(F.col("h")).alias("c")).collect()]
    assert got == [_python_clean(h) for h in HEADERS]
    assert [clean_header_text(h) for h in HEADERS] == got


def test_unique_names(spark):
    raw = ["a", "a", "", "Año Total", "OrderID", "a"]
    df = spark.createDataFrame([(1, i, h) for i, h in enumerate(raw)], "file_id long, position int, raw_header string")
    got = [r.column_name for r in csv_tables.unique_names(df, ["file_id"]).orderBy("position").collect()]
    assert got == ["a", "a_1", "unnamed_2", "año_total", "orderid", "a_2"]


def _types(spark, columns: dict[str, list]):
    rows, names = [], []
    for pos, (name, values) in enumerate(columns.items()):
        names.append((1, pos, name, name))
        for rec, v in enumerate(values, 1):
            rows.append((1, rec, pos, v))
    long = spark.createDataFrame(rows, "file_id long, record_no long, position int, value string")
    nm = spark.createDataFrame(names, "file_id long, position int, raw_header string, column_name string")
    return {r.column_name: (r.inferred_type, r.null_count) for r in csv_tables.infer_types(long, nm).collect()}


def test_infer_types(spark):
    got = _types(spark, {
        "ints": ["1", "-2", "+3"], "ints_null": ["1", "NA", "3"], "dec": ["1.5", "2", "-3e2"],
        "all_null": ["", "N/A", None], "bools": ["True", "false", "TRUE"], "bool_null": ["True", "null", "False"],
        "money": ["1,234.50", "5", "6"], "dollar": ["$5", "6", "7"], "text": ["x", "1", "2"],
        "tokens_are_exact": [" NA", "1", "2"],
    })
    assert got == {"ints": ("bigint", 0), "ints_null": ("double", 1), "dec": ("double", 0),
                   "all_null": ("double", 3), "bools": ("boolean", 0), "bool_null": ("string", 1),
                   "money": ("string", 0), "dollar": ("string", 0), "text": ("string", 0),
                   "tokens_are_exact": ("string", 0)}


DATES = [("2025-01-05", "2025-01-05 00:00:00"), ("2025-01-05 13:45:10", "2025-01-05 13:45:10"),
         ("1/5/2025", "2025-01-05 00:00:00"), ("01/05/2025", "2025-01-05 00:00:00"),
         ("1/5/2025 9:05", "2025-01-05 09:05:00"), ("1/5/2025 9:05:07", "2025-01-05 09:05:07"),
         ("2025/1/5", "2025-01-05 00:00:00"), ("20250105", "2025-01-05 00:00:00"),
         ("Jan 5 2025", "2025-01-05 00:00:00"), ("jan 15 2025", "2025-01-15 00:00:00"),
         ("2/30/2025", None), ("05.01.2025", None), ("junk", None), ("NA", None), ("2025-13-01", None),
         ("2025-01-05T10:00:00", None), ("", None), (None, None), ("Foo 5 2025", None)]


def test_parse_revenue_date(spark):
    df = spark.createDataFrame([(d,) for d, _ in DATES], "s string")
    got = [r.p for r in df.select(parse_revenue_date(F.col("s")).alias("p")).collect()]
    want = [None if w is None else dt.datetime.fromisoformat(w) for _, w in DATES]
    assert got == want


def test_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("3/10/2024 2:30",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(parse_revenue_date(F.col("s")).alias("p")).first().p
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 30)


def test_coerce_dates_keeps_numbers_and_unparseable_text(spark):
    cols = {"order_date": ["2025-01-05", "bad", "NA"], "lifetime_value": ["1.5", "2", "3"],
            "created_by": ["ann", "bob", "cy"], "sku": ["2025-01-05", "x", "y"]}
    rows, names = [], []
    for pos, (name, values) in enumerate(cols.items()):
        names.append((1, pos, name, name))
        rows += [(1, rec, pos, v) for rec, v in enumerate(values, 1)]
    long = spark.createDataFrame(rows, "file_id long, record_no long, position int, value string")
    nm = spark.createDataFrame(names, "file_id long, position int, raw_header string, column_name string")
    out = csv_tables.coerce_dates(long, csv_tables.infer_types(long, nm)).collect()
    assert {r.column_name for r in out} == {"order_date"}
    assert sorted((r.record_no, r.raw_value, r.parsed) for r in out) == [
        (1, "2025-01-05", dt.datetime(2025, 1, 5)), (2, "bad", None), (3, "NA", None)]


def test_dispatch(spark):
    files = spark.createDataFrame([
        (1, "/landing/t/2025/01/a.CSV", True), (2, "/landing/t/2025/01/a.csv.txt", True),
        (3, "/landing/t/2025/01/Revenue (copy 1).XLSX", True), (4, "/landing/t/2025/01/b.xls", True),
        (5, "/landing/t/2025/01/gone.csv", False), (6, "/landing/t/2025/01/noext", True),
        (7, "/landing/t/2025/01/.hidden", True)], "file_id long, path string, present boolean")
    got = {r.file_id: (r.ext, r.outcome, r.message) for r in dispatch.dispatch(files).collect()}
    supported = "Supported: ['.csv', '.xlsx', '.xls']"
    assert got[1] == (".csv", "csv", None)
    assert got[2] == (".txt", "unsupported", f"Unsupported file format: .txt. {supported}")
    assert got[3][1] == got[4][1] == "workbook"
    assert got[5] == (".csv", "missing", "Data file not found: /landing/t/2025/01/gone.csv")
    assert got[6] == ("", "unsupported", f"Unsupported file format: . {supported}")
    assert got[7][0] == ""


def test_money_value(spark):
    df = spark.createDataFrame([("1,234.50",), ("$5",), ("-12",), ("NA",), ("abc",), (" 7 ",), ("12,5",), ("1.234,50",)], "s string")
    got = [r.v for r in df.select(csv_tables.money_value(F.col("s")).alias("v")).collect()]
    assert got == [1234.5, 5.0, -12.0, None, None, 7.0, None, None]


@pytest.mark.parametrize("given,cols,want", [
    ("revenue", ["revenue"], "revenue"), ("Total Revenue ($)", ["total_revenue"], "total_revenue"),
    ("Revenue", ["revenue", "Revenue"], "Revenue"), ("price", ["revenue"], None)])
def test_role_resolution(spark, given, cols, want):
    from revlens.operators.roles import RevenueRoles
    df = spark.createDataFrame([tuple(1.0 for _ in cols)], ", ".join(f"`{c}` double" for c in cols))
    if want is None:
        with pytest.raises(ValueError):
            RevenueRoles(revenue=given).resolve(df)
    else:
        assert RevenueRoles(revenue=given).resolve(df).revenue == want
