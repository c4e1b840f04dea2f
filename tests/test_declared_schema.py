"""CSV uploads read under a schema that the caller declares."""

from __future__ import annotations

import datetime as dt

from revlens.plans.ingest import csv_load_with_schema
from revlens.sources.files import ReadOptions

FILES = "file_id long, path string, uploaded_at timestamp_ntz, present boolean, sheet_name string, date_system int"


def _store(spark, folder, lines):
    spark.createDataFrame([(1, "/landing/acme/a.csv", dt.datetime(2025, 1, 1), True, None, None)], FILES).write.parquet(f"{folder}/source_files.parquet")
    spark.createDataFrame([(1, i + 1, text) for i, text in enumerate(lines)], "file_id long, line_no int, line string") \
        .write.parquet(f"{folder}/csv_lines.parquet")


def test_misfits_are_null_and_counted(spark, scratch):
    _store(spark, scratch, ["Revenue,Region,Quantity", '"1,234.50", NA ,5', '"12,5",null,"1,000"', " 5,,99999999999999999999", "NA,x", "1e3,y,2.0"])
    got = [tuple(r)[2:] for r in csv_load_with_schema(spark, scratch).orderBy("record_no").collect()]
    assert got == [(" NA ", None, 5, 1234.5, 0), (None, None, 1000, None, 1), (None, None, None, None, 2),
                   ("x", None, None, None, 1), ("y", None, None, 1000.0, 1)]


def test_separators_and_null_tokens_come_from_the_caller(spark, scratch):
    _store(spark, scratch, ["Day;Amount", "2025-02-01;1.000", "-;7"])
    options = ReadOptions(sep=";", null_tokens=("-",), thousands=".", column_types={"day": "date", "amount": "int"})
    got = [(str(r.day), r.amount, r.bad_values) for r in csv_load_with_schema(spark, scratch, options).orderBy("record_no").collect()]
    assert got == [("2025-02-01", 1000, 0), ("None", 7, 0)]
