"""Reading workbook sheets from stored cells."""

from __future__ import annotations

import datetime as dt

from revlens.sources import workbooks

CELLS = "file_id long, sheet_index int, sheet_name string, row_num int, col_num int, cell_kind string, " \
        "raw_value string, date_styled boolean"
FILES = "file_id long, path string, present boolean, sheet_name string, date_system int"


def _cells(spark):
    # Made-up workbook cells for the test.
    rows = [
        # workbook 1: requested sheet 'Data' is the second sheet
        (1, 0, "Notes", 1, 1, "s", "free text", False),
        (1, 1, "Data", 1, 1, "s", "Date", False), (1, 1, "Data", 1, 2, "s", "Product", False),
        (1, 1, "Data", 1, 3, "s", "Revenue", False), (1, 1, "Data", 1, 4, "s", "Revenue", False),
        (1, 1, "Data", 2, 1, "n", "45662", True), (1, 1, "Data", 2, 2, "inlineStr", "Lamp", False),
        (1, 1, "Data", 2, 3, "n", "12.5", False), (1, 1, "Data", 2, 4, "e", "#DIV/0!", False),
        (1, 1, "Data", 4, 1, "n", "45662.5", True), (1, 1, "Data", 4, 3, "str", "139.6", False),
        # workbook 2: no request, first sheet, 1904 system, blank header
        (2, 0, "Sheet1", 1, 1, "s", "When", False), (2, 0, "Sheet1", 1, 3, "s", "Amount", False),
        (2, 0, "Sheet1", 2, 1, "n", "0", True), (2, 0, "Sheet1", 2, 2, "s", "extra", False),
        # workbook 3: requested sheet does not exist (case differs)
        (3, 0, "Data", 1, 1, "s", "x", False), (3, 0, "Data", 2, 1, "n", "1", False),
    ]
    return spark.createDataFrame(rows, CELLS)


def _files(spark):
    return spark.createDataFrame([(1, "/l/t/a.xlsx", True, "Data", 1900), (2, "/l/t/b.xlsx", True, None, 1904),
                                  (3, "/l/t/c.xls", True, "data", None)], FILES)


def test_date_serials(spark):
    got = {(r.file_id, r.row_num): r.value for r in workbooks.date_serials(_cells(spark), _files(spark)).collect()}
    assert got == {(1, 2): dt.datetime(2025, 1, 5), (1, 4): dt.datetime(2025, 1, 5, 12), (2, 2): dt.datetime(1904, 1, 1)}


def test_sheet_rows(spark):
    rows = workbooks.sheet_rows(_cells(spark), _files(spark)).collect()
    got = {(r.file_id, r.row_no, r.column_name): r.value for r in rows}
    assert got == {
        (1, 1, "date"): "2025-01-05 00:00:00", (1, 1, "product"): "Lamp", (1, 1, "revenue"): "12.5",
        (1, 1, "revenue_1"): None,
        (1, 2, "date"): None, (1, 2, "product"): None, (1, 2, "revenue"): None, (1, 2, "revenue_1"): None,
        (1, 3, "date"): "2025-01-05 12:00:00", (1, 3, "product"): None, (1, 3, "revenue"): "139.6",
        (1, 3, "revenue_1"): None,
        (2, 1, "when"): "1904-01-01 00:00:00", (2, 1, "unnamed_1"): "extra", (2, 1, "amount"): None,
    }


def test_missing_sheets(spark):
    got = [(r.file_id, r.reason) for r in workbooks.missing_sheets(_cells(spark), _files(spark)).collect()]
    assert got == [(3, "Worksheet named 'data' not found")]
