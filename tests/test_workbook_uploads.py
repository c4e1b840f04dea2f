"""Workbook sheets on the test tables, checked against a plain-Python layout of the cells."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import re

import duckdb
import pytest

from revlens.plans import ingest


def _clean(h: str) -> str:
    return re.sub(r"[^\w]+", "_", h.strip().lower()).strip("_")


def _serial_text(raw: str, system) -> str:
    day0 = dt.datetime(1904, 1, 1) if system == 1904 else dt.datetime(1899, 12, 30)
    seconds = (decimal.Decimal(raw) * 86400).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    return (day0 + dt.timedelta(seconds=int(seconds))).strftime("%Y-%m-%d %H:%M:%S")


def _text(kind, raw, styled, system):
    if kind in ("s", "inlineStr", "str"):
        return raw
    if kind == "n":
        return _serial_text(raw, system) if styled else raw
    return None


def _expected(folder: str):
    con = duckdb.connect()
    files = con.execute(f"""
        SELECT file_id, sheet_name, date_system FROM read_parquet('{folder}/source_files.parquet')
        WHERE present AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^.+(\\.[^.]+)$', 1)) IN ('.xlsx', '.xls')
    """).fetchall()
    cells = collections.defaultdict(list)
    for row in con.execute(f"SELECT * FROM read_parquet('{folder}/workbook_cells.parquet')").fetchall():
        cells[row[0]].append(row)
    out = {}
    for f, want_sheet, system in files:
        sheets = {(c[1], c[2]) for c in cells[f]}
        if want_sheet is None:
            index = 0 if any(i == 0 for i, _ in sheets) else None
        else:
            matches = [i for i, name in sheets if name == want_sheet]
            index = min(matches) if matches else None
        if index is None:
            continue
        mine = [c for c in cells[f] if c[1] == index]
        last_row, last_col = max(c[3] for c in mine), max(c[4] for c in mine)
        by_pos = {(c[3], c[4]): c for c in mine}
        names, seen = [], collections.Counter()
        for col in range(1, last_col + 1):
            c = by_pos.get((1, col))
            base = _clean(_text(c[5], c[6], c[7], None) or "") if c else ""
            base = base or f"unnamed_{col - 1}"
            names.append(base if seen[base] == 0 else f"{base}_{seen[base]}")
            seen[base] += 1
        for r in range(2, last_row + 1):
            for col, name in enumerate(names, 1):
                c = by_pos.get((r, col))
                out[(f, r - 1, name)] = _text(c[5], c[6], c[7], system) if c else None
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sheet_rows_match_python_layout(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r.file_id, r.row_no, r.column_name): r.value for r in ingest.scan_workbooks(spark, folder).collect()}
    want = _expected(folder)
    assert want and got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_typed_rows_keep_every_row_and_its_values(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    cells = _expected(folder)
    columns = collections.defaultdict(list)
    for f, _, name in cells:
        if name not in columns[f]:
            columns[f].append(name)

    def pick(f, *words):
        """The first column with the most telling name, as in CSV uploads."""
        found = [(i, j, n) for i, w in enumerate(words) for j, n in enumerate(columns[f]) if n == w or n.endswith(f"_{w}")]
        return min(found)[2] if found else None

    missing = {"", "#N/A", "#N/A N/A", "#NA", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null", "-NaN", "-nan", None}
    want = {}
    for f, row, _ in cells:
        product, region = (cells.get((f, row, pick(f, *words))) for words in (("product", "product_name", "item"), ("region", "zone")))
        want[f, row] = tuple(None if v in missing else v for v in (product, region))
    got = {(r.file_id, r.record_no): (r.product, r.region) for r in ingest.workbook_typed_rows(spark, folder).collect()}
    assert want and got == want
