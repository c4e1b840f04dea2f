"""Decoding ``.xlsx`` workbooks into stored cells on the executors.

A workbook is a zip archive of XML parts. Each file is decoded by one Python
task (``mapInPandas`` over Spark's ``binaryFile`` rows) with the standard
library only, and yields one row per stored cell in the layout of the
``workbook_cells`` table, so sheet choice, headers and typing are shared with
workbooks that arrive as stored cells.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date or time (ECMA-376 numFmtId values).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

CELL_SCHEMA = ("path string, sheet_index int, sheet_name string, row_num int, col_num int, "
               "cell_kind string, raw_value string, date_styled boolean, date_system int")


def _column_number(ref: str) -> int:
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN}t"))


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    if "xl/styles.xml" not in z.namelist():
        return []
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {}
    for fmt in root.iter(f"{MAIN}numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", fmt.get("formatCode", ""))
        custom[int(fmt.get("numFmtId"))] = bool(re.search(r"[ymdhs]", code, re.IGNORECASE))
    xfs = root.find(f"{MAIN}cellXfs")
    out = []
    for xf in ([] if xfs is None else xfs.findall(f"{MAIN}xf")):
        fid = int(xf.get("numFmtId", "0"))
        out.append(fid in DATE_FORMAT_IDS or custom.get(fid, False))
    return out


def decode_workbook(path: str, content: bytes) -> list[tuple]:
    """All stored cells of one workbook as ``CELL_SCHEMA`` tuples."""
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{MAIN}workbookPr")
    system = 1904 if pr is not None and pr.get("date1904", "0").lower() in ("1", "true") else 1900
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship")}
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iter(f"{MAIN}si")]
    date_styles = _date_styles(z)
    cells = []
    for index, sheet in enumerate(wb.iter(f"{MAIN}sheet")):
        target = targets[sheet.get(f"{REL}id")].lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(z.read(part))
        for c in root.iter(f"{MAIN}c"):
            ref = c.get("r")
            kind = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if kind == "inlineStr":
                raw = _text(c.find(f"{MAIN}is"))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                raw = shared[int(v.text)]
            else:
                raw = v.text
            if kind == "b":
                kind = "n"
            style = int(c.get("s", "0"))
            dated = kind == "n" and style < len(date_styles) and date_styles[style]
            row = int(re.search(r"\d+", ref).group(0))
            cells.append((path, index, sheet.get("name"), row, _column_number(ref), kind, raw, dated, system))
    return cells


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in CELL_SCHEMA.split(", ")]
    for batch in batches:
        rows = [cell for path, content in zip(batch["path"], batch["content"])
                for cell in decode_workbook(path, bytes(content))]
        yield pd.DataFrame(rows, columns=columns)


def workbook_cells(files: DataFrame) -> DataFrame:
    """Cells of every workbook in ``files`` (``path``, ``content``), keyed by a path hash."""
    decoded = files.select("path", "content").mapInPandas(_decode_batches, CELL_SCHEMA)
    return decoded.select(F.xxhash64("path").alias("file_id"), *[c for c in decoded.columns if c != "path"])
