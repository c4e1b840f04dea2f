"""Loading CSV and workbook files from disk by extension, with typed, cleaned columns."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from revlens.sources import files
from revlens.sources.files import ReadOptions, csv_file_lines, load_table


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_columns_get_names_and_types(spark, scratch):
    text = "When Shipped Date,Crate No.,Weight/kg\n20240229,7,1.25\n2024/3/1,8,3\n"
    df = load_table(spark, _write(scratch, "crates.CSV", text))
    assert df.dtypes == [("when_shipped_date", "timestamp_ntz"), ("crate_no", "bigint"), ("weight_kg", "double")]
    assert [tuple(r) for r in df.collect()] == [(dt.datetime(2024, 2, 29), 7, 1.25), (dt.datetime(2024, 3, 1), 8, 3.0)]


def test_refused_paths(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_table(spark, scratch + "/not-there.csv")
    with pytest.raises(ValueError, match="Unsupported file format"):
        load_table(spark, _write(scratch, "crates.dat", "no;7\n"))


def test_null_tokens_dates_and_surviving_columns(spark, scratch):
    text = ("order date,lifetime_value,created_by,amount,flag\n"
            "2025-01-05,1.5,ann,NA,True\n01/05/2025,2,bob,7,false\njunk,#N/A,cy,8.5,TRUE\n")
    df = load_table(spark, _write(scratch, "t.csv", text))
    rows = df.collect()
    assert [r.order_date for r in rows] == [dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 5), None]
    assert [r.lifetime_value for r in rows] == [1.5, 2.0, None]
    assert [r.created_by for r in rows] == ["ann", "bob", "cy"]
    assert [r.amount for r in rows] == [None, 7.0, 8.5]
    assert [r.flag for r in rows] == [True, False, True]


def _xlsx(path: str) -> str:
    """A two-sheet workbook built by hand (made up for the test): Notes, then Data."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    files = {
        "[Content_Types].xml": '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>',
        "xl/workbook.xml": f'<workbook {ns} {rns}><sheets><sheet name="Notes" sheetId="1" r:id="rId1"/>'
                           f'<sheet name="Data" sheetId="2" r:id="rId2"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                                      '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {ns}><si><t>Date</t></si><si><t>Product</t></si><si><t>Revenue</t></si>'
                                f'<si><r><t>Lamp</t></r><r><t> 40W</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet {ns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>hello</t></is></c>'
                                    f'</row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet {ns}><sheetData>'
                                    f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
                                    f'<row r="2"><c r="A2" s="1"><v>45662</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>12.5</v></c></row>'
                                    f'<row r="3"><c r="A3" s="1"><v>45663.5</v></c><c r="C3" t="e"><v>#DIV/0!</v></c></row>'
                                    f'</sheetData></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as z:
        for name, body in files.items():
            z.writestr(name, body)
    return path


def test_load_workbook_sheet(spark, scratch):
    path = _xlsx(os.path.join(scratch, "book.xlsx"))
    df = load_table(spark, path, sheet_name="Data")
    assert df.columns == ["date", "product", "revenue"]
    rows = df.collect()
    assert [r.date for r in rows] == [dt.datetime(2025, 1, 5), dt.datetime(2025, 1, 6, 12)]
    assert [r.product for r in rows] == ["Lamp 40W", None]
    assert [r.revenue for r in rows] == [12.5, None]
    assert load_table(spark, path).columns == ["hello"]
    with pytest.raises(ValueError, match="not found"):
        load_table(spark, path, sheet_name="data")


def test_pipeline_from_a_csv_file(spark, scratch):
    from revlens import RevenueRoles
    from revlens.plans.pipeline import run_pipeline
    text = "Date,Product,Region,Quantity,Revenue\n2023-11-02,Mug,Hill,1,12\n2023-12-24,Tray,Lake,2,30\n2023-12-31,Mug,Lake,1,9\n"
    doc, path = run_pipeline(spark, _write(scratch, "s.csv", text), scratch + "/out", RevenueRoles(),
                             ["region", "missing"])
    row = doc.first()
    assert row.summary.total_revenue == 51.0 and row.summary.median_order_value == 12.0
    assert row.charts == ["revenue_trend", "growth_rates", "top_products", "segment_region"]
    assert [r.region for r in row.segment_region] == ["Lake", "Hill"]
    assert path.endswith("revenue_report.json")
    with pytest.raises(ValueError, match="Missing required columns"):
        run_pipeline(spark, _write(scratch, "p.csv", "price\n1\n"), scratch + "/out2")


def test_reader_options(spark, scratch):
    path = os.path.join(scratch, "halls.csv")
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write('Größe;hall no;note\n1,5;007;"a;b"\n-;008;x,y\n')
    options = ReadOptions(sep=";", encoding="ISO-8859-1", null_tokens=("-",), column_types={"hall_no": "string"})
    df = load_table(spark, path, options=options)
    assert df.columns == ["größe", "hall_no", "note"]
    assert [tuple(r) for r in df.collect()] == [("1,5", "007", "a;b"), (None, "008", "x,y")]


@pytest.mark.parametrize("end", ["", "\n\n"])
def test_a_file_read_in_many_ranges(spark, scratch, monkeypatch, end):
    """Ranges of 100 bytes cut made-up lines, quoted fields and letters of two bytes apart."""
    text = "Ort,Note,Revenue\r\n" + "\r\n".join(f'"Köln {i}","line\n\nof, {i} ""x""",{i}' if i % 3 else f"Ulm {i},,{i}" for i in range(60)) + end
    path = _write(scratch, "a.csv", text)
    ranges = []

    def cut_lines(spark, path, encoding="UTF-8"):
        before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
        for k, v in zip(before, ("100", "1")):
            spark.conf.set(k, v)
        try:
            ranges.append(spark.read.text(path).rdd.getNumPartitions())
            return csv_file_lines(spark, path, encoding)
        finally:
            for k, v in before.items():
                spark.conf.set(k, v)

    whole = [tuple(r) for r in load_table(spark, path).collect()]
    lines = cut_lines(spark, path).orderBy("line_no").collect()
    expected = text.split("\n")
    assert [r.line for r in lines][:len(expected)] == expected and [r.line_no for r in lines] == list(range(1, len(lines) + 1))
    monkeypatch.setattr(files, "csv_file_lines", cut_lines)
    assert [tuple(r) for r in load_table(spark, path).collect()] == whole
    assert min(ranges) > 10
    assert len(whole) == 60 and whole[1] == ("Köln 1", 'line\n\nof, 1 "x"', 1) and whole[3] == ("Ulm 3", None, 3)


def test_files_that_cannot_load(spark, scratch):
    with pytest.raises(ValueError, match="line 3 is never closed"):
        load_table(spark, _write(scratch, "open.csv", 'a,b\n1,2\n3,"4\n5,6\n'))
    with pytest.raises(ValueError, match="more fields than"):
        load_table(spark, _write(scratch, "long.csv", "a,b\n1,2,3\n"))


def test_command_reads_other_separators(spark, scratch):
    from revlens.command import run_command
    path = _write(scratch, "halls.csv", "date;revenue\n2024-05-01;7\n2024-05-02;none\n")
    doc, _ = run_command(spark, [path, "--output", scratch + "/out", "--separator", ";", "--null", "none"])
    assert doc.first().summary.total_revenue == 7.0
