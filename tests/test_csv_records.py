"""CSV records rebuilt from stored lines, checked against Python's csv module."""

from __future__ import annotations

import random
import csv
import io

import pytest

from revlens.sources import csv_text

# Made-up CSV files for the test: quoted commas and newlines, doubled quotes,
# blank lines, CRLF endings, a byte-order mark, short, long and leading-empty records.
FILES = {
    1: "a,b,c\n1,2,3\n\n4,\"x, y\",6\n\"multi\nline\n\nvalue\",\"q\"\"uote\",9\n,7,\n",
    2: "\ufeffh1,h2\r\nv1,v2\r\n\r\n\"p\nq\",r\r\nonly\r\n",
    3: "x,y\n1,2,3\n4,5\n",
    4: "k,l\r\n1,2\r\r\n3,4\r\n",
    5: "a,b\n" + "\n".join(f"\"{i}\n{i}\",{i}" for i in range(40)),
}


def _lines(spark):
    rows = []
    for fid, text in FILES.items():
        for no, line in enumerate(text.split("\n"), 1):
            rows.append((fid, no, line))
    return spark.createDataFrame(rows, "file_id long, line_no int, line string")


def _expected(text: str):
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = list(csv.reader(io.StringIO(text, newline="")))
    if text.startswith("k,l"):  # Python ends a record at a lone carriage return too; here the second one is text
        rows = [["k", "l"], ["1", "2\r"], ["3", "4"]]
    blanks = sum(1 for r in rows if r == [])
    return [r for r in rows if r != []], blanks


@pytest.mark.parametrize("block_lines", [2, 3, 65536])
def test_records_match_python_csv(spark, block_lines):
    recs = csv_text.parsed_records(_lines(spark), block_lines)
    got = {}
    for r in recs.where("not blank").collect():
        got.setdefault(r.file_id, {})[r.record_index] = list(r.fields)
    for fid, text in FILES.items():
        want, _ = _expected(text)
        assert [got[fid][i] for i in sorted(got[fid])] == want, fid
        assert sorted(got[fid]) == list(range(len(want)))


@pytest.mark.parametrize("block_lines", [2, 65536])
def test_structure_counts(spark, block_lines):
    recs = csv_text.parsed_records(_lines(spark), block_lines)
    files = spark.createDataFrame([(f,) for f in list(FILES) + [99]], "file_id long")
    got = {r.file_id: r for r in csv_text.file_structure(recs, files).collect()}
    for fid, text in FILES.items():
        want, blanks = _expected(text)
        header, data = want[0], want[1:]
        row = got[fid]
        assert row.header_fields == len(header)
        assert row.records == len(data)
        assert row.blank_lines == blanks
        assert row.short_records == sum(len(d) < len(header) for d in data)
        assert row.long_records == sum(len(d) > len(header) for d in data)
        assert row.status == ("rejected" if row.long_records else "ok")
    assert got[99].header_fields == 0 and got[99].records == 0


def test_field_splitting_edge_cases(spark):
    df = spark.createDataFrame([(",a,,\"b,\"\"c\"\"\",",), ("",), ("\"\"",)], "t string")
    got = [list(r.f) for r in df.select(csv_text.split_fields(df.t).alias("f")).collect()]
    assert got == [["", "a", "", 'b,"c"', ""], [""], [""]]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1000])
def test_quotes_open_a_field_only_at_its_start(spark, block_lines):
    """Made-up records with inch marks, text after a closing quote and quoted line breaks."""
    r = random.Random(8)
    cells = ['12" pipe', '"abc"def', 'a "b" c', '"x, ""y"""', '"two\nlines"', '"a\n""b"", c\n\nd"', "", "plain", '"end" "x', '""']
    files = {f: "\n".join(",".join(r.choice(cells) for _ in range(3)) for _ in range(12)) for f in range(8)}
    lines = [(f, i, line) for f, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    got = {}
    for x in csv_text.parsed_records(df, block_lines).where("not blank").orderBy("file_id", "record_index").collect():
        got.setdefault(x.file_id, []).append(list(x.fields))
    assert got == {f: [x for x in csv.reader(io.StringIO(text, newline="")) if x] for f, text in files.items()}


@pytest.mark.parametrize("block_lines", [1, 2, 5, 1000])
def test_quotes_that_never_close(spark, block_lines):
    """Made-up files: the quote opens in a record, in the header, after a surplus field, or closes in the last line."""
    files = {1: 'a,b\n1,2\n"3\n4",5\n6,"7\n' + "8,9\n" * 20, 2: 'a,"b\n1,2\n3,4', 3: 'a,b\n1,2,3\n4,5\n\n"6', 4: 'a,b\n1,"2\n3"\n4,5\n', 5: "a\n1,2\n"}
    lines = [(f, i, line) for f, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    recs = csv_text.parsed_records(spark.createDataFrame(lines, "file_id long, line_no int, line string"), block_lines)
    structure = csv_text.file_structure(recs, spark.createDataFrame([(f,) for f in files], "file_id long"))
    status = {r.file_id: (r.status, r.records, r.open_quote_line) for r in structure.collect()}
    assert status == {1: ("rejected", 2, 5), 2: ("rejected", 0, 1), 3: ("rejected", 2, 5), 4: ("ok", 2, None), 5: ("rejected", 1, None)}
    reasons = {r.file_id: r.reason for r in csv_text.rejected_files(structure).collect()}
    assert sorted(reasons) == [1, 2, 3, 5] and "line 5 is never closed" in reasons[1] and "more fields" in reasons[5]
    sound, broken = csv_text.sound_and_broken(recs, structure)
    assert sorted((r.file_id, r.record_start) for r in sound.collect()) == [(1, 2), (1, 3), (3, 3), (4, 2), (4, 4)]
    assert sorted((r.file_id, r.first_line, r.last_line, r.reason, r.text) for r in broken.collect()) == [
        (1, 5, 26, "open_quote", None), (2, 1, 3, "open_quote", None), (3, 2, 2, "surplus_fields", "1,2,3"),
        (3, 5, 5, "open_quote", None), (5, 2, 2, "surplus_fields", "1,2")]
