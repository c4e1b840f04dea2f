"""CSV reports on the stored uploads, checked against a plain-Python reading of each file."""

from __future__ import annotations

import collections
import csv
import io
import re

import duckdb
import pytest

from revlens.plans import ingest

TOKENS = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
          "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _clean(h: str) -> str:
    return re.sub(r"[^\w]+", "_", h.strip().lower()).strip("_")


def _expected(folder: str):
    con = duckdb.connect()
    disp = con.execute(f"""
        SELECT file_id FROM read_parquet('{folder}/source_files.parquet')
        WHERE present AND lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^.+(\\.[^.]+)$', 1)) = '.csv'
    """).fetchall()
    lines = con.execute(f"SELECT file_id, line FROM read_parquet('{folder}/csv_lines.parquet') ORDER BY file_id, line_no").fetchall()
    files = collections.defaultdict(list)
    for f, line in lines:
        files[f].append(line)
    out = {}
    for (f,) in disp:
        text = "\n".join(files.get(f, []))
        if text.startswith("\ufeff"):
            text = text[1:]
        rows = list(csv.reader(io.StringIO(text, newline="")))
        recs = [r for r in rows if r != []]
        out[f] = (recs[0] if recs else [], recs[1:], sum(1 for r in rows if r == []))
    return out


def _names(header):
    names, seen = [], collections.Counter()
    for i, h in enumerate(header):
        base = _clean(h) or f"unnamed_{i}"
        names.append(base if seen[base] == 0 else f"{base}_{seen[base]}")
        seen[base] += 1
    return names


def _type(values):
    if not values:
        return "string", 0
    filled = [v for v in values if v is not None and v not in TOKENS]
    nulls = len(values) - len(filled)
    if nulls == 0 and all(re.fullmatch(r"[+-]?[0-9]+", v) for v in filled):
        return "bigint", nulls
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in filled):
        return "double", nulls
    if nulls == 0 and all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in filled):
        return "boolean", nulls
    return "string", nulls


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def uploads(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    return folder, _expected(folder)


def test_structure_and_scan(spark, uploads):
    folder, files = uploads
    got = {r.file_id: r for r in ingest.csv_structure_check(spark, folder).collect()}
    scan = collections.Counter(tuple(r) for r in ingest.scan_csv(spark, folder).collect())
    want_scan = collections.Counter()
    assert set(got) == set(files)
    for f, (header, data, blanks) in files.items():
        row = got[f]
        long_records = sum(len(d) > len(header) for d in data)
        assert (row.header_fields, row.records, row.blank_lines) == (len(header), len(data), blanks)
        assert (row.short_records, row.long_records) == (sum(len(d) < len(header) for d in data), long_records)
        if not long_records:
            for i, d in enumerate(data, 1):
                for p in range(len(header)):
                    want_scan[(f, i, p, d[p] if p < len(d) else None)] += 1
    assert scan == want_scan


def test_header_names_and_types(spark, uploads):
    folder, files = uploads
    names = {(r.file_id, r.position): (r.raw_header, r.column_name) for r in ingest.normalize_headers(spark, folder).collect()}
    assert {f for f, _ in names} == {r.file_id for r in spark.read.parquet(f"{folder}/csv_lines.parquet").select("file_id").distinct().collect()}
    types = {(r.file_id, r.position): (r.inferred_type, r.null_count) for r in ingest.infer_types(spark, folder).collect()}
    for f, (header, data, _) in files.items():
        for p, (raw, clean) in enumerate(zip(header, _names(header))):
            assert names[(f, p)] == (raw, clean)
        if any(len(d) > len(header) for d in data):
            continue
        for p in range(len(header)):
            assert types[(f, p)] == _type([d[p] if p < len(d) else None for d in data]), (f, p)


MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def _python_date(v):
    import datetime as dt
    if v is None or v in TOKENS:
        return None
    forms = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
             (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}", "%m/%d/%Y %H:%M"),
             (r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}", "%m/%d/%Y %H:%M:%S"), (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
             (r"\d{8}", "%Y%m%d")]
    for pattern, fmt in forms:
        if re.fullmatch(pattern, v):
            try:
                return dt.datetime.strptime(v, fmt)
            except ValueError:
                return None
    m = re.fullmatch(r"([A-Za-z]{3}) (\d{1,2}) (\d{4})", v)
    if m and m.group(1).lower() in MONTHS:
        try:
            return dt.datetime(int(m.group(3)), MONTHS.index(m.group(1).lower()) + 1, int(m.group(2)))
        except ValueError:
            return None
    return None


def test_coerced_dates(spark, uploads):
    folder, files = uploads
    got = {(r.file_id, r.record_no, r.column_name): (r.raw_value, r.parsed)
           for r in ingest.coerce_dates(spark, folder).collect()}
    want = {}
    for f, (header, data, _) in files.items():
        if any(len(d) > len(header) for d in data):
            continue
        for p, name in enumerate(_names(header)):
            values = [d[p] if p < len(d) else None for d in data]
            if _type(values)[0] != "string" or not any(k in name for k in ("date", "time", "created", "updated")):
                continue
            parsed = [_python_date(v) for v in values]
            if any(x is not None for x in parsed):
                for i, (v, x) in enumerate(zip(values, parsed), 1):
                    want[(f, i, name)] = (v, x)
    assert want and got == want


def test_bind_roles(spark, uploads):
    folder, files = uploads
    runs = duckdb.connect().execute(
        f"SELECT run_id, file_id, revenue_col, quantity_col, date_col, product_col, segment_cols "
        f"FROM read_parquet('{folder}/analysis_runs.parquet')").fetchall()
    got = {r.run_id: r for r in ingest.bind_roles(spark, folder).collect()}
    want_ids = set()
    for run_id, f, rev, qty, date, prod, segs in runs:
        if f not in files:
            continue
        want_ids.add(run_id)
        cols = set(_names(files[f][0]))

        def bind(name):
            return name if name in cols else (_clean(name) if _clean(name) in cols else None)
        row = got[run_id]
        assert (row.revenue_bound, row.quantity_bound, row.date_bound, row.product_bound) == \
            (bind(rev), bind(qty), bind(date), bind(prod))
        assert row.missing_required == (bind(rev) is None)
        known = list(dict.fromkeys(bind(s) for s in segs if bind(s) is not None))
        unknown = list(dict.fromkeys(s for s in segs if bind(s) is None))
        assert (list(row.known_segments), list(row.unknown_segments)) == (known, unknown)
    assert set(got) == want_ids


def test_load_profile_and_tenant_columns(spark, uploads):
    folder, files = uploads
    loadable = {f: v for f, v in files.items() if not any(len(d) > len(v[0]) for d in v[1])}
    profile = {r.file_id: (r.num_rows, r.num_columns) for r in ingest.load_profile(spark, folder).collect()}
    assert profile == {f: (len(data), len(header)) for f, (header, data, _) in loadable.items()}
    paths = dict(duckdb.connect().execute(
        f"SELECT file_id, path FROM read_parquet('{folder}/source_files.parquet')").fetchall())
    tenants = collections.defaultdict(list)
    for f in loadable:
        tenants[re.match(r"^/landing/([^/]+)/", paths[f]).group(1)].append(set(_names(files[f][0])))
    want = {}
    for tenant, col_sets in tenants.items():
        for name in set().union(*col_sets):
            n = sum(name in s for s in col_sets)
            want[(tenant, name)] = (n, len(col_sets), n == len(col_sets))
    got = {(r.tenant, r.column_name): (r.files_with_column, r.files, r.consistent)
           for r in ingest.multi_file_csv_union(spark, folder).collect()}
    assert got == want
