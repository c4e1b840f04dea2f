"""Properties that hold for any revenue table, checked on generated tables."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens import RevenueRoles
from revlens.operators import segments, trends

ROLES = RevenueRoles()
SCHEMA = "date timestamp_ntz, product string, region string, quantity double, revenue double"

row = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2023, 1, 1), max_value=dt.datetime(2025, 12, 31, 23, 59, 59))),
    st.sampled_from(["A", "B", "a", " B", None]),
    st.sampled_from(["North", "South", "", "N/A", None]),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-5, 50, allow_nan=False)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-1000, 5000, allow_nan=False).map(lambda x: round(x, 2))),
)
tables = st.lists(row, min_size=1, max_size=40)
PROPS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _valid(v):
    return v is not None and not math.isnan(v)


@PROPS
@given(tables)
def test_months_are_consecutive_and_running_total_ends_at_dated_revenue(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    out = trends.mom_growth(df, ROLES).orderBy("month").collect()
    months = [r.month for r in out]
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))
    dated = sum(r[4] for r in rows if r[0] is not None and _valid(r[4]))
    if out:
        assert math.isclose(out[-1].cumulative_revenue, dated, rel_tol=1e-9, abs_tol=1e-6)
    else:
        assert all(r[0] is None for r in rows)


@PROPS
@given(tables)
def test_shares_sum_to_100_and_repartitioning_changes_nothing(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a = {r.region: (r.total_revenue, r.num_orders, r["rank"]) for r in segments.segment_analysis(df, "region", ROLES).collect()}
    b = {r.region: (r.total_revenue, r.num_orders, r["rank"])
         for r in segments.segment_analysis(df.repartition(7), "region", ROLES).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert math.isclose(a[k][0], b[k][0], rel_tol=1e-9, abs_tol=1e-6) and a[k][1:] == b[k][1:]
    shares = [r.revenue_share_pct for r in segments.segment_analysis(df, "region", ROLES).collect()]
    total = sum(v[0] for v in a.values())
    if shares and abs(total) > 1e-6 and all(s is not None and math.isfinite(s) for s in shares):
        assert math.isclose(sum(shares), 100.0, rel_tol=1e-6, abs_tol=1e-6)


field = st.text(alphabet=st.sampled_from(list('ab ,"\n\r1é')), max_size=6)
csv_files = st.lists(st.lists(field, min_size=1, max_size=4), min_size=1, max_size=6)


@PROPS
@given(csv_files, st.sampled_from(["\n", "\r\n"]))
def test_records_round_trip_through_csv_writer(spark, records, terminator):
    import csv
    import io

    from revlens.sources import csv_text
    buf = io.StringIO()
    csv.writer(buf, lineterminator=terminator).writerows(records)
    text = buf.getvalue()
    lines = [(1, i + 1, line) for i, line in enumerate(text.split("\n"))]
    df = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    got = {r.record_index: list(r.fields) for r in csv_text.parsed_records(df, 3).where("not blank").collect()}
    want = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    assert [got[i] for i in sorted(got)] == want


@PROPS
@given(st.lists(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31)),
                min_size=1, max_size=10))
def test_dates_round_trip_through_every_format(spark, stamps):
    from pyspark.sql import functions as F

    from revlens.functions.text import parse_revenue_date
    stamps = [s.replace(microsecond=0) for s in stamps]
    rows = []
    for s in stamps:
        day = s.replace(hour=0, minute=0, second=0)
        rows += [(s.strftime("%Y-%m-%d %H:%M:%S"), s), (f"{s.month}/{s.day}/{s.year} {s.hour}:{s.minute:02d}:{s.second:02d}", s),
                 (f"{s.month}/{s.day}/{s.year} {s.hour}:{s.minute:02d}", s.replace(second=0)),
                 (s.strftime("%Y-%m-%d"), day), (f"{s.month}/{s.day}/{s.year}", day), (f"{s.year}/{s.month}/{s.day}", day),
                 (s.strftime("%Y%m%d"), day), (s.strftime("%b") + f" {s.day} {s.year}", day)]
    df = spark.createDataFrame([(t,) for t, _ in rows], "s string")
    got = [r.p for r in df.select(parse_revenue_date(F.col("s")).alias("p")).collect()]
    assert got == [want for _, want in rows]
