"""Stored figures that change as rows arrive, against plain figures over all rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from revlens.operators.corrected_totals import CorrectedTotals
from revlens.operators.cube import revenue_cube
from revlens.operators.period_quantiles import PeriodQuantiles
from revlens.operators.roles import TRANSACTION_ROLES as ROLES

NAN = float("nan")
START = dt.datetime(2025, 1, 1)


def arrivals():
    """Made-up lines: ids that come again in other files and months, and paths that are uploaded again."""
    r = random.Random(5)
    files = [(i, f"/landing/{i % 4}.csv", START + dt.timedelta(days=20 * i)) for i in range(9)]
    lines = [(r.randrange(60), r.randrange(10), r.choice([None, START + dt.timedelta(days=r.randrange(120))]) if i % 9 else None,
              r.choice([0.1, 0.2, 7.25, -3.0, None, NAN]), START + dt.timedelta(days=r.randrange(200))) for i in range(400)]
    return files, lines


def full_run(files, lines):
    current = {path: max((at, i) for i, p, at in files if p == path)[1] for _, path, _ in files}
    last = {}
    for line, file, date, revenue, loaded in lines:
        revenue = None if revenue != revenue else revenue
        version = (loaded, revenue is not None, revenue or 0, date is not None, date or START), revenue, date
        if file in current.values() and (line not in last or version[0] > last[line][0]):
            last[line] = version
    months = defaultdict(lambda: [0.0, 0])
    for _, revenue, date in last.values():
        if date:
            month = (date.year, date.month)
            months[month][0] += revenue or 0
            months[month][1] += revenue is not None
    return {m: (round(total, 6), n) for m, (total, n) in months.items()}


@pytest.mark.parametrize("days", [45, 400])
def test_totals_equal_a_full_run_after_each_batch(spark, scratch, days):
    files, lines = arrivals()
    table = spark.createDataFrame(lines, "txn_id bigint, file_id bigint, txn_date timestamp_ntz, revenue double, loaded_at timestamp_ntz").withColumn("quantity", F.lit(1.0))
    uploads = spark.createDataFrame(files, "file_id bigint, path string, uploaded_at timestamp_ntz")
    stored = CorrectedTotals(f"{scratch}/totals", ROLES, "txn_id", "loaded_at")
    for batch in range(-(-200 // days)):
        low, high = (START + dt.timedelta(days=days * b) for b in (batch, batch + 1))
        new, listed = table.where((F.col("loaded_at") >= F.lit(low)) & (F.col("loaded_at") < F.lit(high))), uploads.where(F.col("uploaded_at") < F.lit(high))
        for _ in range(2):  # taking a batch again changes nothing
            stored.merge(batch, new, listed)
        found = {(r.month.year, r.month.month): (round(r.total_revenue, 6), r.num_orders) for r in stored.totals(spark).collect()}
        assert found == full_run([f for f in files if f[2] < high], [x for x in lines if x[4] < high])


def test_period_quantiles_hold_their_bounds(spark, scratch):
    """Made-up amounts in three batches in any order, one of them taken twice."""
    r = random.Random(3)
    rows = [(START + dt.timedelta(days=r.randrange(-200, 200)), round(r.lognormvariate(3, 1), 2) if i % 7 else 5.0) for i in range(30_000)] + [(None, 1.0), (START, None), (START, NAN)]
    stored = PeriodQuantiles(f"{scratch}/sketches", ROLES)
    table = lambda part: spark.createDataFrame(part, "txn_date timestamp_ntz, revenue double")
    for batch in (2, 0, 1, 0):
        stored.add(batch, table(rows[batch::3]))
    values = defaultdict(list)
    for date, revenue in rows:
        if date and revenue is not None and revenue == revenue:
            for period in (f"{date:%Y-%m}", f"{date.year}-Q{(date.month + 2) // 3}", f"{date.year}", "all"):
                values[period].append(revenue)
    found = stored.periods(spark).collect()
    assert {r.period: r.num_values for r in found} == {p: len(v) for p, v in values.items()}
    for row in found:
        v = values[row.period]
        smaller = lambda x: sum(y < x for y in v) / len(v)
        greater = lambda x: sum(y > x for y in v) / len(v)
        assert row.approx_median in v and smaller(row.approx_median) <= 0.51 and greater(row.approx_median) <= 0.51
        assert row.approx_p90 in v and smaller(row.approx_p90) <= 0.91 and greater(row.approx_p90) <= 0.11


def test_cube_of_an_empty_table_is_its_grand_total(spark):
    empty = spark.createDataFrame([], "txn_date timestamp_ntz, revenue double, region string")
    assert [tuple(r) for r in revenue_cube(empty, ROLES, ["region"]).collect()] == [(None, None, 0.0, 0, None)]
