"""Label, chart and sketch reports on the test tables, checked against plain Python."""

from __future__ import annotations

import math

import duckdb
import pytest

from revlens.plans import reports, revenue


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _near_tie(x: float, digits: int) -> bool:
    scaled = abs(x) * 10 ** digits
    return abs(scaled - math.floor(scaled) - 0.5) < 1e-6


def test_money_labels_match_python_format(spark, folder):
    months = {r.month: r.total_revenue for r in revenue.monthly_trend(spark, folder).collect()}
    for r in revenue.money_labels(spark, folder).collect():
        x = months[r.month]
        if not _near_tie(x, 0):
            assert r.whole_label == f"${x:,.0f}"
        if not _near_tie(x, 2):
            assert r.cents_label == f"${x:,.2f}"


def test_percent_labels_match_python_format(spark, folder):
    shares = {r.region: r.revenue_share_pct for r in revenue.segment_analysis(spark, folder).collect()}
    for r in revenue.percent_labels(spark, folder).collect():
        x = shares[r.region]
        if x is None:
            assert r.share_label is None
        elif not _near_tie(x, 1):
            assert r.share_label == "%1.1f%%" % x


def test_approx_median_rank_is_within_a_thousandth(spark, folder):
    values = sorted(v for (v,) in duckdb.connect().execute(
        f"SELECT revenue FROM read_parquet('{folder}/transactions.parquet') "
        "WHERE revenue IS NOT NULL AND NOT isnan(revenue)").fetchall())
    row = revenue.approx_median_order_value(spark, folder).first()
    n = len(values)
    assert row.num_values == n
    lo = next(i for i, v in enumerate(values) if v == row.approx_median) + 1
    hi = max(i for i, v in enumerate(values) if v == row.approx_median) + 1
    assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n


def test_growth_chart_follows_growth(spark, folder):
    growth = {r.month.strftime("%Y-%m"): r.mom_growth_pct for r in revenue.mom_growth(spark, folder).collect()}
    chart = reports.chart_growth(spark, folder).collect()
    assert {r.month_short for r in chart} == {m for m, g in growth.items() if g is not None}
    for r in chart:
        assert r.mom_growth_pct == growth[r.month_short]
        assert r.direction == ("up" if r.mom_growth_pct >= 0 else "down")
