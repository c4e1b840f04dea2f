"""The nested report and the chart datasets agree with the queries they are built from."""

from __future__ import annotations

import math

import pytest

from revlens.plans import reports, revenue


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def _finite(x):
    return None if x is None or (isinstance(x, float) and not math.isfinite(x)) else x


def test_report_sections_equal_their_queries(spark, folder):
    doc = reports.analysis_report(spark, folder).first()
    top = revenue.top_products(spark, folder).orderBy("rank").collect()
    assert [(p.product, p.total_revenue, p.num_orders) for p in doc.top_products] == \
        [(r.product, r.total_revenue, r.num_orders) for r in top]
    trend = revenue.monthly_trend(spark, folder).orderBy("month").collect()
    assert [(m.month, m.total_revenue, m.num_orders) for m in doc.monthly_trend] == \
        [(r.month.isoformat(), r.total_revenue, r.num_orders) for r in trend]
    seg = revenue.segment_analysis(spark, folder).orderBy("rank").collect()
    assert [(s.region, s.total_revenue, s.revenue_share_pct) for s in doc.segment_region] == \
        [(r.region, r.total_revenue, _finite(r.revenue_share_pct)) for r in seg]
    summary = revenue.revenue_summary(spark, folder).first()
    assert doc.summary.asDict() == summary.asDict()


def test_charts_equal_their_queries(spark, folder):
    trend = {r.month: r.total_revenue for r in revenue.monthly_trend(spark, folder).collect()}
    chart = reports.chart_revenue_trend(spark, folder).orderBy("position").collect()
    assert [r.month for r in chart] == sorted(trend) and all(r.total_revenue == trend[r.month] for r in chart)
    top = {r.product: r.total_revenue for r in revenue.top_products(spark, folder).collect()}
    bars = reports.chart_top_products(spark, folder).orderBy("position").collect()
    assert {r.product for r in bars} == set(top)
    assert [r.total_revenue for r in bars] == sorted(top.values())
    seg = {r.region: r.revenue_share_pct for r in revenue.segment_analysis(spark, folder).collect()}
    pie = reports.chart_segment_share(spark, folder).collect()
    assert {r.region: r.revenue_share_pct for r in pie} == seg
    assert {r.title for r in pie} == {"Revenue by Region"}
    assert [r.chart for r in reports.chart_selection(spark, folder).orderBy("position").collect()] == \
        ["revenue_trend", "growth_rates", "top_products", "segment_region", "segment_channel"]
