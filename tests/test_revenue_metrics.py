"""Headline figures, products, trends, growth and segments on hand-made tables."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest

from revlens import RevenueRoles
from revlens.operators import metrics, segments, trends

ROLES = RevenueRoles()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_headline_and_summary(spring_rows):
    h = one(metrics.headline(spring_rows, ROLES))
    assert (h.total_revenue, h.total_units, h.num_transactions, h.avg_order_value) == (446.5, 12, 5, 89.3)
    assert h.revenue_std == pytest.approx(statistics.stdev([60, 45.5, 40, 210, 91]))
    assert one(metrics.summary(spring_rows, ROLES)).asDict() == {
        "total_revenue": 446.5, "total_units": 12, "avg_order_value": 89.3, "median_order_value": 60.0,
        "num_transactions": 5, "revenue_std": 70.32, "period": "2024-03-03 to 2024-04-29"}
    even = one(metrics.median_order_value(spring_rows.where("revenue < 200"), ROLES))
    assert even.median_order_value == 52.75


def test_products_by_revenue(spring_rows):
    top = metrics.top_products(spring_rows, ROLES, 2).collect()
    assert [(r["rank"], r.product, r.total_revenue, r.num_orders, r.avg_revenue) for r in top] == [
        (1, "Rug", 210.0, 1, 210.0), (2, "Stool", 136.5, 2, 68.25)]


def test_months_and_growth(spring_rows):
    rows = trends.mom_growth(spring_rows, ROLES).orderBy("month").collect()
    assert [(r.month, r.total_revenue, r.cumulative_revenue) for r in rows] == [
        (dt.date(2024, 3, 31), 105.5, 105.5), (dt.date(2024, 4, 30), 341.0, 446.5)]
    assert rows[0].mom_growth_pct is None and rows[1].mom_growth_pct == pytest.approx((341 / 105.5 - 1) * 100)


def test_regions(spring_rows):
    rows = {r.region: r for r in segments.segment_analysis(spring_rows, "region", ROLES).collect()}
    assert [(k, rows[k]["rank"], rows[k].total_revenue) for k in ("West", "East")] == [("West", 1, 346.5), ("East", 2, 100.0)]
    assert rows["East"].revenue_std == pytest.approx(200 ** 0.5)
    assert rows["East"].revenue_share_pct == pytest.approx(100 / 4.465)


def test_missing_segment_column(spring_rows):
    with pytest.raises(ValueError, match="Segment column"):
        segments.segment_analysis(spring_rows, "shelf", ROLES)


def test_missing_revenue_column(spark):
    df = spark.createDataFrame([(1,)], "price long")
    with pytest.raises(ValueError, match="Missing required columns"):
        metrics.headline(df, ROLES)


def test_role_names_bind_in_cleaned_form(spring_rows):
    df = spring_rows.withColumnRenamed("revenue", "total_revenue")
    h = one(metrics.headline(df, RevenueRoles(revenue="Total Revenue ($)")))
    assert h.total_revenue == 446.5


def test_text_revenue_is_rejected(spark):
    df = spark.createDataFrame([("1",)], "revenue string")
    with pytest.raises(ValueError, match="not numeric"):
        metrics.headline(df, ROLES)


def test_edge_summary(edge_rows):
    h = one(metrics.headline(edge_rows, ROLES))
    assert (h.total_revenue, h.total_units, h.avg_order_value, h.num_transactions) == (350.0, 8, 70.0, 5)
    assert round(h.revenue_std, 2) == 32.60
    assert (h.period_start, h.period_end) == (dt.date(2025, 1, 10), dt.date(2025, 6, 15))
    assert one(metrics.median_order_value(edge_rows, ROLES)).median_order_value == 75.0


def test_edge_products_keep_revenue_less_product(edge_rows):
    rows = [(r.product, r.total_revenue, r.num_orders, r.avg_revenue)
            for r in metrics.top_products(edge_rows, ROLES, 10).collect()]
    assert rows == [("A", 100.0, 1, 100.0), ("B", 100.0, 1, 100.0), ("C", 75.0, 1, 75.0),
                    ("D", 25.0, 1, 25.0), ("E", 0.0, 0, None)]


def test_edge_trend_fills_gaps_and_growth_follows_ieee(edge_rows):
    rows = trends.mom_growth(edge_rows, ROLES).orderBy("month").collect()
    assert [r.total_revenue for r in rows] == [200.0, 0.0, 0.0, 50.0, 75.0, 0.0]
    assert [r.num_orders for r in rows] == [2, 0, 0, 1, 1, 0]
    g = [r.mom_growth_pct for r in rows]
    assert g[0] is None and g[1] == -100.0 and g[2] is None and g[3] == math.inf
    assert g[4] == pytest.approx(50.0) and g[5] == -100.0
    assert [r.cumulative_revenue for r in rows] == [200.0, 200.0, 200.0, 250.0, 325.0, 325.0]


def test_edge_segment_share_denominator_leaves_out_null_keys(edge_rows):
    rows = {r.region: r for r in segments.segment_analysis(edge_rows, "region", ROLES).collect()}
    assert set(rows) == {"North", "South", "West"}
    assert rows["North"].revenue_share_pct == pytest.approx(54.5455, abs=1e-4)
    assert rows["West"].revenue_share_pct == 0.0 and rows["West"].avg_order_value is None


def test_multi_segment_keeps_rows_with_other_null_keys(spark, edge_rows):
    df = edge_rows.withColumn("channel", edge_rows.product)
    rows = {(r.segment, r.value): r for r in segments.multi_segment(df, ["region", "channel", "missing"], ROLES).collect()}
    assert ("region", "North") in rows and ("channel", "C") in rows
    assert rows[("channel", "C")].total_revenue == 75.0
    assert sum(r.revenue_share_pct for k, r in rows.items() if k[0] == "channel") == pytest.approx(100.0)


def test_zero_denominator_share(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", -10.0), ("c", 0.0)], "region string, revenue double")
    rows = {r.region: r.revenue_share_pct for r in segments.segment_analysis(df, "region", ROLES).collect()}
    assert rows == {"a": math.inf, "b": -math.inf, "c": None}


def test_empty_and_all_null_dates(spark):
    empty = spark.createDataFrame([], "date timestamp_ntz, product string, quantity double, revenue double")
    h = one(metrics.headline(empty, ROLES))
    assert (h.total_revenue, h.total_units, h.num_transactions, h.avg_order_value) == (0.0, 0, 0, None)
    assert one(metrics.median_order_value(empty, ROLES)).median_order_value is None
    assert trends.monthly_trend(empty, ROLES).count() == 0
    nodates = spark.createDataFrame([(None, 5.0)], "date timestamp_ntz, revenue double")
    assert trends.monthly_trend(nodates, ROLES).count() == 0
    assert one(metrics.summary(nodates, ROLES)).period == "N/A to N/A"


def test_refunds_that_cancel_and_truncated_units(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1), -3.5, 40.0), (dt.datetime(2025, 3, 2), None, -40.0)],
                               "date timestamp_ntz, quantity double, revenue double")
    h = one(metrics.headline(df, ROLES))
    assert h.total_revenue == 0.0 and h.total_units == -3


def test_negative_top_n_is_rejected(spring_rows):
    with pytest.raises(ValueError):
        metrics.top_products(spring_rows, ROLES, -1)


def test_decimal_revenue(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("10.25"),), (Decimal("0.75"),)], "revenue decimal(18,2)")
    assert one(metrics.headline(df, ROLES)).total_revenue == 11.0


def test_ranks_over_many_partitions(spark):
    rows = [(f"k{i % 37}", float((i * 7919) % 101)) for i in range(600)] + [("k1", 50.0), ("tie", 0.0)]
    df = spark.createDataFrame(rows, "region string, revenue double")
    total = {}
    for k, v in rows:
        total[k] = total.get(k, 0) + v
    order = sorted(total, key=lambda k: (-total[k], k))
    assert {r.region: r["rank"] for r in segments.segment_analysis(df, "region", ROLES).collect()} == {k: i + 1 for i, k in enumerate(order)}
    multi = segments.multi_segment(df.withColumn("channel", df.region.substr(1, 2)), ["region", "channel"], ROLES)
    got = {}
    for r in multi.collect():
        got.setdefault(r.segment, []).append(r["rank"])
    assert {k: sorted(v) for k, v in got.items()} == {k: list(range(1, len(v) + 1)) for k, v in got.items()}


def test_late_rows_boundary_is_month_end_plus_grace(spark):
    schema = "date timestamp_ntz, revenue double, loaded_at timestamp_ntz"
    end = dt.datetime(2025, 1, 31, 23, 59, 59, 999999) + dt.timedelta(days=30)
    rows = [(dt.datetime(2025, 1, 31, 23, 59, 59), 10.0, end),
            (dt.datetime(2025, 1, 1), 30.0, end + dt.timedelta(microseconds=1)),
            (dt.datetime(2025, 1, 15), float("nan"), end + dt.timedelta(days=5)),
            (dt.datetime(2025, 2, 1), 0.0, dt.datetime(2025, 2, 2))]
    df = spark.createDataFrame(rows, schema)
    got = {r.month: (r.late_rows, r.late_revenue, r.total_revenue, r.late_share_pct)
           for r in metrics.late_rows_by_month(df, ROLES, "loaded_at", 30).collect()}
    assert got == {dt.date(2025, 1, 31): (2, 30.0, 40.0, 75.0), dt.date(2025, 2, 28): (0, 0.0, 0.0, None)}
