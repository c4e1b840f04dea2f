"""Chart datasets, chart selection, labels and the JSON report."""

from __future__ import annotations

import glob
import json
import math

from pyspark.sql import functions as F

from revlens import RevenueRoles
from revlens.functions.labels import chart_title, money_label, percent_label
from revlens.operators import report
from revlens.sources.report_sink import write_report

ROLES = RevenueRoles()


def test_labels(spark):
    df = spark.createDataFrame([(12345.678,), (-1200.0,), (0.125,), (None,), (math.inf,)], "x double")
    got = [(r.w, r.c, r.p) for r in df.select(money_label(F.col("x"), 0).alias("w"), money_label(F.col("x"), 2).alias("c"),
                                              percent_label(F.col("x")).alias("p")).collect()]
    assert got[0] == ("$12,346", "$12,345.68", "12345.7%")
    assert got[1] == ("$-1,200", "$-1,200.00", "-1200.0%")
    assert got[2][2] in ("0.1%", "0.2%")
    assert got[3] == (None, None, None)
    assert got[4][2] == "inf%"
    assert chart_title("revenue_region") == "Revenue by Revenue Region"


def test_chart_datasets(spring_rows, edge_rows):
    trend = report.revenue_trend_chart(spring_rows, ROLES).orderBy("position").collect()
    assert [(r.position, r.axis_label) for r in trend] == [(1, "$106"), (2, "$341")]
    bars = report.top_products_chart(edge_rows, ROLES).orderBy("position").collect()
    assert [r.product for r in bars] == ["E", "D", "C", "B", "A"]
    growth = report.growth_chart(edge_rows, ROLES).collect()
    assert [(r.month_short, r.direction) for r in growth] == [
        ("2025-02", "down"), ("2025-04", "up"), ("2025-05", "up"), ("2025-06", "down")]
    pie = report.segment_share_chart(spring_rows, "region", ROLES).collect()
    assert {r.slice_label for r in pie} == {"22.4%", "77.6%"} and pie[0].title == "Revenue by Region"


def test_chart_selection(spark, spring_rows):
    got = [r.chart for r in report.chart_selection(spring_rows, ROLES, ["region", "store", "region"]).orderBy("position").collect()]
    assert got == ["revenue_trend", "growth_rates", "top_products", "segment_region", "segment_region"]
    bare = spark.createDataFrame([(1.0,)], "revenue double")
    assert report.chart_selection(bare, ROLES, ["region"]).count() == 0


def test_report_and_strict_json(spark, edge_rows, scratch):
    doc = report.analysis_report(edge_rows, ROLES, ["region"])
    row = doc.first()
    assert row.summary.total_revenue == 350.0 and row.summary.period == "2025-01-10 to 2025-06-15"
    assert [p.product for p in row.top_products] == ["A", "B", "C", "D", "E"]
    assert [m.month for m in row.monthly_trend][:2] == ["2025-01-31", "2025-02-28"]
    assert [s.region for s in row.segment_region] == ["North", "South", "West"]
    path = write_report(doc.withColumn("charts", F.array(F.lit("revenue_trend"))), scratch + "/out")
    path = write_report(doc.withColumn("charts", F.array(F.lit("revenue_trend"))), scratch + "/out")
    files = glob.glob(path + "/*.json")
    assert len(files) == 1

    def no_constants(c):
        raise ValueError(c)
    parsed = json.loads(open(files[0]).read(), parse_constant=no_constants)
    assert set(parsed) == {"summary", "top_products", "monthly_trend", "segment_region", "charts"}
    assert parsed["top_products"][4]["avg_revenue"] is None


def test_report_nulls_infinite_values(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", -10.0)], "region string, revenue double")
    row = report.analysis_report(df, ROLES, ["region"]).first()
    assert [s.revenue_share_pct for s in row.segment_region] == [None, None]
    assert row.top_products == [] and row.monthly_trend == []
