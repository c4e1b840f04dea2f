"""Named chart datasets and reports over the typed ``transactions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import report
from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.plans.revenue import CHANNEL, REGION, TOP_N, transactions
from revlens.sources.report_sink import report_path_frame, write_report
from revlens.sources.staging import scratch_folder

REPORT_SEGMENTS = [REGION, CHANNEL]
CHART_SEGMENTS = [REGION, CHANNEL, "store"]


def chart_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month in month order, with axis labels."""
    return report.revenue_trend_chart(transactions(spark, folder), ROLES)


def chart_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top-ten product bars, smallest revenue first."""
    return report.top_products_chart(transactions(spark, folder), ROLES, TOP_N)


def chart_segment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue slices per region with percentage labels and title."""
    return report.segment_share_chart(transactions(spark, folder), REGION, ROLES)


def chart_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly growth bars classed up or down."""
    return report.growth_chart(transactions(spark, folder), ROLES)


def chart_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The chart datasets that apply to the table and the segment list region, channel, store."""
    return report.chart_selection(transactions(spark, folder), ROLES, CHART_SEGMENTS)


def analysis_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nested report: summary, top products, monthly trend, region and channel sections."""
    return report.analysis_report(transactions(spark, folder), ROLES, REPORT_SEGMENTS, TOP_N)


def report_json(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """Write the report plus its chart names as strict JSON; returns the written path."""
    tx = transactions(spark, folder)
    doc = report.analysis_report(tx, ROLES, REPORT_SEGMENTS, TOP_N)
    charts = report.chart_selection(tx, ROLES, REPORT_SEGMENTS) \
        .agg(F.array_sort(F.collect_list(F.struct("position", "chart"))).alias("c")) \
        .select(F.transform("c", lambda x: x["chart"]).alias("charts")).scalar()
    doc = doc.withColumn("charts", charts)
    path = write_report(doc, output_dir or scratch_folder(spark, "reports"))
    return report_path_frame(doc, path)
