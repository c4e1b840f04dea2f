"""Named reports over the typed ``transactions`` table of a table folder.

Each function takes a ``SparkSession`` and the folder holding the tables and
returns a lazy ``DataFrame`` with the report's columns. They compose the
operators in :mod:`revlens.operators` with the transactions roles: revenue,
quantity, ``txn_date`` as the date and ``product``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.labels import money_label, month_short, month_text, percent_label
from revlens.operators import cube, drivers, forecast, metrics, segments, trends
from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.sources.staging import scratch_folder
from revlens.tables import read_table

REGION = "region"
CHANNEL = "channel"
TOP_N = 10
LATE_GRACE_DAYS = 30


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transactions")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of valid revenue over every line; 0.0 when there is none."""
    return metrics.headline(transactions(spark, folder), ROLES).select("total_revenue")


def total_units(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of valid quantity over every line, truncated toward zero."""
    return metrics.headline(transactions(spark, folder), ROLES).select("total_units")


def avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean valid revenue per line."""
    return metrics.headline(transactions(spark, folder), ROLES).select("avg_order_value")


def num_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines with valid revenue."""
    return metrics.headline(transactions(spark, folder), ROLES).select("num_transactions")


def revenue_std(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of valid revenue."""
    return metrics.headline(transactions(spark, folder), ROLES).select("revenue_std")


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale date over all dated lines."""
    return metrics.headline(transactions(spark, folder), ROLES).select("period_start", "period_end")


def median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median revenue per line, computed without gathering the column."""
    return metrics.median_order_value(transactions(spark, folder), ROLES)


def approx_median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Median revenue within a 0.0001 rank error in one sketch pass, plus the exact count."""
    return metrics.approx_median_order_value(transactions(spark, folder), ROLES)


def revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The report summary: rounded money figures, units, count and period text."""
    return metrics.summary(transactions(spark, folder), ROLES)


def valid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's id and revenue where revenue is neither null nor NaN."""
    return metrics.valid_revenue(transactions(spark, folder), ROLES, "txn_id")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the transactions table."""
    return metrics.table_shape(transactions(spark, folder))


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, order count and mean per product as stored."""
    return metrics.product_revenue(transactions(spark, folder), ROLES)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue products with their rank."""
    return metrics.top_products(transactions(spark, folder), ROLES, TOP_N)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Measures per calendar month that has dated lines."""
    return trends.monthly_revenue(transactions(spark, folder), ROLES)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free monthly series from the first to the last sale month."""
    return trends.monthly_trend(transactions(spark, folder), ROLES)


def mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-free monthly series with month-over-month growth and running revenue."""
    return trends.mom_growth(transactions(spark, folder), ROLES)


def cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue total per month of the gap-free series."""
    return mom_growth(spark, folder).select("month", "cumulative_revenue")


def segment_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Region breakdown with mean, deviation, share and rank."""
    return segments.segment_analysis(transactions(spark, folder), REGION, ROLES)


def multi_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Independent region and channel breakdowns from one scan."""
    return segments.multi_segment(transactions(spark, folder), [REGION, CHANNEL], ROLES)


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's percentage of channel revenue."""
    return segments.revenue_share(transactions(spark, folder), CHANNEL, ROLES)


def segment_order(spark: SparkSession, folder: str) -> DataFrame:
    """All channels ranked by revenue."""
    return segments.segment_order(transactions(spark, folder), CHANNEL, ROLES)


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Long and short text labels for each month of the gap-free series."""
    trend = monthly_trend(spark, folder)
    return trend.select("month", month_text(F.col("month")).alias("month_text"),
                        month_short(F.col("month")).alias("month_short"))


def money_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-dollar and cent labels for each month's revenue."""
    trend = monthly_trend(spark, folder)
    return trend.select("month", money_label(F.col("total_revenue"), 0).alias("whole_label"),
                        money_label(F.col("total_revenue"), 2).alias("cents_label"))


def percent_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One-decimal percentage text of each region's revenue share."""
    seg = segment_analysis(spark, folder)
    return seg.select(REGION, percent_label(F.col("revenue_share_pct")).alias("share_label"))


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue that the product, region, channel and month breakdowns leave out."""
    return metrics.null_key_losses(transactions(spark, folder), ROLES, [REGION, CHANNEL])


def summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures per source upload."""
    per = metrics.headline_by(transactions(spark, folder), ROLES, "file_id")
    return per.select("file_id", "total_revenue", "num_transactions", "total_units", "period_start", "period_end")


def summary_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Headline statistics with the exact median per calendar year."""
    return metrics.summary_by_year(transactions(spark, folder), ROLES)


def monthly_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free monthly series per region over the region's own month range."""
    return trends.monthly_trend_by(transactions(spark, folder), ROLES, REGION)


def mom_growth_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Growth and running revenue within each region's gap-free series."""
    grown = trends.with_growth(monthly_trend_by_region(spark, folder), [REGION])
    return grown.select(REGION, "month", "total_revenue", "mom_growth_pct", "cumulative_revenue")


def top_products_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue products within each region."""
    return metrics.top_products_by_segment(transactions(spark, folder), ROLES, REGION, TOP_N)


def channel_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of revenue within every calendar month."""
    return trends.segment_share_by_month(transactions(spark, folder), ROLES, CHANNEL)


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per product per calendar month."""
    return metrics.product_monthly_revenue(transactions(spark, folder), ROLES)


def region_channel_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and shares for each region and channel combination."""
    return segments.combination_breakdown(transactions(spark, folder), [REGION, CHANNEL], ROLES)


def late_rows_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the lines and revenue that arrived after the books would close."""
    return metrics.late_rows_by_month(transactions(spark, folder), ROLES, "loaded_at", LATE_GRACE_DAYS)


def incremental_monthly_upsert(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Merge the sale rows by load day into a stored monthly table and return it.

    A new stored table is made below the shared checkpoint folder unless one is
    named; naming an existing one merges only the days it does not hold yet.
    """
    from revlens.operators.upsert import MONTHLY_COLUMNS, MonthlyUpsert
    from revlens.sources.staging import scratch_folder
    job = MonthlyUpsert(table_path or scratch_folder(spark, "monthly_upsert"), ROLES)
    job.merge(transactions(spark, folder))
    cur = job.current(spark)
    if cur is None:
        return spark.createDataFrame([], "month date, total_revenue double, num_orders bigint, "
                                         "last_loaded_at timestamp_ntz")
    return cur.select(*MONTHLY_COLUMNS)


def duplicate_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated line ids with their copies, distinct versions and revenue spread."""
    return metrics.duplicate_rows_audit(transactions(spark, folder), ROLES, "txn_id")


def revenue_cube(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Revenue for each subset of month, region, channel and product, stored in ``output`` for drill-down."""
    target = output or scratch_folder(spark, "revenue_cube")
    cube.revenue_cube(transactions(spark, folder), ROLES, ["region", "channel", "product"]).write.parquet(target)
    return spark.read.parquet(target)


def growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue change by product, split into units sold and price."""
    return drivers.growth_drivers(transactions(spark, folder), ROLES)


def revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per region for the coming year, and what the same rule gave for the last one."""
    return forecast.revenue_forecast(transactions(spark, folder), ROLES, REGION)
