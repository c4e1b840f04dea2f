"""Monthly revenue, the gap-free monthly series, growth and running totals.

Months are labelled by their last day, and the whole of that day belongs to
the month. The gap-free series has one row for every calendar month from the
first to the last dated one, so growth always compares a month with the calendar
month before it. It holds one row per month (per segment), so the ordered windows
over it stay small however large the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.measures import double_null, ieee_divide, revenue_measures
from revlens.operators.ranking import share_of_total
from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize

TREND_COLUMNS = ["month", "total_revenue", "num_orders", "avg_revenue"]


def _monthly(view: DataFrame, keys: list[str]) -> DataFrame:
    return view.where(F.col("_m").isNotNull()).groupBy(*keys, "_m").agg(*revenue_measures(F.col("_rev")))


def monthly_revenue(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Revenue, valid-revenue count and mean per calendar month that has dated rows."""
    roles = roles.resolve(df)
    if roles.date is None:
        return _empty_trend(df)
    return _monthly(revenue_view(df, roles), []).select(F.last_day("_m").alias("month"), *TREND_COLUMNS[1:])


def _empty_trend(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    key_schema = "".join(f"`{k}` string, " for k in keys)
    return df.sparkSession.createDataFrame(
        [], f"{key_schema}month date, total_revenue double, num_orders bigint, avg_revenue double")


def gap_free(monthly: DataFrame, keys: list[str]) -> DataFrame:
    """Fill the months between each key's first and last month with zero revenue.

    Each month brings along the empty ones up to the next month with rows, so
    ``monthly`` is read once.
    """
    following = F.lead("_m").over(Window.partitionBy(*keys).orderBy("_m"))
    ahead = monthly.withColumn("_to", F.coalesce(F.add_months(following, -1), F.col("_m")))
    filled = ahead.select(*keys, "total_revenue", "num_orders", "avg_revenue",
                          F.posexplode(F.sequence("_m", "_to", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_month"))
    own = F.col("_gap") == 0
    return filled.select(
        *keys,
        F.last_day("_month").alias("month"),
        F.when(own, F.col("total_revenue")).otherwise(F.lit(0.0)).alias("total_revenue"),
        F.when(own, F.col("num_orders")).otherwise(F.lit(0).cast("bigint")).alias("num_orders"),
        F.when(own, F.col("avg_revenue")).alias("avg_revenue"),
    )


def monthly_trend(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Every calendar month from the first to the last dated row, gaps at 0.0 revenue."""
    roles = roles.resolve(df)
    if roles.date is None:
        return _empty_trend(df)
    return gap_free(_monthly(revenue_view(df, roles), []), [])


def monthly_trend_by(df: DataFrame, roles: RevenueRoles, segment: str) -> DataFrame:
    """The gap-free monthly series of each non-null segment value, over its own range."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, segment).where(F.col(segment).isNotNull())
    return gap_free(_monthly(view, [segment]), [segment])


def with_growth(trend: DataFrame, keys: list[str] | tuple[str, ...] = (),
                revenue_col: str = "total_revenue") -> DataFrame:
    """Add month-over-month growth in percent and the running revenue total.

    Growth is ``(current / previous - 1) * 100`` with IEEE division: a zero
    previous month gives +/-Infinity by the sign of the current one, or null if
    both are zero; the first month has null growth. A negative base is used as is.
    """
    keys = list(keys)
    if revenue_col not in trend.columns:
        return trend.limit(0)
    order = Window.partitionBy(*keys).orderBy("month") if keys else Window.orderBy("month")
    prev = F.lag(revenue_col).over(order)
    growth = F.when(prev.isNull(), double_null()).otherwise((ieee_divide(F.col(revenue_col), prev) - 1) * 100)
    running = F.sum(revenue_col).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return trend.withColumn("mom_growth_pct", growth).withColumn("cumulative_revenue", running.cast("double"))


def mom_growth(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """The gap-free monthly series with growth and running revenue."""
    return with_growth(monthly_trend(df, roles))


def segment_share_by_month(df: DataFrame, roles: RevenueRoles, segment: str) -> DataFrame:
    """Each segment value's share of revenue within each calendar month."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, segment).where(F.col("_m").isNotNull() & F.col(segment).isNotNull())
    per = view.groupBy(F.last_day("_m").alias("month"), segment).agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"))
    return share_of_total(materialize(per, "segment_months"), "total_revenue", ["month"])
