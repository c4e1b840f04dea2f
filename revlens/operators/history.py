"""Revenue under corrections, repeated uploads and late arrivals.

Sale lines are delivered more than once: a correction repeats a line's id, a
repeated upload repeats a whole file, and lines arrive months after their sale.
These operators tell what holds now and what held at an earlier month end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.measures import ieee_divide
from revlens.operators.roles import RevenueRoles, month_start, revenue_value, revenue_view
from revlens.operators.trends import monthly_revenue
from revlens.sources.staging import materialize


def latest_versions(df: DataFrame, roles: RevenueRoles, id_col: str, loaded_col: str) -> DataFrame:
    """The version of each line that holds, and ``repeated``: whether the line came more than once.

    The last loaded version holds; ties go to the greatest revenue (null and NaN lowest), then
    to the latest date. Versions are compared before the shuffle too, so a line repeated on a
    third of all rows moves as one row for each task.
    """
    roles = roles.resolve(df)
    date = F.col(roles.date) if roles.date else F.lit(None).cast("date")
    version = F.struct(F.col(loaded_col).alias("loaded"), revenue_value(df, roles).alias("rev"), date.alias("date"),
                       F.struct(*df.columns).alias("row"))
    found = df.groupBy(id_col).agg(F.max(version).alias("last"), F.count(F.lit(1)).alias("n"))
    return found.select("last.row.*", (F.col("n") > 1).alias("repeated"))


def corrected_revenue(df: DataFrame, latest: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Per month that has dated rows: revenue as delivered, and revenue and orders of the ``latest`` versions alone."""
    delivered = monthly_revenue(df, roles).select("month", F.col("total_revenue").alias("delivered_revenue"))
    corrected = monthly_revenue(latest, roles).select("month", "total_revenue", "num_orders")
    return delivered.join(corrected, "month", "left").select(
        "month", "delivered_revenue", F.coalesce("total_revenue", F.lit(0.0)).alias("corrected_revenue"),
        F.coalesce("num_orders", F.lit(0).cast("bigint")).alias("corrected_orders"))


def revenue_as_reported(df: DataFrame, roles: RevenueRoles, loaded_col: str) -> DataFrame:
    """Monthly revenue from the rows loaded by each past month end (``as_of``), without gaps.

    The table is read once, for the totals of each month of sale and month of loading. All
    later steps work on these totals.
    """
    roles = roles.resolve(df)
    view = revenue_view(df, roles, loaded_col).where(F.col("_m").isNotNull())
    loaded = materialize(view.groupBy("_m", F.trunc(loaded_col, "month").alias("_loaded")).agg(
        F.sum("_rev").cast("double").alias("_sum"), F.count("_rev").alias("_n")), "revenue_by_load_month")
    order = Window.partitionBy("_m").orderBy("_loaded")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("_loaded").over(order), -1), loaded.agg(F.max("_loaded")).scalar())
    known = loaded.select("_m", "_loaded", F.coalesce(F.sum("_sum").over(so_far), F.lit(0.0)).alias("total_revenue"),
                          F.sum("_n").over(so_far).alias("num_orders"), until.alias("_until"))
    spread = known.withColumn("_as_of", F.explode(F.sequence("_loaded", "_until", F.expr("INTERVAL 1 MONTH"))))
    return spread.select(F.last_day("_as_of").alias("as_of"), F.last_day("_m").alias("month"), "total_revenue", "num_orders")


def current_uploads(files: DataFrame) -> DataFrame:
    """For each path: the id of its last upload and how often it was uploaded."""
    return files.groupBy("path").agg(F.max(F.struct("uploaded_at", "file_id"))["file_id"].alias("current_file_id"),
                                     F.count(F.lit(1)).alias("uploads"))


def reupload_figures(lines: DataFrame, files: DataFrame, current: DataFrame, roles: RevenueRoles) -> DataFrame:
    """For each path: lines and revenue of the current upload, and the lines that it replaced."""
    roles = roles.resolve(lines)
    per_file = revenue_view(lines, roles, "file_id").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("_sum"))
    both = files.select("file_id", "path").join(per_file, "file_id", "left").join(current, "path")
    now = F.col("file_id") == F.col("current_file_id")
    none = F.lit(0).cast("bigint")
    return both.groupBy("path", "current_file_id", "uploads").agg(
        F.coalesce(F.sum(F.when(now, F.col("_lines"))), none).alias("stored_lines"),
        F.coalesce(F.sum(F.when(now, F.col("_sum"))), F.lit(0.0)).alias("stored_revenue"),
        F.coalesce(F.sum(F.when(~now, F.col("_lines"))), none).alias("replaced_lines"))


def refunds_by_month(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Per month that has dated rows: refunds (revenue below 0), gross revenue and the refunds' share of it.

    Without gross revenue the share is infinite if something was refunded, else null.
    """
    roles = roles.resolve(df)
    rows = df.select(revenue_value(df, roles).alias("_rev"), month_start(df, roles).alias("_m")).where(F.col("_m").isNotNull())
    refund, sale = F.col("_rev") < 0, F.col("_rev") > 0
    per = rows.groupBy(F.last_day("_m").alias("month")).agg(
        F.count(F.when(refund, 1)).alias("refund_lines"),
        F.coalesce(F.sum(F.when(refund, -F.col("_rev"))).cast("double"), F.lit(0.0)).alias("refunded_revenue"),
        F.coalesce(F.sum(F.when(sale, F.col("_rev"))).cast("double"), F.lit(0.0)).alias("gross_revenue"))
    return per.withColumn("refund_share_pct", ieee_divide(F.col("refunded_revenue"), F.col("gross_revenue")) * 100)
