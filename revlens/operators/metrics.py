"""Headline figures, product breakdowns and audits over a revenue table.

Every function takes a revenue ``DataFrame`` plus :class:`RevenueRoles` and returns
a lazy ``DataFrame``; only the exact median runs Spark jobs while planning.
Aggregations are single ``groupBy``/``agg`` calls, so Spark combines partial
results on the map side before shuffling and a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.labels import period_label, round_money
from revlens.functions.measures import mean_or_null, revenue_measures, truncated_units
from revlens.operators.median import approx_median, exact_median
from revlens.operators.ranking import ranked
from revlens.operators.roles import RevenueRoles, revenue_view


def headline_aggs() -> list:
    """The aggregates of the headline figures over a revenue view."""
    total = F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0))
    return [
        total.alias("total_revenue"),
        truncated_units(F.sum("_qty")).alias("total_units"),
        mean_or_null(F.sum("_rev"), F.count("_rev")).alias("avg_order_value"),
        F.count("_rev").alias("num_transactions"),
        F.stddev_samp("_rev").cast("double").alias("revenue_std"),
        F.min("_d").alias("period_start"),
        F.max("_d").alias("period_end"),
    ]


def headline(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """One row: total revenue, units, mean, count, deviation and period bounds.

    Revenue statistics skip null and NaN revenue; units and the period use every
    row, so a row without revenue still counts its units and dates.
    """
    roles = roles.resolve(df)
    return revenue_view(df, roles).agg(*headline_aggs())


def headline_by(df: DataFrame, roles: RevenueRoles, key: str) -> DataFrame:
    """The headline figures per value of the column ``key``."""
    roles = roles.resolve(df)
    return revenue_view(df, roles, key).groupBy(key).agg(*headline_aggs())


def median_order_value(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """One row: the exact median revenue per line, null without valid revenue."""
    roles = roles.resolve(df)
    return exact_median(revenue_view(df, roles), "_rev", out="median_order_value")


def approx_median_order_value(df: DataFrame, roles: RevenueRoles, accuracy: int = 10000) -> DataFrame:
    """One row: a revenue value ranked within ``n / accuracy`` of the middle, and ``n``."""
    roles = roles.resolve(df)
    return approx_median(revenue_view(df, roles), "_rev", accuracy)


def summary(df: DataFrame, roles: RevenueRoles, figures: DataFrame | None = None) -> DataFrame:
    """The report's seven-field summary: money rounded to cents, period as text.

    ``figures`` are the table's headline figures, if they are already at hand.
    """
    h = headline(df, roles) if figures is None else figures
    med = median_order_value(df, roles).scalar()
    return h.select(
        round_money(F.col("total_revenue")).alias("total_revenue"),
        F.col("total_units"),
        round_money(F.col("avg_order_value")).alias("avg_order_value"),
        round_money(med).alias("median_order_value"),
        F.col("num_transactions"),
        round_money(F.col("revenue_std")).alias("revenue_std"),
        period_label(F.col("period_start"), F.col("period_end")).alias("period"),
    )


def summary_by_year(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Headline statistics with the exact median per calendar year of dated rows."""
    roles = roles.resolve(df)
    dated = df.where(F.col(roles.date).isNotNull()).withColumn("year", F.year(roles.date))
    view = revenue_view(dated, roles, "year")
    figures = view.groupBy("year").agg(*headline_aggs()[:5])
    medians = exact_median(view, "_rev", ["year"], out="median_order_value")
    return figures.join(medians, "year", "left").select(
        F.col("year").cast("int").alias("year"), "total_revenue", "num_transactions", "avg_order_value",
        "median_order_value", "revenue_std", "total_units")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows (all of them) and of columns."""
    return df.agg(F.count(F.lit(1)).alias("num_rows")) \
        .withColumn("num_columns", F.lit(len(df.columns)).cast("int"))


def valid_revenue(df: DataFrame, roles: RevenueRoles, id_col: str) -> DataFrame:
    """The rows that enter revenue statistics: ``id_col`` and revenue, NaN and null left out."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, id_col)
    return view.where(F.col("_rev").isNotNull()).select(id_col, F.col("_rev").cast("double").alias("revenue"))


def product_revenue(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Revenue, order count and mean per product text as stored; null products left out."""
    roles = roles.resolve(df)
    if roles.product is None:
        return df.sparkSession.createDataFrame(
            [], "product string, total_revenue double, num_orders bigint, avg_revenue double")
    view = revenue_view(df, roles, roles.product).where(F.col(roles.product).isNotNull())
    return view.groupBy(roles.product).agg(*revenue_measures(F.col("_rev")))


def top_products(df: DataFrame, roles: RevenueRoles, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products by revenue, ties by product ascending, with a 1-based rank.

    The limit runs as a distributed top-k (each task keeps ``top_n`` rows), and
    only those rows are ranked.
    """
    roles = roles.resolve(df)
    return best_products(product_revenue(df, roles), roles.product or "product", top_n)


def best_products(prod: DataFrame, key: str, top_n: int) -> DataFrame:
    """The ``top_n`` rows of product totals by revenue, with their rank."""
    if top_n < 0:
        raise ValueError("top_n must not be negative")
    top = prod.orderBy(F.desc("total_revenue"), F.asc(key)).limit(top_n)
    w = Window.orderBy(F.desc("total_revenue"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *prod.columns)


def product_monthly_revenue(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Revenue and orders per product and calendar month (last day); empty months absent."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, roles.product).where(F.col(roles.product).isNotNull() & F.col("_m").isNotNull())
    return view.groupBy(roles.product, F.last_day("_m").alias("month")).agg(*revenue_measures(F.col("_rev")))


def top_products_by_segment(df: DataFrame, roles: RevenueRoles, segment: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` products within each segment value, ranked by revenue then product."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, segment, roles.product) \
        .where(F.col(segment).isNotNull() & F.col(roles.product).isNotNull())
    per = view.groupBy(segment, roles.product).agg(*revenue_measures(F.col("_rev")))
    out = ranked(per, [F.desc("total_revenue"), F.asc(roles.product)], [segment]).where(F.col("rank") <= top_n)
    return out.select(segment, "rank", roles.product, "total_revenue", "num_orders", "avg_revenue")


def null_key_losses(df: DataFrame, roles: RevenueRoles, segments: list[str]) -> DataFrame:
    """Rows and valid revenue each breakdown leaves out because its key is null.

    One scan computes every breakdown; ``month`` stands for the date role.
    """
    roles = roles.resolve(df)
    keys = ([("product", roles.product)] if roles.product else []) + [(s, s) for s in segments] + \
        [("month", roles.date)]
    view = revenue_view(df, roles, *[c for _, c in keys if c not in ("_d",)])
    aggs = []
    for name, c in keys:
        miss = F.col(c).isNull()
        aggs += [F.count(F.when(miss, 1)).alias(f"{name}__rows"),
                 F.coalesce(F.sum(F.when(miss, F.col("_rev"))).cast("double"), F.lit(0.0)).alias(f"{name}__rev")]
    wide = view.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}__rows`, `{n}__rev`" for n, _ in keys)
    return wide.selectExpr(f"stack({len(keys)}, {stack}) as (breakdown, rows_left_out, revenue_left_out)")


def duplicate_rows_audit(df: DataFrame, roles: RevenueRoles, id_col: str) -> DataFrame:
    """Per id that occurs more than once: copies, distinct row versions, revenue spread.

    Versions compare every column with null equal to null and NaN equal to NaN
    (Spark's grouping semantics). Repeated ids are found first from the id
    column alone (map-side combined, so a key with many copies stays cheap);
    only the rows of those ids are shuffled with all their columns.
    """
    roles = roles.resolve(df)
    rev = F.nanvl(F.col(roles.revenue).cast("double"), F.lit(None).cast("double"))
    repeated = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(id_col)
    rows = df.join(repeated, id_col, "left_semi")
    versions = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy(id_col).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("distinct_versions"),
        (F.max(rev) - F.min(rev)).alias("revenue_spread"),
    )


def late_rows_by_month(df: DataFrame, roles: RevenueRoles, loaded_col: str, grace_days: int = 30) -> DataFrame:
    """Per month of dated rows: rows loaded after month end plus grace, and their revenue share."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, loaded_col).where(F.col("_m").isNotNull())
    closes = F.timestamp_add("DAY", F.lit(1 + grace_days), F.last_day("_m").cast("timestamp_ntz"))
    late = F.col(loaded_col).cast("timestamp_ntz") >= closes
    per = view.groupBy(F.last_day("_m").alias("month")).agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_rev"))).cast("double"), F.lit(0.0)).alias("late_revenue"),
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
    )
    share = F.when(F.col("total_revenue") != 0, F.col("late_revenue") / F.col("total_revenue") * 100)
    return per.withColumn("late_share_pct", share.cast("double"))
