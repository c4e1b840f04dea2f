"""Chart-ready datasets and the nested analysis report of one revenue table.

Every chart is the table its plot needs, not a picture: plotting stays with
whatever front end draws it. The report gathers bounded sections (summary,
``top_n`` products, one row per month, one row per segment value) into one row
through scalar subqueries, so no section is joined against another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from revlens.functions.labels import chart_title, money_label, month_short, month_text, percent_label
from revlens.operators import metrics, segments, trends
from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize

GROWTH_CHART = "growth_rates"
TREND_CHART = "revenue_trend"
PRODUCTS_CHART = "top_products"


def _position(order: list[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def revenue_trend_chart(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Revenue per month of the gap-free series with a whole-dollar axis label."""
    trend = trends.monthly_trend(df, roles)
    return trend.select(_position([F.col("month")]).alias("position"), "month", "total_revenue",
                        money_label(F.col("total_revenue"), 0).alias("axis_label"))


def top_products_chart(df: DataFrame, roles: RevenueRoles, top_n: int = 10) -> DataFrame:
    """The top products as bars, smallest revenue first (ties by product descending)."""
    top = metrics.top_products(df, roles, top_n)
    product = roles.resolve(df).product or "product"
    return top.select(_position([F.col("total_revenue").asc(), F.col(product).desc()]).alias("position"),
                      product, "total_revenue", money_label(F.col("total_revenue"), 0).alias("axis_label"))


def segment_share_chart(df: DataFrame, segment: str, roles: RevenueRoles) -> DataFrame:
    """Pie slices per segment value with a one-decimal percentage label and a title."""
    seg = segments.segment_analysis(df, segment, roles)
    return seg.select(segment, "total_revenue", "revenue_share_pct",
                      percent_label(F.col("revenue_share_pct")).alias("slice_label"),
                      F.lit(chart_title(segment)).alias("title"))


def growth_chart(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Monthly growth bars where growth is defined, classed ``up`` (>= 0) or ``down``."""
    grown = trends.mom_growth(df, roles).where(F.col("mom_growth_pct").isNotNull())
    return grown.select(month_short(F.col("month")).alias("month_short"), "mom_growth_pct",
                        F.when(F.col("mom_growth_pct") >= 0, "up").otherwise("down").alias("direction"))


def chart_selection(df: DataFrame, roles: RevenueRoles, segment_cols: list[str]) -> DataFrame:
    """The charts that apply, in order: trend and growth when there are months,
    products when there are any, then one per listed segment that is a column."""
    roles = roles.resolve(df)
    spark = df.sparkSession
    has_months = F.lit(False) if roles.date is None else \
        df.where(F.col(roles.date).isNotNull()).select(F.lit(1)).limit(1).exists()
    has_products = F.lit(False) if roles.product is None else \
        df.where(F.col(roles.product).isNotNull()).select(F.lit(1)).limit(1).exists()
    charts = [(TREND_CHART, has_months), (GROWTH_CHART, has_months), (PRODUCTS_CHART, has_products)]
    charts += [(f"segment_{s}", F.lit(True)) for s in segment_cols if s in df.columns]
    if not charts:
        return spark.createDataFrame([], "position int, chart string")
    flags = spark.range(1).select(*[cond.alias(f"_f{i}") for i, (_, cond) in enumerate(charts)])
    rows = flags.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ord"), F.lit(name).alias("chart"), F.col(f"_f{i}").alias("applies"))
        for i, (name, _) in enumerate(charts)])).alias("c")).select("c.*")
    chosen = rows.where("applies")
    return chosen.select(_position([F.col("ord")]).alias("position"), "chart")


def finite(c: Column, dtype) -> Column:
    """A number with infinities and NaN replaced by null (JSON has neither)."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
    return c


def _finite_struct(df: DataFrame, drop: tuple[str, ...] = (), rename: dict[str, Column] | None = None) -> Column:
    rename = rename or {}
    fields = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        c = rename.get(f.name, finite(F.col(f.name), f.dataType))
        fields.append(c.alias(f.name))
    return F.struct(*fields)


def _section(df: DataFrame, order_col: str, drop: tuple[str, ...] = (),
             rename: dict[str, Column] | None = None) -> Column:
    """A result table as one sorted array of structs, as a scalar subquery."""
    item = _finite_struct(df, drop=(), rename=rename)
    arr = df.agg(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("_k"), item.alias("_v")))).alias("a"))
    keep = [f.name for f in df.schema.fields if f.name not in drop]
    out = arr.select(F.transform("a", lambda x: F.struct(*[x["_v"][k].alias(k) for k in keep])).alias("a"))
    return out.scalar()


def report_totals(df: DataFrame, roles: RevenueRoles, segment_cols: list[str]) -> DataFrame:
    """The headline figures in all, by month, by product and by each segment, from one pass over ``df``.

    ``section`` says which breakdown a row belongs to: ``all``, ``month``, ``product`` or a segment's number. Its
    value is in the column ``key_<section>``. Rows whose value is null belong to none.
    """
    keys = {"month": "_m"} | ({"product": roles.product} if roles.product else {}) | {str(i): s for i, s in enumerate(segment_cols)}
    view = revenue_view(df, roles, *dict.fromkeys(c for c in keys.values() if c != "_m"))
    view = view.select("_rev", "_qty", "_d", *[F.col(c).alias(f"key_{k}") for k, c in keys.items()])
    names = [f"key_{k}" for k in keys]
    totals = view.groupingSets([[], *[[F.col(n)] for n in names]], *[F.col(n) for n in names]) \
        .agg(*metrics.headline_aggs(), *[F.grouping(n).alias(f"_all_{n}") for n in names])
    section = F.lit("all")
    for k, n in zip(keys, names):
        section = F.when((F.col(f"_all_{n}") == 0) & F.col(n).isNotNull(), k).when(F.col(f"_all_{n}") == 0, F.lit(None)).otherwise(section)
    return totals.withColumn("section", section).where("section IS NOT NULL").drop(*[f"_all_{n}" for n in names])


def _segment_sections(totals: DataFrame, segment_cols: list[str]) -> dict[str, DataFrame]:
    """Each segment's values with share and rank; segments of one type are ranked together."""
    by_type: dict[str, list[int]] = {}
    for i in range(len(segment_cols)):
        by_type.setdefault(totals.schema[f"key_{i}"].dataType.simpleString(), []).append(i)
    found = {}
    for places in by_type.values():
        rows = totals.where(F.col("section").isin(*map(str, places))).select(
            "section", F.coalesce(*[F.col(f"key_{i}") for i in places]).alias("value"), "total_revenue",
            F.col("num_transactions").alias("num_orders"), "avg_order_value", "revenue_std")
        shares = segments.share_and_rank(rows, "value", ["section"])
        for i in places:
            found[segment_cols[i]] = shares.where(F.col("section") == str(i)).select("rank", F.col("value").alias(segment_cols[i]), *segments.SEGMENT_MEASURES)
    return found


def analysis_report(df: DataFrame, roles: RevenueRoles, segment_cols: list[str], top_n: int = 10) -> DataFrame:
    """One row: summary struct, top products, monthly trend and one array per segment.

    Sections keep the report's order (rank or month); empty sections are empty
    arrays, and non-finite numbers are nulls. Growth is not part of the report. All sections share
    one stored table of totals; only the median reads ``df`` again.
    """
    roles = roles.resolve(df)
    spark = df.sparkSession
    segs = [s for s in dict.fromkeys(segment_cols) if s in df.columns]
    totals = materialize(report_totals(df, roles, segs), "report_totals")
    none = F.lit(0).cast("bigint")
    figures = totals.where("section = 'all'").agg(  # a table without rows has no totals
        F.coalesce(F.max("total_revenue"), F.lit(0.0)).alias("total_revenue"), F.coalesce(F.max("total_units"), none).alias("total_units"),
        F.coalesce(F.max("num_transactions"), none).alias("num_transactions"),
        *[F.max(c).alias(c) for c in ("avg_order_value", "revenue_std", "period_start", "period_end")])
    summary = metrics.summary(df, roles, figures)
    measures = ["total_revenue", F.col("num_transactions").alias("num_orders"), F.col("avg_order_value").alias("avg_revenue")]
    by_month = totals.where("section = 'month'").select(F.col("key_month").alias("_m"), *measures)
    trend = trends.gap_free(by_month, []).withColumn("_ord", F.col("month"))
    if roles.product:
        top = metrics.best_products(totals.where("section = 'product'").select(F.col("key_product").alias(roles.product), *measures), roles.product, top_n)
    else:
        top = metrics.top_products(df, roles, top_n)
    cols = [
        summary.select(_finite_struct(summary).alias("s")).scalar().alias("summary"),
        _section(top, "rank", drop=("rank",)).alias("top_products"),
        _section(trend, "_ord", drop=("_ord",), rename={"month": month_text(F.col("month"))}).alias("monthly_trend"),
    ]
    ranked_segments = _segment_sections(totals, segs)
    cols += [_section(ranked_segments[s], "rank", drop=("rank",)).alias(f"segment_{s}") for s in segs]
    return spark.range(1).select(*cols)
