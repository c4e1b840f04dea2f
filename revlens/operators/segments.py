"""Revenue breakdowns by segment columns, with shares and ranks.

A breakdown has one row per distinct non-null value as stored. Its share
denominator is the sum over the breakdown's own rows, so rows with a null key
are outside both numerator and denominator. Several breakdowns are computed in
one scan with grouping sets; nulls are dropped per set after aggregating, so a
row with a null region still counts under its channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.measures import revenue_measures
from revlens.operators.ranking import ranked, share_of_total
from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize

SEGMENT_MEASURES = ["total_revenue", "num_orders", "avg_order_value", "revenue_std", "revenue_share_pct"]


def _measures():
    return revenue_measures(F.col("_rev"), mean_name="avg_order_value", with_std=True)


def share_and_rank(per: DataFrame, value_col: str, within: list[str]) -> DataFrame:
    """Share of the breakdown total and rank by revenue (ties by value), per ``within`` group."""
    # Ranking stores the breakdown, so the shares do not aggregate the source again.
    return share_of_total(ranked(per, [F.desc("total_revenue"), F.asc(value_col)], within), "total_revenue", within)


def _segment_totals(df: DataFrame, segment: str, roles: RevenueRoles) -> DataFrame:
    roles = roles.resolve(df)
    if segment not in df.columns:
        raise ValueError(f"Segment column '{segment}' not found in data.")
    view = revenue_view(df, roles, segment).where(F.col(segment).isNotNull())
    return view.groupBy(segment).agg(*_measures())


def segment_analysis(df: DataFrame, segment: str, roles: RevenueRoles) -> DataFrame:
    """Sum, count, mean, sample deviation, share and rank per value of ``segment``."""
    return share_and_rank(_segment_totals(df, segment, roles), segment, []).select("rank", segment, *SEGMENT_MEASURES)


def breakdown_totals(df: DataFrame, segments: list[str], roles: RevenueRoles) -> DataFrame:
    """Measures per (segment column, value) for several columns in one scan (grouping sets).

    Unknown columns are skipped; rows whose value is null are dropped per column
    after aggregating.
    """
    roles = roles.resolve(df)
    segs = list(dict.fromkeys(s for s in segments if s in df.columns))
    if not segs:
        return df.sparkSession.createDataFrame(
            [], "segment string, value string, total_revenue double, num_orders bigint, "
                "avg_order_value double, revenue_std double")
    view = revenue_view(df, roles, *segs)
    grouped = view.groupingSets([[F.col(s)] for s in segs], *[F.col(s) for s in segs]) \
        .agg(*_measures(), *[F.grouping(s).alias(f"_g_{i}") for i, s in enumerate(segs)])
    seg_name = F.lit(None).cast("string")
    seg_value = F.lit(None).cast("string")
    for i, s in reversed(list(enumerate(segs))):
        here = F.col(f"_g_{i}") == 0
        seg_name = F.when(here, F.lit(s)).otherwise(seg_name)
        seg_value = F.when(here, F.col(s).cast("string")).otherwise(seg_value)
    return grouped.select(seg_name.alias("segment"), seg_value.alias("value"),
                          "total_revenue", "num_orders", "avg_order_value", "revenue_std") \
        .where(F.col("value").isNotNull())


def multi_segment(df: DataFrame, segments: list[str], roles: RevenueRoles) -> DataFrame:
    """Independent breakdowns for each listed column, with share and rank per column.

    Output: segment (column name), value (text), rank within the segment, and
    the measures of :func:`segment_analysis`.
    """
    per = breakdown_totals(df, segments, roles)
    return share_and_rank(per, "value", ["segment"]).select("segment", "value", "rank", *SEGMENT_MEASURES)


def revenue_share(df: DataFrame, segment: str, roles: RevenueRoles) -> DataFrame:
    """Each value's revenue and its percentage of the breakdown's total."""
    totals = materialize(_segment_totals(df, segment, roles).select(segment, "total_revenue"), "segment_totals")
    return share_of_total(totals, "total_revenue")


def segment_order(df: DataFrame, segment: str, roles: RevenueRoles) -> DataFrame:
    """Every value of ``segment`` ranked by revenue, ties by value, with no limit."""
    return segment_analysis(df, segment, roles).select("rank", segment, "total_revenue")


def combination_breakdown(df: DataFrame, segments: list[str], roles: RevenueRoles) -> DataFrame:
    """Measures and share for each present combination of the segment columns."""
    roles = roles.resolve(df)
    view = revenue_view(df, roles, *segments)
    for s in segments:
        view = view.where(F.col(s).isNotNull())
    per = materialize(view.groupBy(*segments).agg(*_measures()), "segment_totals")
    return share_of_total(per, "total_revenue").select(*segments, *SEGMENT_MEASURES)
