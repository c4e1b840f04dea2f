"""Finding amounts that are out of line, and bringing the spellings of a name together."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revlens.operators.median import exact_median
from revlens.operators.roles import RevenueRoles, revenue_value
from revlens.sources.staging import materialize


def revenue_outliers(df: DataFrame, roles: RevenueRoles, id_col: str, factor: float = 100) -> DataFrame:
    """Rows whose revenue is more than ``factor`` times the typical size for their product.

    ``typical_revenue`` is the exact median size of the product's revenue other than 0. Refunds
    count by their size; rows without a product or valid revenue are never reported.
    """
    roles = roles.resolve(df)
    size = F.abs(revenue_value(df, roles).cast("double"))
    rows = df.select(id_col, roles.product, roles.revenue, size.alias("_size")).where((F.col("_size") > 0) & F.col(roles.product).isNotNull())
    typical = exact_median(rows, "_size", [roles.product], out="typical_revenue")
    return rows.join(typical, roles.product).where(F.col("_size") > factor * F.col("typical_revenue")) \
        .select(id_col, roles.product, roles.revenue, "typical_revenue")


@F.pandas_udf(StringType())
def name_key(values: pd.Series) -> pd.Series:
    """What all spellings of a name share: composed characters, no outer white space, lower case."""
    return values.map(lambda v: unicodedata.normalize("NFC", v).strip().lower())


def unified_names(df: DataFrame, roles: RevenueRoles, segments: list[str]) -> DataFrame:
    """Every stored value of the ``segments`` columns with the most frequent spelling of its name.

    Returns ``segment``, ``value``, ``unified`` (ties go to the smallest spelling), ``num_rows`` of
    the value and ``unified_revenue`` of all spellings. Rows are counted per value first, so names
    are compared once for each distinct value.
    """
    roles = roles.resolve(df)
    long = df.select(revenue_value(df, roles).alias("_rev"), *[F.col(s).cast("string").alias(s) for s in segments]) \
        .unpivot("_rev", segments, "segment", "value").where(F.col("value").isNotNull())
    counted = long.groupBy("segment", "value").agg(F.count(F.lit(1)).alias("num_rows"), F.sum("_rev").cast("double").alias("_sum"))
    values = materialize(counted.withColumn("_name", name_key("value")), "name_spellings")
    names = values.groupBy("segment", "_name").agg(
        F.min(F.struct((-F.col("num_rows")).alias("n"), "value"))["value"].alias("unified"),
        F.coalesce(F.sum("_sum"), F.lit(0.0)).alias("unified_revenue"))
    return values.join(names, ["segment", "_name"]).select("segment", "value", "unified", "num_rows", "unified_revenue")


def with_unified_names(df: DataFrame, names: DataFrame, segments: list[str]) -> DataFrame:
    """``df`` with the values of ``segments`` replaced by their unified spelling."""
    out = df
    for segment in segments:
        changed = names.where((F.col("segment") == segment) & (F.col("value") != F.col("unified"))) \
            .select(F.col("value").alias("_value"), F.col("unified").alias("_unified"))
        out = out.join(changed, F.col(segment) == F.col("_value"), "left") \
            .withColumn(segment, F.coalesce("_unified", segment)).drop("_value", "_unified")
    return out.select(*df.columns)
