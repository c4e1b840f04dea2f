"""What moved revenue from one month to the next: units sold or price, product by product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize

SMALLEST_EFFECT = 0.00001


def growth_drivers(df: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Per product and month: revenue and units beside those of the month before, and what explains the change.

    The volume effect values the change in units at the old price; the price effect is the rest of the
    change. Without units above 0 in both months there is no price to compare, and all counts as volume.
    Only rows with a product, a date and valid units and revenue take part. A product has a row in
    each month in which it or the month before had such rows; the table's first month has none.

    After the sums per product and month, each sum is sent to its own month and to the next, so that
    neighbouring months meet in one more aggregation, without a window over a product's history.
    """
    roles = roles.resolve(df)
    view = revenue_view(df, roles, roles.product).where(
        F.col(roles.product).isNotNull() & F.col("_m").isNotNull() & F.col("_rev").isNotNull() & F.col("_qty").isNotNull())
    sums = materialize(view.groupBy(F.col(roles.product).alias("product"), "_m").agg(
        F.sum("_rev").cast("double").alias("rev"), F.sum("_qty").alias("qty")), "product_months")
    first, last = (F.lit(day).cast("date") for day in sums.agg(F.min("_m"), F.max("_m")).first())

    zero = F.lit(0.0)
    own = F.struct(F.col("_m").alias("m"), F.col("rev").alias("rev"), F.col("qty").alias("qty"), zero.alias("rev0"), zero.alias("qty0"))
    following = F.struct(F.add_months("_m", 1).alias("m"), zero.alias("rev"), zero.alias("qty"), F.col("rev").alias("rev0"), F.col("qty").alias("qty0"))
    both = sums.select("product", F.explode(F.array(own, following)).alias("x")).select("product", "x.*") \
        .where((F.col("m") > first) & (F.col("m") <= last))
    paired = both.groupBy("product", F.last_day("m").alias("month")).agg(
        F.sum("rev").alias("revenue"), F.sum("rev0").alias("previous_revenue"), F.sum("qty").alias("units"), F.sum("qty0").alias("previous_units"))

    priced = (F.col("units") > 0) & (F.col("previous_units") > 0)
    at_old_price = F.try_divide("previous_revenue", "previous_units") * F.col("units")

    def effect(value):
        return F.when(F.abs(value) < SMALLEST_EFFECT, zero).otherwise(value)

    return paired.select(
        "*", effect(F.when(priced, at_old_price).otherwise(F.col("revenue")) - F.col("previous_revenue")).alias("volume_effect"),
        effect(F.when(priced, F.col("revenue") - at_old_price).otherwise(zero)).alias("price_effect"))
