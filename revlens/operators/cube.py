"""Revenue at every level of several columns from one pass over the sale lines.

The lines are first added up for each combination of all levels. Every coarser level is then
worked out from these sums, so the 2^n subsets of n levels cost work on the sums, not on the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize


def _deviation(n: Column, squares: Column, low: Column, high: Column) -> Column:
    """Sample deviation from the sum of squared distances to the mean; exactly 0 if all values are equal."""
    return F.when(n < 2, F.lit(None).cast("double")).when(low == high, F.lit(0.0)).otherwise(F.sqrt(F.greatest(squares, F.lit(0.0)) / (n - 1)))


def revenue_cube(df: DataFrame, roles: RevenueRoles, levels: list[str]) -> DataFrame:
    """``month``, ``levels``, ``total_revenue``, ``num_orders`` and ``revenue_std`` for each subset of month and ``levels``.

    A level outside the subset is null. Rows with a null in a level of the subset are left out of that subset,
    so a null always means all values. The grand total is there even without rows.
    """
    roles = roles.resolve(df)
    keys = ["month", *levels]
    value = F.col("_rev").cast("double")
    view = revenue_view(df, roles, *levels).withColumn("month", F.last_day("_m"))
    sums = materialize(view.groupBy(*keys).agg(
        F.count("_rev").alias("n"), F.sum(value).alias("total"), (F.var_pop(value) * F.count("_rev")).alias("squares"),
        F.min(value).alias("low"), F.max(value).alias("high")), "revenue_by_all_levels")
    measures = [F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_revenue"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("num_orders"),
                F.min("low").alias("_low"), F.max("high").alias("_high")]
    given = sums.cube(*keys).agg(*measures, F.grouping_id().alias("_all"))
    for i, k in enumerate(reversed(keys)):  # a null that isn't "all" is a missing value
        given = given.where((F.col("_all").bitwiseAND(1 << i) != 0) | F.col(k).isNotNull())
    given = given.where(F.col("_all") < 2 ** len(keys) - 1).drop("_all")
    groups = materialize(given.unionByName(sums.agg(*measures), allowMissingColumns=True), "revenue_cube_totals")
    # Distances to a group's mean: within each sum, and from each sum's mean to the group's.
    spread = sums.where("n > 0")
    for k in keys:
        spread = spread.withColumn(k, F.explode(F.when(F.col(k).isNull(), F.array(F.col(k))).otherwise(F.array(F.col(k), F.lit(None)))))
    means = groups.where("num_orders > 1").select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("total_revenue") / F.col("num_orders")).alias("mean"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    squares = spread.join(means, same).groupBy(*[f"_{k}" for k in keys]).agg(
        F.sum(F.col("squares") + F.col("n") * F.pow(F.col("total") / F.col("n") - F.col("mean"), F.lit(2.0))).alias("squares"))
    out = groups.join(squares, same, "left")
    return out.select(*keys, "total_revenue", "num_orders", _deviation(F.col("num_orders"), F.col("squares"), F.col("_low"), F.col("_high")).alias("revenue_std"))
