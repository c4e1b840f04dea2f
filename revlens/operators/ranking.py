"""Positions of rows in a global order, without gathering the rows in one task.

A breakdown has as many rows as its key has values, which nothing bounds. Rows are
sorted inside range partitions and numbered there; a small table with the number of
rows of each partition then gives every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.staging import materialize


def ranked(rows: DataFrame, order: list[Column], within: list[str] | tuple[str, ...] = (),
           out: str = "rank") -> DataFrame:
    """Add the 1-based position of each row in ``order`` inside each ``within`` group.

    ``order`` must make positions unique (end it with the group key).
    """
    within = list(within)
    rows = materialize(rows, "ranked_rows")  # finding the range borders reads the rows twice
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)
    keys = [F.col(c) for c in within] + list(order)
    tagged = rows.repartitionByRange(n, *keys).sortWithinPartitions(*keys) \
        .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged, "ranked_positions")
    per_part = tagged.groupBy("_pid", *within).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    earlier = (Window.partitionBy(*within) if within else Window.partitionBy()).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    pos = (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("int")
    return tagged.join(offsets.select("_pid", *within, "_off", "_first"), ["_pid", *within]) \
        .withColumn(out, pos).drop("_pid", "_mid", "_off", "_first")


def _steady_sum(value: str) -> Column:
    """The sum of an amount, the same in whatever order rows come: added as decimals where these hold all of it."""
    amount = F.col(value).try_cast("decimal(38,12)")
    fits = (F.count(value) == F.count(amount)) & (F.abs(F.sum(amount)) >= 1)
    return F.when(fits, F.sum(amount).cast("double")).otherwise(F.sum(value).cast("double"))


def share_of_total(rows: DataFrame, value: str, within: list[str] | tuple[str, ...] = (),
                   out: str = "revenue_share_pct") -> DataFrame:
    """Add ``value`` as a percentage of its ``within`` group's total (IEEE division).

    ``rows`` is read twice, so it should be a stored table.
    """
    from revlens.functions.measures import ieee_divide
    within = list(within)
    if within:
        totals = rows.groupBy(*within).agg(_steady_sum(value).alias("_total"))
        return rows.join(totals, within).withColumn(out, ieee_divide(F.col(value), F.col("_total")) * 100) \
            .drop("_total")
    total = rows.agg(_steady_sum(value)).scalar()
    return rows.withColumn(out, ieee_divide(F.col(value), total) * 100)
