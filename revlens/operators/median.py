"""Exact and approximate medians that stay distributed at any table size.

Spark's ``median`` is exact but merges every distinct value of a group inside
one task. :func:`exact_median` counts equal values first, so a value repeated on
a third of all rows is one row from there on, and sorts these counts into
ranges. Running sums over the ranges tell in which of them the middle ranks lie,
and only those ranges are counted through value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.measures import double_null
from revlens.sources.staging import materialize


def exact_median(df: DataFrame, value: str | Column, keys: list[str] | tuple[str, ...] = (),
                 out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (one row when no keys).

    Null and NaN values are left out, as are rows with a null key; an even count gives the
    mean of the two middle values. Groups without any value are absent from a keyed result;
    the global result is one row whose median is null when there is no value.
    """
    keys = list(keys)
    v = F.col(value) if isinstance(value, str) else value
    values = df.select(*keys, F.nanvl(v.cast("double"), double_null()).alias("_v")).where(F.col("_v").isNotNull())
    # Finding the range borders reads its input twice, so the counts are stored first.
    counts = materialize(values.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")), "value_counts")
    counts = counts.repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id())
    counts = materialize(counts, "value_ranges")

    group = Window.partitionBy(*keys)
    up_to = F.sum("_in").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_c").alias("_in")) \
        .withColumn("_up_to", up_to).withColumn("_n", F.sum("_in").over(group)) \
        .withColumn("_before", F.col("_up_to") - F.col("_in")) \
        .withColumn("_k1", F.floor((F.col("_n") + 1) / 2)).withColumn("_k2", F.floor(F.col("_n") / 2) + 1)
    middle = ranges.where((F.col("_before") < F.col("_k2")) & (F.col("_up_to") >= F.col("_k1"))) \
        .select(*keys, "_range", "_before", "_k1", "_k2")

    here = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    placed = counts.join(middle, [*keys, "_range"]).withColumn("_rank", F.col("_before") + F.sum("_c").over(here))
    picked = placed.groupBy(*keys).agg(F.min(F.when(F.col("_rank") >= F.col("_k1"), F.col("_v"))).alias("_m1"),
                                       F.min(F.when(F.col("_rank") >= F.col("_k2"), F.col("_v"))).alias("_m2"))
    return picked.select(*keys, ((F.col("_m1") + F.col("_m2")) / 2).alias(out))


def approx_median(df: DataFrame, value: str | Column, accuracy: int = 10000) -> DataFrame:
    """A data value whose rank is within ``n / accuracy`` of the middle, plus exact ``n``.

    One pass of mergeable quantile sketches; suitable for tables of any size.
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(F.nanvl(v.cast("double"), double_null()).alias("_v"))
    return vals.agg(
        F.percentile_approx("_v", 0.5, accuracy).cast("double").alias("approx_median"),
        F.count("_v").alias("num_values"),
    )
