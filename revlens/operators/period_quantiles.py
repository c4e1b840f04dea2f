"""Approximate medians of any period from stored summaries of its months.

Each batch of rows leaves a quantile sketch for every month it holds rows of. Sketches of
one month from many batches, and of many months, merge into one for any period; sale lines are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.roles import RevenueRoles, revenue_view

#: Sketch size: ranks are then off by about 0.3 % of the values, with 99 % certainty.
SKETCH_SIZE = 1000


class PeriodQuantiles:
    """Sketches under ``path``, one table for each batch."""

    def __init__(self, path: str, roles: RevenueRoles):
        self.path = path.rstrip("/")
        self.roles = roles

    def add(self, batch: int, rows: DataFrame) -> None:
        """Store the sketches of batch number ``batch``; taking it again replaces them."""
        view = revenue_view(rows, self.roles.resolve(rows)).where("_m IS NOT NULL AND _rev IS NOT NULL")
        view.groupBy(F.col("_m").alias("month")).agg(
            F.kll_sketch_agg_double(F.col("_rev").cast("double"), SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("n")) \
            .write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def periods(self, spark: SparkSession) -> DataFrame:
        """``period`` (month, quarter, year or ``all``), its number of values, approximate median and 90th percentile."""
        year, month = F.year("month").cast("string"), F.date_format("month", "yyyy-MM")
        names = F.array(month, F.concat(year, F.lit("-Q"), F.quarter("month").cast("string")), year, F.lit("all"))
        stored = spark.read.parquet(self.path).select(F.explode(names).alias("period"), "sketch", "n")
        merged = stored.groupBy("period").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("n").alias("num_values"))
        quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        return merged.select("period", "num_values", quantile(0.5).alias("approx_median"), quantile(0.9).alias("approx_p90"))
