"""Products that bring a large share of gross revenue, over a stream with any number of products.

Totals per product would need state for every product ever sold. This summary keeps
``COUNTERS`` amounts at most. Whenever more products hold an amount, the largest one that has no
place is taken off every amount, and products with nothing left go. Every such step takes that
amount from ``COUNTERS`` + 1 products at once, so all steps together can take no more than
``gross total / (COUNTERS + 1)`` from any one of them: 0.025 %. Nothing is ever overstated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.operators.roles import RevenueRoles, revenue_value
from revlens.sources.staging import materialize
from revlens.streaming.revenue import StreamTarget, start_stream
from revlens.streaming.tables import VersionedTable

COUNTERS = 4000


def merged_summary(amounts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One summary from the rows of several (``product``, ``amount``); the row without a product holds the gross total.

    The sums are taken where the rows are before they are shuffled; only ``counters`` + 1 of them reach one task.
    """
    sums = materialize(amounts.groupBy("product").agg(F.sum("amount").alias("amount")), "product_amounts")
    largest = materialize(sums.where("product IS NOT NULL").orderBy(F.desc("amount"), "product").limit(counters + 1), "largest_amounts")
    least, n = largest.agg(F.min("amount"), F.count(F.lit(1))).first()
    taken = least if n > counters else 0.0
    kept = largest.select("product", (F.col("amount") - F.lit(taken)).alias("amount")).where("amount > 0")
    return kept.unionByName(sums.where("product IS NULL"))


def run_heavy_products(stream: DataFrame, roles: RevenueRoles, target: StreamTarget, counters: int = COUNTERS,
                       once: bool = True) -> StreamingQuery:
    """Keep the summary of sales (revenue above 0, refunds left out) current.

    Every micro-batch writes the summary as a new version, made from the version before it. A batch that is
    replayed after a failure starts from that same version, so no row counts twice.
    """
    roles = roles.resolve(stream)
    sales = stream.select(F.col(roles.product).alias("product"), revenue_value(stream, roles).cast("double").alias("amount")) \
        .where("product IS NOT NULL AND amount > 0")

    def write(batch: DataFrame, batch_id: int, table: VersionedTable) -> None:
        spark = batch.sparkSession
        each = materialize(batch.groupBy("product").agg(F.sum("amount").alias("amount")), "batch_products")
        amounts = each.unionByName(each.groupBy().agg(F.sum("amount").alias("amount")).where("amount IS NOT NULL")
                                   .select(F.lit(None).cast("string").alias("product"), "amount"))
        before = table.latest(spark, below=batch_id)
        if before is not None:
            amounts = amounts.unionByName(table.read(spark, before))
        table.replace(merged_summary(amounts, counters), batch_id)

    return start_stream(sales, target, "append", write, once)


def read_heavy_products(spark: SparkSession, target: StreamTarget, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of gross revenue, and what they brought (at most 0.025 % of the total too low).

    Amounts may be a little too low, so the line is drawn at 0.95 of ``share``: no product with the full
    share is missed, and one with less than 0.9 of it is never listed.
    """
    found = VersionedTable(target.table).read(spark)
    if found is None:
        return spark.createDataFrame([], "product string, estimated_revenue double, gross_total double")
    total = found.where("product IS NULL").select("amount").first()
    gross = F.lit(total["amount"] if total else None).cast("double")
    return found.where("product IS NOT NULL").where(F.col("amount") >= 0.95 * share * gross) \
        .select("product", F.col("amount").alias("estimated_revenue"), gross.alias("gross_total"))
