"""Revenue figures kept current while sale rows and run events stream in.

Each stream is a Structured Streaming aggregation whose state is bounded by its
keys (months, products, segment values, run attempts). Late rows carry no
watermark, because no row may be dropped however late it is, and every update
is a sum, count or set-like aggregate, so arrival order never changes a result.
State and source progress live in the checkpoint folder, so a restarted stream
neither loses nor re-counts rows; results go through
:class:`~revlens.streaming.tables.VersionedTable`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlens.functions.measures import mean_or_null, truncated_units
from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.operators.trends import gap_free
from revlens.streaming.tables import VersionedTable


@dataclass(frozen=True)
class StreamTarget:
    """Where a stream keeps its progress and its result table."""

    checkpoint: str
    table: str

    @classmethod
    def under(cls, folder: str) -> StreamTarget:
        base = folder.rstrip("/")
        return cls(checkpoint=f"{base}/checkpoint", table=f"{base}/table")


def start_stream(agg: DataFrame, target: StreamTarget, mode: str,
           write: Callable[[DataFrame, int, VersionedTable], None], once: bool) -> StreamingQuery:
    table = VersionedTable(target.table)
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", target.checkpoint) \
        .foreachBatch(lambda batch, batch_id: write(batch, batch_id, table))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def _replace(batch: DataFrame, batch_id: int, table: VersionedTable) -> None:
    table.replace(batch, batch_id)


def _typed(stream: DataFrame, roles: RevenueRoles, *keep: str) -> DataFrame:
    return revenue_view(stream, roles.resolve(stream), *keep)


def monthly_totals(stream: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Streaming sum and count of valid revenue per calendar month of dated rows."""
    view = _typed(stream, roles).where(F.col("_m").isNotNull())
    return view.groupBy("_m").agg(F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
                                  F.count("_rev").alias("num_orders"))


def run_monthly_trend(stream: DataFrame, roles: RevenueRoles, target: StreamTarget, once: bool = True) -> StreamingQuery:
    """Keep the monthly totals table current; complete output rewrites the small table."""
    return start_stream(monthly_totals(stream, roles), target, "complete", _replace, once)


def read_monthly_trend(spark: SparkSession, target: StreamTarget) -> DataFrame:
    """The gap-free monthly series from the stream's current totals."""
    cur = VersionedTable(target.table).read(spark)
    if cur is None:
        return spark.createDataFrame([], "month date, total_revenue double, num_orders bigint, avg_revenue double")
    monthly = cur.withColumn("avg_revenue", mean_or_null(F.col("total_revenue"), F.col("num_orders")))
    return gap_free(monthly, [])


def summary_totals(stream: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Streaming headline figures over all rows (deviation kept as aggregation state)."""
    view = _typed(stream, roles)
    return view.agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count("_rev").alias("num_transactions"),
        mean_or_null(F.sum("_rev"), F.count("_rev")).alias("avg_order_value"),
        F.stddev_samp("_rev").cast("double").alias("revenue_std"),
        truncated_units(F.sum("_qty")).alias("total_units"),
        F.min("_d").alias("period_start"),
        F.max("_d").alias("period_end"),
    )


def run_summary_totals(stream: DataFrame, roles: RevenueRoles, target: StreamTarget, once: bool = True) -> StreamingQuery:
    return start_stream(summary_totals(stream, roles), target, "complete", _replace, once)


def segment_totals(stream: DataFrame, roles: RevenueRoles, segments: list[str]) -> DataFrame:
    """Streaming revenue and count per (segment column, value), each column on its own."""
    view = _typed(stream, roles, *segments)
    pairs = view.select("_rev", F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"), F.col(s).cast("string").alias("value")) for s in segments])).alias("p"))
    pairs = pairs.select("_rev", "p.segment", "p.value").where(F.col("value").isNotNull())
    return pairs.groupBy("segment", "value").agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count("_rev").alias("num_orders"))


def run_segment_totals(stream: DataFrame, roles: RevenueRoles, segments: list[str], target: StreamTarget,
                       once: bool = True) -> StreamingQuery:
    return start_stream(segment_totals(stream, roles, segments), target, "complete", _replace, once)


def product_totals(stream: DataFrame, roles: RevenueRoles) -> DataFrame:
    """Streaming revenue and count per product as stored."""
    view = _typed(stream, roles, roles.product).where(F.col(roles.product).isNotNull())
    return view.groupBy(roles.product).agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count("_rev").alias("num_orders"))


def run_top_products(stream: DataFrame, roles: RevenueRoles, target: StreamTarget, top_n: int = 10,
                     once: bool = True) -> StreamingQuery:
    """Keep the top-``top_n`` table current; a product may leave it when refunds arrive.

    Per-product totals are the stream's state; each micro-batch ranks the
    updated totals with a distributed top-k and rewrites the small table.
    """
    product = roles.product

    def write(batch: DataFrame, batch_id: int, table: VersionedTable) -> None:
        top = batch.orderBy(F.desc("total_revenue"), F.asc(product)).limit(top_n)
        table.replace(top, batch_id)
    return start_stream(product_totals(stream, roles), target, "complete", write, once)


def read_top_products(spark: SparkSession, target: StreamTarget, product: str = "product") -> DataFrame:
    cur = VersionedTable(target.table).read(spark)
    if cur is None:
        return spark.createDataFrame([], f"rank int, {product} string, total_revenue double, "
                                         "num_orders bigint, avg_revenue double")
    w = Window.orderBy(F.desc("total_revenue"), F.asc(product))
    return cur.select(F.row_number().over(w).cast("int").alias("rank"), product, "total_revenue", "num_orders",
                      mean_or_null(F.col("total_revenue"), F.col("num_orders")).alias("avg_revenue"))


def late_totals(stream: DataFrame, roles: RevenueRoles, loaded_col: str, grace_days: int) -> DataFrame:
    """Streaming per-month late-row counts and revenue; lateness is a property of each row."""
    view = _typed(stream, roles, loaded_col).where(F.col("_m").isNotNull())
    closes = F.timestamp_add("DAY", F.lit(1 + grace_days), F.last_day("_m").cast("timestamp_ntz"))
    late = F.col(loaded_col).cast("timestamp_ntz") >= closes
    return view.groupBy(F.last_day("_m").alias("month")).agg(
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("_rev"))).cast("double"), F.lit(0.0)).alias("late_revenue"),
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"))


def run_late_rows(stream: DataFrame, roles: RevenueRoles, loaded_col: str, grace_days: int, target: StreamTarget,
                  once: bool = True) -> StreamingQuery:
    return start_stream(late_totals(stream, roles, loaded_col, grace_days), target, "complete", _replace, once)


def read_late_rows(spark: SparkSession, target: StreamTarget) -> DataFrame:
    cur = VersionedTable(target.table).read(spark)
    if cur is None:
        return spark.createDataFrame([], "month date, late_rows bigint, late_revenue double, "
                                         "total_revenue double, late_share_pct double")
    share = F.when(F.col("total_revenue") != 0, F.col("late_revenue") / F.col("total_revenue") * 100)
    return cur.withColumn("late_share_pct", share.cast("double"))


def attempt_updates(events: DataFrame) -> DataFrame:
    """Streaming per-(run, attempt) facts; repeated events leave every fact unchanged."""
    ok = F.col("status") == "ok"
    return events.groupBy("run_id", "attempt").agg(
        F.max((F.col("stage") == "save") & ok).alias("saved"),
        F.max(F.col("status") == "failed").alias("failed"),
        F.max("logged_at").alias("last_event_at"))


def run_run_status(events: DataFrame, target: StreamTarget, once: bool = True) -> StreamingQuery:
    """Merge each micro-batch's changed attempts into the attempts table (update mode)."""
    def write(batch: DataFrame, batch_id: int, table: VersionedTable) -> None:
        table.merge(batch, ["run_id", "attempt"], batch_id)
    return start_stream(attempt_updates(events), target, "update", write, once)


def read_run_status(spark: SparkSession, target: StreamTarget, run_table: DataFrame) -> DataFrame:
    cur = VersionedTable(target.table).read(spark)
    if cur is None:
        cur = spark.createDataFrame([], "run_id bigint, attempt int, saved boolean, failed boolean, "
                                        "last_event_at timestamp_ntz")
    per = cur.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.bool_or("saved").alias("done"),
        F.max_by("failed", "attempt").alias("last_failed"), F.max("last_event_at").alias("last_event_at"))
    j = run_table.select("run_id").join(per, "run_id", "left")
    state = (F.when(F.col("done"), "done").when(F.col("last_failed"), "failed")
             .when(F.col("attempts") > 0, "stopped").otherwise("never_started"))
    return j.select("run_id", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"), state.alias("state"),
                    F.col("last_event_at").cast("timestamp_ntz").alias("last_event_at"))

