"""Named streaming reports: each runs its stream over everything available, then
reads the kept-current result table.

Every call starts a fresh stream with its own checkpoint and result folders
below the cluster's shared checkpoint folder. Long-running deployments call the
``run_*`` functions of :mod:`revlens.streaming.revenue` with ``once=False`` and a
fixed :class:`~revlens.streaming.revenue.StreamTarget` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.plans.revenue import CHANNEL, LATE_GRACE_DAYS, REGION, TOP_N
from revlens.sources.staging import scratch_folder
from revlens.streaming import heavy_products, ingest, revenue
from revlens.streaming.revenue import StreamTarget
from revlens.streaming.tables import VersionedTable, stream_table
from revlens.tables import read_table


def _target(spark: SparkSession, purpose: str) -> StreamTarget:
    return StreamTarget.under(scratch_folder(spark, purpose))


def _sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "transactions")


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue kept current over the sale-row stream, late rows included."""
    t = _target(spark, "stream_monthly_trend")
    revenue.run_monthly_trend(_sale_rows(spark, folder), ROLES, t).awaitTermination()
    return revenue.read_monthly_trend(spark, t)


def stream_summary_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running headline totals over the sale-row stream."""
    t = _target(spark, "stream_summary_totals")
    revenue.run_summary_totals(_sale_rows(spark, folder), ROLES, t).awaitTermination()
    return VersionedTable(t.table).read(spark)


def stream_segment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per region and per channel kept current over the sale-row stream."""
    t = _target(spark, "stream_segment_totals")
    revenue.run_segment_totals(_sale_rows(spark, folder), ROLES, [REGION, CHANNEL], t).awaitTermination()
    return VersionedTable(t.table).read(spark)


def stream_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten products by revenue kept current over the sale-row stream."""
    t = _target(spark, "stream_top_products")
    revenue.run_top_products(_sale_rows(spark, folder), ROLES, t, TOP_N).awaitTermination()
    return revenue.read_top_products(spark, t, ROLES.product)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Late-arrival measures per month kept current over the sale-row stream."""
    t = _target(spark, "stream_late_rows")
    revenue.run_late_rows(_sale_rows(spark, folder), ROLES, "loaded_at", LATE_GRACE_DAYS, t).awaitTermination()
    return revenue.read_late_rows(spark, t)


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every analysis run, updated as stage events stream in."""
    t = _target(spark, "stream_run_status")
    revenue.run_run_status(stream_table(spark, folder, "run_log"), t).awaitTermination()
    return revenue.read_run_status(spark, t, read_table(spark, folder, "analysis_runs"))


def stream_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV uploads loaded into the typed revenue table as their listings land."""
    t = _target(spark, "stream_csv_ingest")
    ingest.run_csv_ingest(spark, folder, stream_table(spark, folder, "source_files"), t).awaitTermination()
    return ingest.read_csv_ingest(spark, t)


def stream_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with at least one percent of gross revenue, from a summary of fixed size over the sale-row stream."""
    t = _target(spark, "stream_heavy_products")
    heavy_products.run_heavy_products(_sale_rows(spark, folder), ROLES, t).awaitTermination()
    return heavy_products.read_heavy_products(spark, t)
