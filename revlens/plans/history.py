"""Reports on repeated deliveries of ``transactions``, and on amounts and names that need cleaning.

Jobs that also store a table write it to ``output``, which must not exist yet; without one they
use a new folder below the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import cleaning, history
from revlens.operators.corrected_totals import CorrectedTotals
from revlens.operators.period_quantiles import PeriodQuantiles
from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.sources.staging import materialize, scratch_folder
from revlens.tables import read_table

NAME_COLUMNS = ["product", "region", "channel"]
OUTLIER_FACTOR = 100


def refunds_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Refund lines and refunded revenue per month, with their share of gross revenue."""
    return history.refunds_by_month(read_table(spark, folder, "transactions"), ROLES)


def corrected_revenue(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly revenue as delivered, and with only the last version of every line.

    The last versions are stored in ``output``; those of lines that came more than once are its
    partition ``repeated=true``.
    """
    lines = read_table(spark, folder, "transactions")
    target = output or scratch_folder(spark, "latest_versions")
    latest = history.latest_versions(lines, ROLES, "txn_id", "loaded_at")
    latest.write.partitionBy("repeated").parquet(target)
    return history.corrected_revenue(lines, spark.read.schema(latest.schema).parquet(target), ROLES)


def revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue as it stood at every past month end."""
    return history.revenue_as_reported(read_table(spark, folder, "transactions"), ROLES, "loaded_at")


def replace_reuploads(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store the lines of each path's last upload in ``output``; report what they replaced, per path."""
    files, lines = read_table(spark, folder, "source_files"), read_table(spark, folder, "transactions")
    current = materialize(history.current_uploads(files), "current_uploads")
    kept = lines.join(current.select(F.col("current_file_id").alias("file_id")), "file_id", "left_semi")
    kept.write.parquet(output or scratch_folder(spark, "current_lines"))
    return history.reupload_figures(lines, files, current, ROLES)


def revenue_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose revenue is over a hundred times the median size for their product."""
    return cleaning.revenue_outliers(read_table(spark, folder, "transactions"), ROLES, "txn_id", OUTLIER_FACTOR)


def unify_spellings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The unified spelling of every product, region and channel; the lines with these names go to ``output``."""
    lines = read_table(spark, folder, "transactions")
    names = materialize(cleaning.unified_names(lines, ROLES, NAME_COLUMNS), "unified_names")
    cleaning.with_unified_names(lines, names, NAME_COLUMNS).write.parquet(output or scratch_folder(spark, "unified_lines"))
    return names


def _arrival_years(*columns: tuple[DataFrame, str]) -> range:
    """The calendar years in which rows arrived, over several tables."""
    bounds = [table.agg(F.year(F.min(column)), F.year(F.max(column))).first() for table, column in columns]
    years = [y for b in bounds for y in b if y is not None]
    return range(min(years), max(years) + 1) if years else range(0)


def corrected_totals_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Monthly revenue from the last version of each line in current uploads, brought up to date year of arrival by year.

    The totals and what they stand on are stored in ``output``. A call with the same ``output`` goes on after the last
    year that is in the totals.
    """
    lines, files = read_table(spark, folder, "transactions"), read_table(spark, folder, "source_files")
    stored = CorrectedTotals(output or scratch_folder(spark, "corrected_totals"), ROLES, "txn_id", "loaded_at")
    for batch, year in enumerate(_arrival_years((lines, "loaded_at"), (files, "uploaded_at"))):
        stored.merge(batch, lines.where(F.year("loaded_at") == year), files.where(F.year("uploaded_at") <= year))
    found = stored.totals(spark)
    return spark.createDataFrame([], "month date, total_revenue double, num_orders bigint") if found is None else found


def stored_period_medians(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Approximate median and 90th percentile of revenue per line for every month, quarter, year and in all, from summaries stored in ``output``."""
    lines = read_table(spark, folder, "transactions")
    stored = PeriodQuantiles(output or scratch_folder(spark, "period_quantiles"), ROLES)
    for batch, year in enumerate(_arrival_years((lines, "loaded_at"))):
        stored.add(batch, lines.where(F.year("loaded_at") == year))
    return stored.periods(spark)
