"""The whole analysis of one revenue source: load, analyze, choose charts, report, save.

:func:`run_pipeline` takes a file path (CSV or workbook) or any ``DataFrame``,
binds the roles, and writes the nested report with its chart list as one strict
JSON document. While the report's aggregations run, only the narrow projection
of the columns they read is persisted (memory, spilling to disk), so the source
is scanned once; the cache is released before returning, and the returned
report is read back from the written document.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import report
from revlens.operators.roles import RevenueRoles, TRANSACTION_ROLES
from revlens.sources.files import ReadOptions, load_table
from revlens.sources.report_sink import write_report
from revlens.sources.staging import scratch_folder
from revlens.tables import read_table


def run_pipeline(spark: SparkSession, source: str | DataFrame, output_dir: str, roles: RevenueRoles = RevenueRoles(),
                 segment_cols: list[str] | tuple[str, ...] = (), top_n: int = 10, generate_charts: bool = True,
                 sheet_name: str | None = None, options: ReadOptions = ReadOptions()) -> tuple[DataFrame, str]:
    """Run the analysis and save the report; returns the report row and its path.

    ``options`` says how a file is read. ``charts`` lists the chart datasets that apply (empty when charts are off).
    A missing revenue column raises ``ValueError``; a missing file raises
    ``FileNotFoundError``.
    """
    df = load_table(spark, source, sheet_name, options) if isinstance(source, str) else source
    bound = roles.resolve(df)
    segs = [s for s in dict.fromkeys(segment_cols) if s in df.columns]
    keep = list(dict.fromkeys(c for c in [bound.revenue, bound.quantity, bound.date, bound.product, *segs] if c))
    narrow = df.select(*keep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        doc = report.analysis_report(narrow, bound, segs, top_n)
        if generate_charts:
            chosen = report.chart_selection(narrow, bound, segs) \
                .agg(F.array_sort(F.collect_list(F.struct("position", "chart"))).alias("c")) \
                .select(F.transform("c", lambda x: x["chart"]).alias("charts")).scalar()
        else:
            chosen = F.array().cast("array<string>")
        path = write_report(doc.withColumn("charts", chosen), output_dir)
    finally:
        narrow.unpersist()
    return spark.read.json(path), path


def pipeline(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The full analysis of the transactions table with region and channel segments.

    Returns the saved report (read back from the JSON document) with its path.
    """
    target = output_dir or scratch_folder(spark, "pipeline")
    doc, path = run_pipeline(spark, read_table(spark, folder, "transactions"), target, TRANSACTION_ROLES,
                             ["region", "channel"])
    return doc.select("summary", "top_products", "monthly_trend", "segment_region", "segment_channel", "charts",
                      F.lit(path).alias("report_path"))
