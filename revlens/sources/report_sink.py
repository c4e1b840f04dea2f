"""Writing an analysis report as one strict JSON document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_NAME = "revenue_report.json"


def write_report(report: DataFrame, output_dir: str) -> str:
    """Write the one-row ``report`` to ``<output_dir>/revenue_report.json`` and return that path.

    The output folder is created when absent and an earlier report there is
    replaced. Nulls are written as explicit JSON nulls; callers pass reports
    whose non-finite numbers are already nulls, so the document is strict JSON.
    The path is a folder holding the single JSON document, as Spark writes it.
    """
    target = f"{output_dir.rstrip('/')}/{REPORT_NAME}"
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(target)
    return target


def report_path_frame(report: DataFrame, path: str) -> DataFrame:
    """A one-row result naming the path a report was written to."""
    return report.sparkSession.range(1).select(F.lit(path).alias("report_path"))
