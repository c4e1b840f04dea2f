"""Named reports over analysis runs and their stage events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import runs
from revlens.tables import read_table


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest state of every analysis run."""
    return runs.run_status(read_table(spark, folder, "analysis_runs"), read_table(spark, folder, "run_log"))


def resume_stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose last attempt stopped before saving, with the stage to resume at."""
    return runs.resume_points(read_table(spark, folder, "analysis_runs"), read_table(spark, folder, "run_log"))
