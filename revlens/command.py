"""The whole report job from a command line.

    spark-submit revlens/command.py /data/exports/revenue.csv --output /data/out --segments region channel
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.roles import RevenueRoles
from revlens.plans.pipeline import run_pipeline
from revlens.sources.csv_tables import NULL_TOKENS
from revlens.sources.files import ReadOptions
from revlens.sources.staging import scratch_folder


def parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(description="Analyse a revenue export and save the report as JSON.")
    options.add_argument("source", help="a .csv or .xlsx export, or a .parquet table")
    options.add_argument("--output", required=True, help="folder for the report")
    options.add_argument("--revenue", default="revenue", help="column with the revenue of a line")
    options.add_argument("--quantity", default="quantity", help="column with the units of a line")
    options.add_argument("--date", default="date", help="column with the date of a line")
    options.add_argument("--product", default="product", help="column with the product of a line")
    options.add_argument("--segments", nargs="*", default=[], help="columns to break revenue down by")
    options.add_argument("--top", type=int, default=10, help="number of top products")
    options.add_argument("--sheet", help="sheet of a workbook (default: the first)")
    options.add_argument("--separator", default=",", help="character between the fields of a .csv export")
    options.add_argument("--encoding", default="UTF-8", help="encoding of a .csv export")
    options.add_argument("--null", nargs="*", default=NULL_TOKENS, help="texts that stand for a missing value")
    options.add_argument("--no-charts", action="store_true", help="leave the chart datasets out of the report")
    return options


def run_command(spark: SparkSession, arguments: Sequence[str] | None = None) -> tuple[DataFrame, str]:
    """Run the job with command-line ``arguments``; returns the saved report and its path."""
    given = parser().parse_args(arguments)
    table = given.source.rstrip("/").lower().endswith(".parquet")
    return run_pipeline(
        spark, spark.read.parquet(given.source) if table else given.source, given.output,
        RevenueRoles(given.revenue, given.quantity, given.date, given.product), given.segments, given.top,
        not given.no_charts, given.sheet, ReadOptions(given.separator, given.encoding, tuple(given.null)))


def report_command(spark: SparkSession, folder: str) -> DataFrame:
    """The command run on the transactions table with region and channel segments: the saved report and its path."""
    report, path = run_command(spark, [f"{folder.rstrip('/')}/transactions.parquet", "--date", "txn_date", "--output",
                                       scratch_folder(spark, "report_command"), "--segments", "region", "channel"])
    return report.withColumn("report_path", F.lit(path))


if __name__ == "__main__":
    print(run_command(SparkSession.builder.appName("revenue report").getOrCreate())[1])
