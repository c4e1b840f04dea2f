"""Stored monthly revenue that stays right while lines are corrected and files uploaded again.

A line counts in its last version, and only if its file is the last upload of its path. So
a new batch can take back what earlier ones added: a correction changes a line's revenue or its
month, and a new upload silences all lines of the one before it, which may bring back
an older version from another file.

The stored state is each line's last version in each file. A batch touches the lines it holds and those
of files that became or ceased to be current. For these alone, what held before is subtracted
from the monthly totals and what holds now is added. Amounts are summed as decimals, so that
taking one out leaves exactly what was there without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.history import current_uploads
from revlens.operators.roles import RevenueRoles, revenue_value
from revlens.sources.staging import materialize
from revlens.streaming.tables import VersionedTable

AMOUNT = "decimal(38,9)"


def _last(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The version that holds for each of ``keys``: the last loaded, then the greatest revenue, then the latest date."""
    return versions.groupBy(*keys).agg(F.max("version").alias("version"))


def _monthly(held: DataFrame, sign: int) -> DataFrame:
    """What holding lines add to each month, times ``sign``."""
    version = held.select("version.*").where("date IS NOT NULL")
    return version.groupBy(F.last_day("date").alias("month")).agg(
        (F.coalesce(F.sum(F.col("revenue").try_cast(AMOUNT)), F.lit(0)) * sign).cast(AMOUNT).alias("amount"),
        (F.count("revenue") * sign).alias("orders"), (F.count(F.lit(1)) * sign).alias("lines"))


class CorrectedTotals:
    """The monthly totals stored under ``path``, with the line versions they stand on."""

    def __init__(self, path: str, roles: RevenueRoles, id_col: str, loaded_col: str):
        self.path = path.rstrip("/")
        self.months = VersionedTable(f"{self.path}/months")
        self.current = VersionedTable(f"{self.path}/current_files")
        self.roles, self.id_col, self.loaded_col = roles, id_col, loaded_col

    def totals(self, spark: SparkSession) -> DataFrame | None:
        """``month``, ``total_revenue`` and ``num_orders`` over all that has arrived, or None before the first batch."""
        months = self.months.read(spark)
        return None if months is None else months.select("month", F.col("amount").cast("double").alias("total_revenue"), F.col("orders").alias("num_orders"))

    def merge(self, batch: int, rows: DataFrame, files: DataFrame) -> None:
        """Take in batch number ``batch`` (from 0, in order): new ``rows``, and ``files`` with all uploads listed so far.

        The monthly totals are written last. A batch that was stopped before is taken again from the
        start; one that is already in the totals is left alone.
        """
        spark = rows.sparkSession
        done = self.months.latest(spark)
        if done is not None and done >= batch:
            return
        roles = self.roles.resolve(rows)
        version = F.struct(F.col(self.loaded_col).alias("loaded"), revenue_value(rows, roles).alias("revenue"), F.col(roles.date).alias("date"))
        _last(rows.select(F.col(self.id_col).alias("line"), "file_id", version.alias("version")), ["line", "file_id"]) \
            .write.mode("overwrite").parquet(f"{self.path}/versions/batch={batch}")
        new = spark.read.parquet(f"{self.path}/versions/batch={batch}")
        self.current.replace(current_uploads(files).select(F.col("current_file_id").alias("file_id")), batch)
        now = self.current.read(spark, batch)
        if done is None:
            change = _monthly(_last(new.join(now, "file_id", "left_semi"), ["line"]), 1)
        else:
            stored = spark.read.parquet(f"{self.path}/versions").where(F.col("batch") <= done).drop("batch")
            before = self.current.read(spark, done)
            turned = before.join(now, "file_id", "left_anti").unionByName(now.join(before, "file_id", "left_anti"))
            touched = materialize(new.select("line").unionByName(stored.join(turned, "file_id", "left_semi").select("line")).distinct(), "touched_lines")
            known = stored.join(touched, "line", "left_semi")
            held = _last(known.join(before, "file_id", "left_semi"), ["line"])
            holds = _last(known.unionByName(new).join(now, "file_id", "left_semi"), ["line"])
            change = _monthly(held, -1).unionByName(_monthly(holds, 1)).unionByName(self.months.read(spark, done))
        months = change.groupBy("month").agg(F.sum("amount").cast(AMOUNT).alias("amount"), F.sum("orders").alias("orders"), F.sum("lines").alias("lines"))
        self.months.replace(months.where("lines > 0"), batch)
