"""Stored results of analysis runs, stage by stage, so that a stopped run goes on where it stopped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

EVENT_COLUMNS = ("run_id", "attempt", "stage", "status", "logged_at", "message")


def _new_call() -> str:
    return f"c{uuid.uuid4().hex}"  # the letter keeps a folder name of digits from being read as a number


class RunStages:
    """Tables under ``path``: ``<stage>/<table>/call=<id>`` with results, ``events/call=<id>`` with what is complete.

    A stage's events are written after its tables. What a stopped call has written without an event doesn't
    count, and the next call computes it again. Events look like those of a run log.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def _table(self, spark: SparkSession, name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
                return None  # no call has come so far
            raise

    def log(self, run_log: DataFrame) -> DataFrame:
        """``run_log`` with the events of all calls so far."""
        events = self._table(run_log.sparkSession, "events")
        log = run_log.select(*EVENT_COLUMNS)
        return log if events is None else log.unionByName(events.select(*EVENT_COLUMNS))

    def stored(self, spark: SparkSession) -> DataFrame:
        """``run_id``, ``stage`` and ``call`` of each run's last stored result for a stage."""
        events = self._table(spark, "events")
        if events is None:
            return spark.createDataFrame([], "run_id bigint, stage string, call string")
        results = events.where("has_result")
        return results.groupBy("run_id", "stage").agg(F.max_by("call", F.struct("logged_at", "call")).alias("call"))

    def record(self, runs: DataFrame, stage: str, status: str = "ok", call: str | None = None) -> None:
        """Log that ``runs`` (``run_id``, ``attempt``, and ``message`` if they failed) have come through ``stage`` or failed in it."""
        message = F.col("message") if "message" in runs.columns else F.lit(None)
        runs.select("run_id", F.col("attempt").cast("int").alias("attempt"), F.lit(stage).alias("stage"), F.lit(status).alias("status"),
                    F.localtimestamp().alias("logged_at"), message.cast("string").alias("message"),
                    F.lit(call is not None).alias("has_result")).write.parquet(f"{self.path}/events/call={call or _new_call()}")

    def save(self, stage: str, runs: DataFrame, **tables: DataFrame) -> None:
        """Store a stage's tables (each with ``run_id``) for ``runs``, then log the stage as done."""
        call = _new_call()
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{stage}/{name}/call={call}")
        self.record(runs, stage, call=call)

    def read(self, stage: str, name: str, runs: DataFrame) -> DataFrame:
        """The stored rows of ``runs`` in one table of a stage."""
        spark = runs.sparkSession
        last = self.stored(spark).where(F.col("stage") == stage).join(runs.select("run_id"), "run_id", "left_semi")
        return spark.read.parquet(f"{self.path}/{stage}/{name}").join(last.select("run_id", "call"), ["run_id", "call"], "left_semi").drop("call")
