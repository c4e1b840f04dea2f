"""State of analysis runs from their stage events.

Events are facts, so every statistic here is a set-like aggregate (``max``,
``bool_or``, distinct counts): an exactly repeated event changes nothing,
without a separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The stages of an analysis run, in the order they execute.
STAGES = ("load", "analyze", "charts", "report", "save")


def attempt_facts(log: DataFrame) -> DataFrame:
    """Per run and attempt: saved, failed, started and finished stage sets, last event."""
    ok = F.col("status") == "ok"
    return log.groupBy("run_id", "attempt").agg(
        F.bool_or((F.col("stage") == "save") & ok).alias("saved"),
        F.bool_or(F.col("status") == "failed").alias("failed"),
        F.collect_set(F.when(ok, F.col("stage"))).alias("ok_stages"),
        F.collect_set(F.when(F.col("status") == "started", F.col("stage"))).alias("started_stages"),
        F.collect_set(F.when(F.col("status") == "failed", F.col("stage"))).alias("failed_stages"),
        F.max("logged_at").alias("last_event_at"),
    )


def run_facts(facts: DataFrame) -> DataFrame:
    """Per run: attempts, done flag, last attempt's facts and the last event time."""
    last = F.max_by(F.struct("failed", "ok_stages", "started_stages", "failed_stages"), F.col("attempt"))
    return facts.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.bool_or("saved").alias("done"),
        F.max("attempt").cast("int").alias("last_attempt"),
        last.alias("last"),
        F.max("last_event_at").alias("last_event_at"),
    )


def run_status(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Every run's attempts, state (done, failed, stopped, never_started) and last event."""
    per = run_facts(attempt_facts(log))
    j = runs.select("run_id").join(per, "run_id", "left")
    state = (F.when(F.col("done"), "done")
             .when(F.col("last.failed"), "failed")
             .when(F.col("attempts") > 0, "stopped")
             .otherwise("never_started"))
    return j.select("run_id", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    state.alias("state"), F.col("last_event_at").cast("timestamp_ntz").alias("last_event_at"))


def resume_points(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Runs not yet saved: their last attempt, the first stage to redo, and whether
    that stage started without a recorded failure (the process stopped silently)."""
    per = run_facts(attempt_facts(log))
    j = runs.select("run_id").join(per, "run_id", "left").where(~F.coalesce(F.col("done"), F.lit(False)))
    order = F.array(*[F.lit(s) for s in STAGES])
    ok_stages = F.coalesce(F.col("last.ok_stages"), F.array().cast("array<string>"))
    resume = F.coalesce(F.element_at(F.filter(order, lambda s: ~F.array_contains(ok_stages, s)), 1), F.lit("load"))
    silent = (F.coalesce(F.array_contains(F.col("last.started_stages"), resume), F.lit(False))
              & ~F.coalesce(F.array_contains(F.col("last.failed_stages"), resume), F.lit(False)))
    return j.select("run_id", "last_attempt", resume.alias("resume_stage"), silent.alias("stopped_silently"))
