"""Keeping a stored monthly revenue table current as rows arrive.

Rows arrive in batches by calendar day of their load time. The stored table holds
the totals of each month and load day, with the number of rows they cover. A merge
counts the rows of every load day, which reads one column, and computes again only
the days whose count has changed: new days, and merged days that got more rows.
Months are sums over their days, so the result equals a total over all rows loaded
so far, and a rerun after a stop counts nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.roles import RevenueRoles, revenue_view
from revlens.sources.staging import materialize
from revlens.streaming.tables import VersionedTable

MONTHLY_COLUMNS = ["month", "total_revenue", "num_orders", "last_loaded_at"]


def batch_day(loaded_col: str) -> F.Column:
    """The batch a row belongs to: the calendar day of its load time."""
    return F.to_date(F.col(loaded_col))


def daily_totals(rows: DataFrame, roles: RevenueRoles, loaded_col: str) -> DataFrame:
    """Per month and load day: valid revenue sum and count, latest load time, rows covered.

    Undated rows have a null month; they are stored only so that their day's count is right.
    """
    roles = roles.resolve(rows)
    view = revenue_view(rows, roles, loaded_col)
    return view.groupBy(F.last_day("_m").alias("month"), batch_day(loaded_col).alias("load_day")).agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count("_rev").alias("num_orders"),
        F.max(loaded_col).alias("last_loaded_at"),
        F.count(F.lit(1)).alias("n_rows"))


class MonthlyUpsert:
    """The stored monthly table at ``path`` and the batches merged into it."""

    def __init__(self, path: str, roles: RevenueRoles, loaded_col: str = "loaded_at"):
        self.table = VersionedTable(path)
        self.roles = roles
        self.loaded_col = loaded_col

    def current(self, spark) -> DataFrame | None:
        """The monthly totals over all rows merged so far, or None before the first merge."""
        days = self.table.read(spark)
        if days is None:
            return None
        return days.where(F.col("month").isNotNull()).groupBy("month").agg(
            F.sum("total_revenue").alias("total_revenue"), F.sum("num_orders").alias("num_orders"),
            F.max("last_loaded_at").alias("last_loaded_at"))

    def merged_through(self, spark) -> dt.date | None:
        """The last load day already merged, or None before the first merge."""
        days = self.table.read(spark)
        return None if days is None else days.agg(F.max("load_day")).first()[0]

    def merge(self, rows: DataFrame, until: dt.date | None = None) -> dt.date | None:
        """Merge every load day up to ``until`` that is new or has more rows than when it was merged.

        ``rows`` holds all rows loaded so far. Returns the last day now merged. A merge is
        committed as one version of the stored table, or not at all.
        """
        spark = rows.sparkSession
        day = batch_day(self.loaded_col)
        if until is not None:
            rows = rows.where(day <= F.lit(until))
        stored = self.table.read(spark)
        changed = rows.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
        if stored is not None:
            known = stored.groupBy("load_day").agg(F.sum("n_rows").alias("known"))
            changed = changed.join(known, F.col("day") == F.col("load_day"), "left").where(~F.col("n").eqNullSafe(F.col("known")))
        changed = materialize(changed.select("day"), "changed_load_days")
        if changed.isEmpty():
            return self.merged_through(spark)
        new = daily_totals(rows.join(changed, day == F.col("day"), "left_semi"), self.roles, self.loaded_col)
        if stored is not None:
            new = stored.join(changed, F.col("load_day") == F.col("day"), "left_anti").unionByName(new)
        versions = self.table.versions(spark)
        self.table.replace(new, (versions[-1] + 1) if versions else 0)
        return self.merged_through(spark)
