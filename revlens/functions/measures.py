"""Null, NaN and division rules shared by every revenue statistic.

Revenue exports mark missing numbers with NaN as often as with null. Spark treats
NaN as an ordinary value (it poisons ``sum`` and is counted by ``count``), so
every measure is passed through :func:`valid` before it is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def double_null() -> Column:
    """A typed null double."""
    return F.lit(None).cast("double")


def valid(col: Column | str, dtype: DataType | None = None) -> Column:
    """The value with NaN turned into null; non-float types pass unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    if dtype is not None and not isinstance(dtype, (DoubleType, FloatType)):
        return c
    return F.nanvl(c, double_null())


def ieee_divide(num: Column, den: Column) -> Column:
    """``num / den`` as floating-point division, independent of ANSI mode.

    A zero divisor gives +Infinity or -Infinity by the sign of ``num`` and null
    when ``num`` is also zero; a null operand gives null.
    """
    num_d = num.cast("double")
    den_d = den.cast("double")
    return (
        F.when(num_d.isNull() | den_d.isNull(), double_null())
        .when(den_d == 0,
              F.when(num_d > 0, F.lit(float("inf")))
              .when(num_d < 0, F.lit(float("-inf")))
              .otherwise(double_null()))
        .otherwise(F.try_divide(num_d, den_d))
    )


def mean_or_null(total: Column, count: Column) -> Column:
    """``total / count`` as a double, null when the count is zero."""
    return F.when(count > 0, F.try_divide(total.cast("double"), count.cast("double")))


def truncated_units(total: Column) -> Column:
    """A summed quantity truncated toward zero to a whole number; 0 when absent."""
    return F.coalesce(total.try_cast("bigint"), F.lit(0).cast("bigint"))


def revenue_measures(rev: Column, prefix: str = "", mean_name: str = "avg_revenue",
                     with_std: bool = False) -> list[Column]:
    """Sum (0.0 when empty), count and mean of an already-valid revenue column."""
    total = F.coalesce(F.sum(rev).cast("double"), F.lit(0.0))
    n = F.count(rev)
    cols = [total.alias(f"{prefix}total_revenue"), n.alias(f"{prefix}num_orders")]
    cols.append(mean_or_null(F.sum(rev), n).alias(f"{prefix}{mean_name}"))
    if with_std:
        cols.append(F.stddev_samp(rev).cast("double").alias(f"{prefix}revenue_std"))
    return cols
