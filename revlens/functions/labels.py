"""Text labels for chart axes, slices and report fields.

``format_number`` rounds half to even on the stored binary value, which is how
Python's ``format`` rounds, so labels agree with what a pandas user would see.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(amount: Column, digits: int = 0) -> Column:
    """``$`` and the amount with comma thousands separators: ``$12,346``, ``$-1,200``."""
    a = amount.cast("double")
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a == float("inf"), F.lit("$inf"))
        .when(a == float("-inf"), F.lit("$-inf"))
        .otherwise(F.concat(F.lit("$"), F.format_number(a, digits)))
    )


def percent_label(pct: Column) -> Column:
    """A share with one decimal and ``%``: ``36.3%``; ``inf%`` for an infinite share."""
    p = pct.cast("double")
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p == float("inf"), F.lit("inf%"))
        .when(p == float("-inf"), F.lit("-inf%"))
        .otherwise(F.concat(F.regexp_replace(F.format_number(p, 1), ",", ""), F.lit("%")))
    )


def month_text(month: Column) -> Column:
    """A month's last day as ``yyyy-MM-dd``."""
    return F.date_format(month, "yyyy-MM-dd")


def month_short(month: Column) -> Column:
    """A month as ``yyyy-MM``."""
    return F.date_format(month, "yyyy-MM")


def chart_title(segment_col: str) -> str:
    """Pie chart title: underscores become spaces and each word is capitalised."""
    return "Revenue by " + segment_col.replace("_", " ").title()


def period_label(start: Column, end: Column) -> Column:
    """``<start> to <end>`` with ``N/A`` for a missing bound."""
    return F.concat_ws(" to ",
                       F.coalesce(start.cast("string"), F.lit("N/A")),
                       F.coalesce(end.cast("string"), F.lit("N/A")))


def round_money(x: Column) -> Column:
    """Two-place rounding of a summary figure (half to even)."""
    return F.bround(x, 2)
