"""Binding the revenue roles (revenue, quantity, date, product) to a table's columns."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DecimalType, NumericType, TimestampNTZType,
                               TimestampType)

from revlens.functions.measures import valid


def clean_header_text(name: str) -> str:
    """Python twin of :func:`revlens.functions.clean_name` for schema-level names."""
    s = name.strip().lower()
    s = re.sub(r"[^\w]+", "_", s)
    return s.strip("_")


@dataclass(frozen=True)
class RevenueRoles:
    """Column names that play each revenue role; ``None`` marks an absent role."""

    revenue: str = "revenue"
    quantity: str | None = "quantity"
    date: str | None = "date"
    product: str | None = "product"

    def resolve(self, df: DataFrame) -> RevenueRoles:
        """Bind each role to a column of ``df``: the exact name, else its cleaned form.

        Optional roles that match nothing become ``None``. A missing revenue column,
        or one that is not numeric, raises ``ValueError``.
        """
        cols = df.columns

        def find(name: str | None) -> str | None:
            if name is None:
                return None
            if name in cols:
                return name
            cleaned = clean_header_text(name)
            return cleaned if cleaned in cols else None

        revenue = find(self.revenue)
        if revenue is None:
            raise ValueError(f"Missing required columns: [{self.revenue!r}]. Available columns: {cols}")
        if not isinstance(df.schema[revenue].dataType, NumericType):
            raise ValueError(f"Revenue column {revenue!r} is not numeric: {df.schema[revenue].dataType.simpleString()}")
        date = find(self.date)
        if date is not None and not isinstance(df.schema[date].dataType,
                                               (DateType, TimestampType, TimestampNTZType)):
            date = None
        return replace(self, revenue=revenue, quantity=find(self.quantity), date=date,
                       product=find(self.product))


TRANSACTION_ROLES = RevenueRoles(revenue="revenue", quantity="quantity", date="txn_date", product="product")


def revenue_value(df: DataFrame, roles: RevenueRoles) -> Column:
    """The revenue column with NaN as null; decimals are kept exact."""
    dtype = df.schema[roles.revenue].dataType
    c = valid(F.col(roles.revenue), dtype)
    return c if isinstance(dtype, DecimalType) else c.cast("double")


def quantity_value(df: DataFrame, roles: RevenueRoles) -> Column:
    """The quantity column with NaN as null, or null when there is no quantity role."""
    if roles.quantity is None:
        return F.lit(None).cast("double")
    return valid(F.col(roles.quantity), df.schema[roles.quantity].dataType).cast("double")


def month_start(df: DataFrame, roles: RevenueRoles) -> Column:
    """First day of the row's calendar month, or null without a date."""
    if roles.date is None:
        return F.lit(None).cast("date")
    return F.trunc(F.col(roles.date), "month")


def revenue_view(df: DataFrame, roles: RevenueRoles, *keep: str) -> DataFrame:
    """Project the roles to ``_rev``, ``_qty``, ``_m`` (month start) and ``_d`` (date).

    Only the columns a statistic needs are selected, so a Parquet scan reads
    just those columns.
    """
    cols = [revenue_value(df, roles).alias("_rev"), quantity_value(df, roles).alias("_qty"),
            month_start(df, roles).alias("_m"),
            (F.col(roles.date).cast("date") if roles.date else F.lit(None).cast("date")).alias("_d")]
    return df.select(*cols, *[F.col(k) for k in keep])


def drop_null_key(df: DataFrame, key: str) -> DataFrame:
    """Leave out rows whose breakdown key is null (empty strings stay)."""
    return df.where(F.col(key).isNotNull())
