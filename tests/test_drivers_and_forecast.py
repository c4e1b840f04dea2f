"""What moves revenue, and what it will be, on small made-up tables and on the test tables."""

from __future__ import annotations

import datetime as dt
from statistics import median

from revlens.operators import drivers
from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.plans import revenue

NAN = float("nan")
SCHEMA = "txn_date timestamp_ntz, product string, region string, quantity double, revenue double"


def line(month, revenue, quantity=1.0, product="Rug", region="East", year=2024):
    return dt.datetime(year, month, 28, 23, 59, 59) if month else None, product, region, quantity, revenue


def test_change_is_split_into_units_and_price(spark):
    rows = spark.createDataFrame([
        line(1, 100.0, 10.0), line(2, 180.0, 15.0), line(2, 12.0, 1.0),   # 10 each, then 12 each
        line(4, 24.0, 2.0),                                               # nothing in March
        line(2, 5.0, -1.0, "Lamp"), line(3, 9.0, 3.0, "Lamp"),            # units below 0: no price
        line(3, 7.0, NAN), line(3, None), line(None, 9.0), line(3, 9.0, product=None),
    ], SCHEMA)
    got = {(r.product, r.month.month): tuple(r)[2:] for r in drivers.growth_drivers(rows, ROLES).collect()}
    assert got == {
        ("Rug", 2): (192.0, 100.0, 16.0, 10.0, 60.0, 32.0),
        ("Rug", 3): (0.0, 192.0, 0.0, 16.0, -192.0, 0.0),
        ("Rug", 4): (24.0, 0.0, 2.0, 0.0, 24.0, 0.0),
        ("Lamp", 2): (5.0, 0.0, -1.0, 0.0, 5.0, 0.0),
        ("Lamp", 3): (9.0, 5.0, 3.0, -1.0, 4.0, 0.0),
        ("Lamp", 4): (0.0, 9.0, 0.0, 3.0, -9.0, 0.0),
    }
    assert drivers.growth_drivers(rows.limit(0), ROLES).collect() == []


def test_effects_add_up_to_the_change(spark, data_dir):
    off = revenue.growth_drivers(spark, f"{data_dir}/odd").where(
        "abs(volume_effect + price_effect - (revenue - previous_revenue)) > 0.01")
    assert off.count() == 0


def test_forecast_beats_last_years_figures(spark, data_dir):
    for folder in ("sf0.001", "sf0.01"):
        rows = revenue.revenue_forecast(spark, f"{data_dir}/{folder}").where("actual_revenue is not null").collect()
        trend = {(r.region, r.month.year, r.month.month): r.total_revenue for r in revenue.monthly_trend_by_region(spark, f"{data_dir}/{folder}").collect()}
        last_year = sum(abs(r.actual_revenue - trend.get((r.region, r.month.year - 1, r.month.month), 0.0)) for r in rows)
        assert sum(abs(r.actual_revenue - r.forecast_revenue) for r in rows) <= last_year
