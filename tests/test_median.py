"""The distributed exact median against a sorted-list median, over one and over many value ranges."""

from __future__ import annotations

import random
import statistics

import pytest

from revlens.operators import median as med


def _exact(values):
    vals = [v for v in values if v is not None and v == v]
    return statistics.median(vals) if vals else None


@pytest.fixture(params=["true", "false"])
def ranges(spark, request):
    """Small ranges joined into one, or kept apart so that the middle can fall between two."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, request.param)
    yield
    spark.conf.unset(setting)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1001])
def test_global_median_matches_sorting(spark, ranges, n):
    rnd = random.Random(n)
    vals = [round(rnd.uniform(-100, 1000), 2) for _ in range(n)]
    got = med.exact_median(_frame(spark, [("a", v) for v in vals]), "v").first()["median"]
    assert got == pytest.approx(_exact(vals))


def test_hot_value_and_nan(spark, ranges):
    rnd = random.Random(7)
    vals = [42.0] * 700 + [rnd.uniform(0, 100) for _ in range(1300)] + [float("nan")] * 5 + [None] * 5
    got = med.exact_median(_frame(spark, [("a", v) for v in vals]), "v").first()["median"]
    assert got == pytest.approx(_exact(vals))


def test_keyed_medians(spark, ranges):
    rnd = random.Random(3)
    rows = []
    for g, n in [("big", 3000), ("small", 4), ("one", 1), ("even", 6)]:
        rows += [(g, float(rnd.randint(0, 500))) for _ in range(n)]
    rows += [("hot", 5.0)] * 900 + [("hot", float(i)) for i in range(100)]
    rows += [("none", None)]
    got = {r.g: r.median for r in med.exact_median(_frame(spark, rows), "v", ["g"]).collect()}
    expect = {}
    for g in {r[0] for r in rows}:
        m = _exact([v for k, v in rows if k == g])
        if m is not None:
            expect[g] = m
    assert set(got) == set(expect)
    for g, m in expect.items():
        assert got[g] == pytest.approx(m), g


def test_empty_global_median(spark):
    assert med.exact_median(_frame(spark, []), "v").first()["median"] is None


def test_approx_median_rank_guarantee(spark):
    rnd = random.Random(11)
    vals = [rnd.uniform(0, 1000) for _ in range(20000)]
    row = med.approx_median(_frame(spark, [("a", v) for v in vals]), "v").first()
    ordered = sorted(vals)
    rank = ordered.index(row.approx_median) + 1
    assert abs(rank - len(vals) / 2) <= 0.001 * len(vals)
    assert row.num_values == len(vals)
