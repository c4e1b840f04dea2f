"""Every report that ships a reference query agrees with DuckDB on the test tables."""

from __future__ import annotations

import duckdb
import pytest

from revlens.compare import diff
from revlens.plans import history, ingest, reference_sql, reference_sql_names, reports, runs, revenue, streams

TABLES = ["transactions", "source_files", "csv_lines", "workbook_cells", "analysis_runs", "run_log"]
MODULES = [revenue, history, ingest, runs, reports, streams]


def _plan(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(reference_sql(name)).fetchall()
    cols = [d[0] for d in con.description]
    df = _plan(name)(spark, folder)
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), want)
    assert not only_spark and not only_duck, (only_spark[:3], only_duck[:3])


def test_revenue_queries_order(spark, data_dir):
    top = revenue.top_products(spark, f"{data_dir}/sf0.001").orderBy("rank").collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    assert all(a.total_revenue >= b.total_revenue for a, b in zip(top, top[1:]))
    months = [r.month for r in revenue.monthly_trend(spark, f"{data_dir}/sf0.001").orderBy("month").collect()]
    assert all((b.year * 12 + b.month) - (a.year * 12 + a.month) == 1 for a, b in zip(months, months[1:]))
