"""Physical plans: pruned scans, map-side aggregation, one scan for grouping sets, no Python."""

from __future__ import annotations

from revlens.plans import ingest, revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_headline_reads_only_needed_columns(spark, data_dir):
    p = _plan(revenue.total_revenue(spark, f"{data_dir}/sf0.001"))
    schema = p.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("order_ref", "product", "region", "channel", "loaded_at", "txn_id", "file_id"):
        assert unused not in schema, schema
    assert "revenue" in schema


def test_filters_reach_the_scan(spark, data_dir):
    p = _plan(revenue.product_revenue(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(product)]" in p


def test_top_products_is_a_top_k(spark, data_dir):
    p = _plan(revenue.top_products(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in p
    assert "partial_sum" in p or "HashAggregate" in p


def test_multi_segment_scans_once(spark, data_dir):
    from revlens.operators.roles import TRANSACTION_ROLES
    from revlens.operators.segments import breakdown_totals
    tx = revenue.transactions(spark, f"{data_dir}/sf0.001")
    p = _plan(breakdown_totals(tx, ["region", "channel"], TRANSACTION_ROLES))
    assert "Expand" in p
    assert p.count("FileScan parquet") == 1


def test_report_sections_share_one_scan(spark, data_dir):
    """All sections come from one aggregate; the finished report reads stored tables only."""
    from revlens.operators import report
    from revlens.operators.roles import TRANSACTION_ROLES
    tx = revenue.transactions(spark, f"{data_dir}/sf0.001")
    assert _plan(report.report_totals(tx, TRANSACTION_ROLES, ["region", "channel"])).count("FileScan parquet") == 1
    p = _plan(report.analysis_report(tx, TRANSACTION_ROLES, ["region", "channel"]))
    assert "FileScan parquet" in p and "transactions.parquet" not in p


def test_no_python_in_revenue_and_csv_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in [revenue.mom_growth(spark, folder), revenue.segment_analysis(spark, folder),
               ingest.scan_csv(spark, folder), ingest.infer_types(spark, folder)]:
        p = _plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p
