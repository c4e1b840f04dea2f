"""Executing many analysis runs at once, checked against the single-table report."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from revlens import RevenueRoles
from revlens.operators import report
from revlens.plans.batch import batch_report_runs

# Everything below is made up for the test: two CSV uploads, one workbook, a
# missing file, an unsupported file, five runs and their stage events.
CSV_A = ["Order Date,Product,Region,Qty,Total Revenue ($)",
         "2025-01-05,Lamp,North,2,100.00", "2025-01-20,Mug,South,1,\"1,250.50\"", "2025-03-02,Lamp,North,NA,80",
         "bad,Vase,,3,40", "2025-03-30,Mug,South,1,-20"]
CSV_B = ["revenue,product", "5,x"]


@pytest.fixture()
def folder(spark, scratch):
    ts = dt.datetime(2025, 4, 1)
    files = [(1, "/landing/t1/2025/04/a.csv", ts, 100, True, None, None),
             (2, "/landing/t1/2025/04/b.CSV", ts, 10, True, None, None),
             (3, "/landing/t2/2025/04/c.xlsx", ts, 10, True, "Data", 1900),
             (4, "/landing/t2/2025/04/gone.csv", ts, None, False, None, None),
             (5, "/landing/t2/2025/04/d.txt", ts, 5, True, None, None)]
    spark.createDataFrame(files, "file_id long, path string, uploaded_at timestamp_ntz, size_bytes long, "
                                 "present boolean, sheet_name string, date_system int") \
        .write.parquet(f"{scratch}/source_files.parquet")
    lines = [(1, i + 1, line) for i, line in enumerate(CSV_A)] + [(2, i + 1, line) for i, line in enumerate(CSV_B)]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{scratch}/csv_lines.parquet")
    cells = [(3, 0, "Data", 1, 1, "s", "Date", False), (3, 0, "Data", 1, 2, "s", "Revenue", False),
             (3, 0, "Data", 2, 1, "n", "45662", True), (3, 0, "Data", 2, 2, "n", "10", False),
             (3, 0, "Data", 3, 1, "n", "45700", True), (3, 0, "Data", 3, 2, "n", "30", False)]
    spark.createDataFrame(cells, "file_id long, sheet_index int, sheet_name string, row_num int, col_num int, "
                                 "cell_kind string, raw_value string, date_styled boolean") \
        .write.parquet(f"{scratch}/workbook_cells.parquet")
    runs = [(11, 1, ts, "out", "Total Revenue ($)", "qty", "order_date", "product", ["region", "Region", "zone"], 1, True),
            (12, 2, ts, "out", "price", "quantity", "date", "product", [], None, True),
            (13, 3, ts, "out", "revenue", "quantity", "date", "product", [], None, False),
            (14, 4, ts, "out", "revenue", "quantity", "date", "product", [], None, True),
            (15, 5, ts, "out", "revenue", "quantity", "date", "product", [], None, True),
            (16, 1, ts, "out", "revenue", "quantity", "date", "product", [], None, True)]
    spark.createDataFrame(runs, "run_id long, file_id long, requested_at timestamp_ntz, output_dir string, "
                                "revenue_col string, quantity_col string, date_col string, product_col string, "
                                "segment_cols array<string>, top_n int, generate_charts boolean") \
        .write.parquet(f"{scratch}/analysis_runs.parquet")
    log = [(16, 1, "save", "ok", ts, None)]
    spark.createDataFrame(log, "run_id long, attempt int, stage string, status string, logged_at timestamp_ntz, "
                               "message string").write.parquet(f"{scratch}/run_log.parquet")
    return scratch


def _doc(path):
    files = glob.glob(path + "/part-*")
    assert len(files) == 1

    def no_constants(c):
        raise ValueError(c)
    return json.loads(open(files[0]).read(), parse_constant=no_constants)


def test_batch_statuses_and_reports(spark, folder, scratch):
    out = {r.run_id: r for r in batch_report_runs(spark, folder, scratch + "/reports").collect()}
    assert {k: v.status for k, v in out.items()} == {11: "saved", 12: "failed", 13: "saved", 14: "failed",
                                                     15: "failed", 16: "already_saved"}
    assert out[12].message == "Missing required columns: ['price']"
    assert out[14].message.startswith("Data file not found")
    assert out[15].message.startswith("Unsupported file format: .txt")

    doc = _doc(out[11].report_path)
    same = spark.createDataFrame(
        [(dt.datetime(2025, 1, 5), "Lamp", "North", 2.0, 100.0), (dt.datetime(2025, 1, 20), "Mug", "South", 1.0, 1250.5),
         (dt.datetime(2025, 3, 2), "Lamp", "North", None, 80.0), (None, "Vase", None, 3.0, 40.0),
         (dt.datetime(2025, 3, 30), "Mug", "South", 1.0, -20.0)],
        "order_date timestamp_ntz, product string, region string, qty double, total_revenue double")
    roles = RevenueRoles(revenue="total_revenue", quantity="qty", date="order_date", product="product")
    want = report.analysis_report(same, roles, ["region"], top_n=1).first().asDict(recursive=True)
    assert doc["summary"] == want["summary"]
    assert doc["top_products"] == want["top_products"]
    assert doc["monthly_trend"] == want["monthly_trend"]
    assert doc["segment_region"] == want["segment_region"]
    assert doc["charts"] == ["revenue_trend", "growth_rates", "top_products", "segment_region"]

    wb = _doc(out[13].report_path)
    assert wb["summary"]["total_revenue"] == 40.0 and wb["charts"] == []
    assert [m["month"] for m in wb["monthly_trend"]] == ["2025-01-31", "2025-02-28"]


def test_a_second_run_keeps_reports_saved_earlier(spark, folder, scratch):
    earlier = f"{scratch}/reports/output_dir=out/run_id=99"
    os.makedirs(earlier)
    with open(f"{earlier}/part-0.txt", "w") as f:
        f.write("{}")
    first = {r.run_id: r.report_path for r in batch_report_runs(spark, folder, f"{scratch}/reports").collect()}
    assert first == {r.run_id: r.report_path for r in batch_report_runs(spark, folder, f"{scratch}/reports").collect()}
    assert os.listdir(earlier) == ["part-0.txt"]
    assert all(_doc(path) for path in first.values() if path)


def test_a_stopped_batch_goes_on_at_its_stage(spark, folder, scratch):
    """Stopped after each stage in turn, the last call finds all but the save done and writes the same reports."""
    whole = {r.run_id: r.report_path for r in batch_report_runs(spark, folder, f"{scratch}/whole").collect()}
    base = f"{scratch}/stopped"
    for stage in ("analyze", "report"):
        status = {r.run_id: r.status for r in batch_report_runs(spark, folder, base, stop_after=stage).collect()}
        assert status == {11: "stopped", 12: "failed", 13: "stopped", 14: "failed", 15: "failed", 16: "already_saved"}
        assert not os.path.exists(base)
    last = {r.run_id: r for r in batch_report_runs(spark, folder, base).collect()}
    assert (last[11].status, last[13].status) == ("saved", "saved")
    assert all(_doc(last[i].report_path) == _doc(whole[i]) for i in (11, 13))
    for stage, table in (("load", "rows"), ("analyze", "sections"), ("charts", "charts"), ("report", "documents")):
        calls = spark.read.parquet(f"{base}_stages/{stage}/{table}").where("run_id IN (11, 13)").groupBy("run_id").agg(F.count_distinct("call").alias("n")).collect()
        assert {r.run_id: r.n for r in calls} == {11: 1, 13: 1}, stage
