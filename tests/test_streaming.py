"""Streams give the batch answers and survive restarts without re-counting rows."""

from __future__ import annotations

import datetime as dt

from revlens import RevenueRoles
from revlens.operators import metrics, trends
from revlens.operators.upsert import MonthlyUpsert
from revlens.streaming import revenue
from revlens.streaming.revenue import StreamTarget
from revlens.streaming.tables import VersionedTable, stream_table

ROLES = RevenueRoles(date="txn_date")
SCHEMA = "txn_date timestamp_ntz, product string, region string, quantity double, revenue double, loaded_at timestamp_ntz"


def _rows(day: int, n: int):
    # Made-up sale rows for the test, loaded on 2025-04-<day>.
    return [(dt.datetime(2025, 1 + (i % 3), 1 + i % 27), f"p{i % 4}", ["North", None, "South"][i % 3], 1.0,
             float(i * day) if i % 5 else float("nan"), dt.datetime(2025, 4, day)) for i in range(n)]


def _land(spark, folder: str, part: str, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{folder}/revenue.parquet/{part}")


def test_restart_neither_loses_nor_recounts(spark, scratch):
    land = scratch + "/landing"
    _land(spark, land, "part=1", _rows(1, 30))
    target = StreamTarget.under(scratch + "/monthly")
    stream = stream_table(spark, land, "revenue")
    revenue.run_monthly_trend(stream, ROLES, target).awaitTermination()
    first = {r.month: r.total_revenue for r in revenue.read_monthly_trend(spark, target).collect()}
    revenue.run_monthly_trend(stream_table(spark, land, "revenue"), ROLES, target).awaitTermination()
    again = {r.month: r.total_revenue for r in revenue.read_monthly_trend(spark, target).collect()}
    assert first == again
    _land(spark, land, "part=2", _rows(2, 20))
    revenue.run_monthly_trend(stream_table(spark, land, "revenue"), ROLES, target).awaitTermination()
    final = revenue.read_monthly_trend(spark, target).collect()
    batch = trends.monthly_trend(spark.read.parquet(f"{land}/revenue.parquet"), ROLES).collect()
    assert sorted((r.month, r.total_revenue, r.num_orders) for r in final) == \
        sorted((r.month, r.total_revenue, r.num_orders) for r in batch)


def test_top_products_and_summary_streams(spark, scratch):
    land = scratch + "/landing"
    _land(spark, land, "part=1", _rows(1, 40))
    top_t, sum_t = StreamTarget.under(scratch + "/top"), StreamTarget.under(scratch + "/sum")
    revenue.run_top_products(stream_table(spark, land, "revenue"), ROLES, top_t, 3).awaitTermination()
    revenue.run_summary_totals(stream_table(spark, land, "revenue"), ROLES, sum_t).awaitTermination()
    df = spark.read.parquet(f"{land}/revenue.parquet")
    want = [(r["rank"], r.product, r.total_revenue) for r in metrics.top_products(df, ROLES, 3).collect()]
    got = [(r["rank"], r.product, r.total_revenue) for r in revenue.read_top_products(spark, top_t).orderBy("rank").collect()]
    assert got == want
    s = VersionedTable(sum_t.table).read(spark).first()
    h = metrics.headline(df, ROLES).first()
    assert (s.total_revenue, s.num_transactions, s.total_units) == (h.total_revenue, h.num_transactions, h.total_units)


def test_versioned_merge_replaces_keys(spark, scratch):
    t = VersionedTable(scratch + "/vt")
    t.replace(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), 0)
    t.merge(spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string"), ["k"], 1)
    t.merge(spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string"), ["k"], 1)
    assert sorted(tuple(r) for r in t.read(spark).collect()) == [(1, "a"), (2, "B"), (3, "C")]
    assert t.versions(spark) == [0, 1]


def test_monthly_upsert_in_day_batches_equals_one_pass(spark, scratch):
    rows = spark.createDataFrame(_rows(1, 30) + _rows(2, 30) + _rows(3, 10), SCHEMA)
    job = MonthlyUpsert(scratch + "/m", ROLES)
    assert job.merge(rows, until=dt.date(2025, 4, 1)) == dt.date(2025, 4, 1)
    assert job.merge(rows, until=dt.date(2025, 4, 1)) == dt.date(2025, 4, 1)
    assert job.merge(rows) == dt.date(2025, 4, 3)
    late = rows.unionByName(rows.limit(1))  # one more row for a day that is merged already
    assert job.merge(late) == job.merge(late) == dt.date(2025, 4, 3)
    rows = late
    got = sorted((r.month, round(r.total_revenue, 6), r.num_orders) for r in job.current(spark).collect())
    want = sorted((r.month, round(r.total_revenue, 6), r.num_orders) for r in trends.monthly_revenue(rows, ROLES).collect())
    assert got == want


def test_csv_ingest_job_quarantines_rejected_uploads(spark, scratch):
    import datetime as _dt
    from revlens.plans.ingest import csv_ingest_job
    ts = _dt.datetime(2025, 1, 1)
    spark.createDataFrame([(1, "/landing/t/a.csv", ts, True, None, None), (2, "/landing/t/b.csv", ts, True, None, None)],
                          "file_id long, path string, uploaded_at timestamp_ntz, present boolean, sheet_name string, "
                          "date_system int").write.parquet(f"{scratch}/source_files.parquet")
    # Made-up uploads for the test: file 2 has a record longer than its header.
    lines = [(1, 1, "Date,Product,Revenue"), (1, 2, "2025-01-05,Lamp,10"),
             (2, 1, "product,revenue"), (2, 2, "x,1,extra")]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{scratch}/csv_lines.parquet")
    out = csv_ingest_job(spark, scratch, scratch + "/typed")
    rows = out.collect()
    assert [(r.file_id, r.product, r.revenue, r.txn_date) for r in rows] == [(1, "Lamp", 10.0, dt.datetime(2025, 1, 5))]
    quarantined = spark.read.parquet(scratch + "/typed_quarantine").collect()
    assert {r.file_id for r in quarantined} == {2} and len(quarantined) == 2


def test_run_status_stream_ignores_repeats_across_restarts(spark, scratch):
    from revlens.operators import runs
    land = scratch + "/landing"
    t0 = dt.datetime(2025, 5, 1)
    schema = "run_id long, attempt int, stage string, status string, logged_at timestamp_ntz, message string"
    # Made-up stage events for the test; the second batch repeats one event exactly.
    first = [(1, 1, "load", "started", t0, None), (1, 1, "load", "failed", t0, "disk"),
             (2, 1, "load", "started", t0, None)]
    second = [(1, 1, "load", "failed", t0, "disk"), (1, 2, "load", "started", t0, None),
              (2, 1, "save", "ok", t0, None)]
    spark.createDataFrame(first, schema).write.parquet(f"{land}/run_log.parquet/part=1")
    run_table = spark.createDataFrame([(1,), (2,), (3,)], "run_id long")
    target = StreamTarget.under(scratch + "/status")
    revenue.run_run_status(stream_table(spark, land, "run_log"), target).awaitTermination()
    spark.createDataFrame(second, schema).write.parquet(f"{land}/run_log.parquet/part=2")
    revenue.run_run_status(stream_table(spark, land, "run_log"), target).awaitTermination()
    got = {r.run_id: (r.attempts, r.state) for r in revenue.read_run_status(spark, target, run_table).collect()}
    log = spark.createDataFrame(first + second, schema)
    want = {r.run_id: (r.attempts, r.state) for r in runs.run_status(run_table, log).collect()}
    assert got == want == {1: (2, "stopped"), 2: (1, "done"), 3: (0, "never_started")}


def test_csv_stream_ingest_loads_each_upload_once(spark, scratch):
    from revlens.streaming.ingest import read_csv_ingest, run_csv_ingest
    ts = dt.datetime(2025, 2, 1)
    schema = "file_id long, path string, uploaded_at timestamp_ntz, present boolean, sheet_name string, date_system int"
    # Made-up uploads for the test: two small CSV files listed in two landings.
    lines = [(1, 1, "date,product,revenue"), (1, 2, "2025-01-05,lamp,10"),
             (2, 1, "Revenue,Product"), (2, 2, "7,mug"), (2, 3, "3,vase")]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{scratch}/csv_lines.parquet")
    spark.createDataFrame([(1, "/landing/t/a.csv", ts, True, None, None)], schema) \
        .write.parquet(f"{scratch}/source_files.parquet/part=1")
    target = StreamTarget.under(scratch + "/ingest")
    run_csv_ingest(spark, scratch, stream_table(spark, scratch, "source_files"), target).awaitTermination()
    spark.createDataFrame([(2, "/landing/t/b.csv", ts, True, None, None)], schema) \
        .write.parquet(f"{scratch}/source_files.parquet/part=2")
    run_csv_ingest(spark, scratch, stream_table(spark, scratch, "source_files"), target).awaitTermination()
    run_csv_ingest(spark, scratch, stream_table(spark, scratch, "source_files"), target).awaitTermination()
    got = sorted((r.file_id, r.record_no, r.product, r.revenue) for r in read_csv_ingest(spark, target).collect())
    assert got == [(1, 1, "lamp", 10.0), (2, 1, "mug", 7.0), (2, 2, "vase", 3.0)]
