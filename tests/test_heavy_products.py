"""The bounded summary of heavy products against exact totals."""

from __future__ import annotations

import random

from revlens.operators.roles import TRANSACTION_ROLES as ROLES
from revlens.plans import streams
from revlens.streaming.heavy_products import read_heavy_products, run_heavy_products
from revlens.streaming.revenue import StreamTarget
from revlens.streaming.tables import VersionedTable, stream_table

SCHEMA = "product string, revenue double, quantity double, txn_date timestamp_ntz"


def test_state_stays_bounded_and_keeps_heavy_products(spark, scratch):
    """More products than places in every batch, in three batches with a restart after each."""
    r, counters, exact = random.Random(3), 50, {}
    target = StreamTarget.under(f"{scratch}/heavy")
    for part in range(3):
        rows = [(f"rare {part} {i}", 1.0 + r.random(), None, None) for i in range(400)]
        rows += [("lamp", 10.0, None, None)] * 60 + [(f"rug {part}", 5.0, None, None)] * 30
        for product, amount, *_ in rows:
            exact[product] = exact.get(product, 0.0) + amount
        rows += [(None, 1e6, None, None), ("lamp", float("nan"), None, None), ("lamp", -1e6, None, None), ("lamp", None, None, None)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/sales.parquet/part={part}")
        run_heavy_products(stream_table(spark, scratch, "sales"), ROLES, target, counters).awaitTermination()
        run_heavy_products(stream_table(spark, scratch, "sales"), ROLES, target, counters).awaitTermination()  # nothing new
        total = sum(exact.values())
        kept = {x.product: x.amount for x in VersionedTable(target.table).read(spark).collect()}
        assert len(kept) <= counters + 1 and abs(kept.pop(None) - total) < 1e-6
        assert all(-1e-6 <= exact[p] - a <= total / (counters + 1) for p, a in kept.items())
        assert all(p in kept for p, a in exact.items() if a > total / (counters + 1))
    found = {x.product: x.gross_total for x in read_heavy_products(spark, target, share=0.2).collect()}
    assert list(found) == ["lamp"] and abs(found["lamp"] - total) < 1e-6


def test_no_sales(spark, scratch):
    spark.createDataFrame([(None, 1.0, None, None), ("rug", -1.0, None, None)], SCHEMA).write.parquet(f"{scratch}/transactions.parquet")
    assert streams.stream_heavy_products(spark, scratch).collect() == []


def test_heavy_products_of_the_test_tables(spark, data_dir):
    found = {r.product: r for r in streams.stream_heavy_products(spark, f"{data_dir}/sf0.01").collect()}
    sales = spark.read.parquet(f"{data_dir}/sf0.01/transactions.parquet").where("product is not null and revenue > 0 and not isnan(revenue)")
    exact = {r["product"]: r["sum(revenue)"] for r in sales.groupBy("product").sum("revenue").collect()}
    total = sum(exact.values())
    assert {p for p, a in exact.items() if a >= 0.01 * total} <= set(found)
    for product, r in found.items():
        assert exact[product] >= 0.009 * total and abs(r.estimated_revenue - exact[product]) <= 0.001 * total
        assert abs(r.gross_total - total) < 1e-6 * total
