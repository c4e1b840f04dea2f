"""Finding the revenue columns of files whose headers say nothing."""

from __future__ import annotations

import random

from revlens.plans import ingest
from revlens.sources.column_roles import match_roles, profile
from revlens.sources.csv_tables import revenue_table

KNOWN = {"revenue": ("revenue", "total_revenue", "amount", "año_total"), "quantity": ("quantity", "qty", "units_sold"),
         "product": ("product", "product_name", "item")}


def made_up_sales(n=60):
    """Made-up sales: code, channel, units, time of change, amount, time of sale, name, note, a figure per customer."""
    r = random.Random(7)
    names = [f"{a} {b}" for a in ("Oak", "Pine", "Elm", "Ash", "Fir") for b in ("Shelf", "Bench", "Stool", "Table")]
    rows = []
    for i in range(n):
        name, units = r.choice(names), r.randint(1, 5)
        rows.append([f"SO-{i:05}", r.choice(["web", "store", "NA"]), str(units), f"2024-06-{i % 28 + 1:02}", f"{units * (10 + 5 * (len(name) % 3)):.2f}",
                     f"{i % 12 + 1}/3/2023" if i % 5 else "soon", name, "please call before the delivery and ring twice", f"{r.uniform(50, 900):.2f}"])
    return rows


def tables(spark, rows, file=1):
    values = [(file, i, p, v) for i, row in enumerate(rows) for p, v in enumerate(row)]
    return (spark.createDataFrame(values, "file_id long, record_no long, position int, value string"),
            spark.createDataFrame([(file, p, f"f{p}") for p in range(len(rows[0]))], "file_id long, position int, column_name string"))


def test_roles_come_from_values(spark):
    long, names = tables(spark, made_up_sales())
    got = {r.position: r.role for r in match_roles(names, profile(long)).collect()}
    assert got == {0: None, 1: None, 2: "quantity", 3: None, 4: "revenue", 5: "date", 6: "product", 7: None, 8: None}


def test_columns_without_fitting_values_have_no_role(spark):
    long, names = tables(spark, [["web", None, "", "AB-1"], ["store", None, "NA", "AB-2"], ["web", None, "null", "AB-3"]])
    assert [r.role for r in match_roles(names, profile(long)).collect()] == [None] * 4
    assert {r.role for r in match_roles(names, profile(long.limit(0))).collect()} == {None}


def test_typed_rows_of_a_file_with_unknown_headers(spark):
    rows = made_up_sales()
    long, names = tables(spark, rows)
    data = spark.createDataFrame([(1, i, row) for i, row in enumerate(rows)], "file_id long, record_index long, fields array<string>")
    plain = revenue_table(data, names).first()
    assert plain.revenue is None and plain.product is None
    got = revenue_table(data, names, matched=match_roles(names, profile(long))).orderBy("record_no").collect()
    assert [(r.product, r.quantity, r.revenue) for r in got] == [(r[6], float(r[2]), float(r[4])) for r in rows]
    assert got[1].txn_date.month == 2 and got[0].region is None
    # A column that its header gives another role isn't used twice.
    named = names.replace({"f4": "quantity"}, subset=["column_name"])
    first = revenue_table(data, named, matched=match_roles(names, profile(long))).orderBy("record_no").first()
    assert first.quantity == float(rows[0][4]) and first.revenue is None


def test_named_columns_are_found_without_their_names(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        rows = ingest.match_column_roles(spark, f"{data_dir}/{folder}").collect()
        for role, headers in KNOWN.items():
            named = [r for r in rows if r.column_name in headers]
            assert sum(r.role == role for r in named) >= 0.9 * len(named)
        given = [(r.file_id, r.role) for r in rows if r.role]
        assert len(given) == len(set(given))
