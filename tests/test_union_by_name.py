"""Reading several CSV uploads as one table matched by column name."""

from __future__ import annotations

import datetime as dt

from revlens.plans.ingest import Uploads, multi_file_csv_union, union_by_name


def test_reordered_columns_line_up_and_ambiguous_headers_are_refused(spark, scratch):
    ts = dt.datetime(2025, 1, 1)
    files = [(1, "/landing/acme/2025/01/a.csv", ts, True, None, None),
             (2, "/landing/acme/2025/01/b.csv", ts, True, None, None),
             (3, "/landing/acme/2025/01/c.csv", ts, True, None, None),
             (4, "/landing/zeta/2025/01/d.csv", ts, True, None, None),
             (5, "/landing/yola/2025/01/e.csv", ts, True, None, None)]
    spark.createDataFrame(files, "file_id long, path string, uploaded_at timestamp_ntz, present boolean, "
                                 "sheet_name string, date_system int").write.parquet(f"{scratch}/source_files.parquet")
    # Made-up uploads for the test: b has the columns of a in another order,
    # c repeats a header after cleaning, d has a blank header, e really calls one unnamed_x.
    lines = [(1, 1, "Product,Revenue"), (1, 2, "lamp,10"),
             (2, 1, "revenue,PRODUCT"), (2, 2, "20,mug"),
             (3, 1, "Notes,notes"), (3, 2, "x,y"),
             (4, 1, "Revenue,"), (4, 2, "5,z"),
             (5, 1, "unnamed_x"), (5, 2, "7")]
    spark.createDataFrame(lines, "file_id long, line_no int, line string").write.parquet(f"{scratch}/csv_lines.parquet")

    values, refused = union_by_name(Uploads(spark, scratch))
    assert {r.file_id for r in refused.collect()} == {3, 4}
    got = sorted((r.file_id, r.column_name, r.value) for r in values.collect())
    assert got == [(1, "product", "lamp"), (1, "revenue", "10"), (2, "product", "mug"), (2, "revenue", "20"), (5, "unnamed_x", "7")]

    summary = {(r.tenant, r.column_name): (r.files_with_column, r.files, r.consistent)
               for r in multi_file_csv_union(spark, scratch, f"{scratch}/union").collect()}
    assert spark.read.parquet(f"{scratch}/union/values").count() == 5
    assert summary[("acme", "product")] == (2, 3, False)
    assert summary[("acme", "notes_1")] == (1, 3, False)
    assert summary[("zeta", "unnamed_1")] == (1, 1, True)
