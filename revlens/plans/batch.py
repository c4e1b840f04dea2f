"""Executing every requested analysis run as one set of Spark jobs.

Each run names an uploaded file, role columns, segment columns, ``top_n`` and
whether charts apply. Instead of looping over runs, the job keys everything by
``run_id``: the uploads are read once (CSV records and workbook rows as
``(file, record, column, value)``), each run's role and segment columns are
bound by name, and every report section is a grouped aggregation or window
partitioned by run. Runs whose file cannot be read, or whose revenue column is
missing, are reported as failed with the reason. Each report is written as one
strict JSON document to ``<base>/output_dir=<dir>/run_id=<id>/``.

Every stage stores its results and logs which runs came through it (see
:mod:`revlens.plans.run_stages`). A run goes on at the stage where its last attempt
stopped, and a saved run is not redone. A run stopped elsewhere, whose earlier
results are not stored here, starts at the first stage without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from revlens.functions.labels import period_label, round_money
from revlens.functions.measures import mean_or_null, revenue_measures, truncated_units
from revlens.functions.text import clean_name, parse_revenue_date
from revlens.operators import runs as run_ops
from revlens.operators.median import exact_median
from revlens.operators.ranking import ranked, share_of_total
from revlens.operators.report import finite
from revlens.operators.trends import gap_free
from revlens.plans.run_stages import RunStages
from revlens.sources import csv_tables, csv_text, dispatch, workbooks
from revlens.sources.staging import materialize, scratch_folder
from revlens.tables import read_table

ROLES = ("revenue", "quantity", "date", "product")
DEFAULT_TOP_N = 10


def upload_values(u) -> DataFrame:
    """Every loadable upload as ``(file_id, rec, column_name, value)`` text cells."""
    csv = u.long.join(u.loaded_names.select("file_id", "position", "column_name"), ["file_id", "position"]) \
        .select("file_id", F.col("record_no").alias("rec"), "column_name", "value")
    wb = workbooks.sheet_rows(u.cells, u.workbook_files) \
        .select("file_id", F.col("row_no").alias("rec"), "column_name", "value")
    return csv.unionByName(wb)


def upload_columns(u) -> DataFrame:
    """Column names of every loadable upload (CSV headers and workbook sheet headers)."""
    csv = u.loaded_names.select("file_id", "column_name")
    wb = workbooks.sheet_columns(u.cells, u.workbook_files).select("file_id", "column_name")
    return csv.unionByName(wb)


def bind_run_columns(run_table: DataFrame, columns: DataFrame) -> DataFrame:
    """Per run and wanted name: the column it binds to (as given, else cleaned), or null.

    Output: run_id, file_id, kind (a role or ``segment``), ord, given, bound.
    """
    roles = run_table.select("run_id", "file_id", F.explode(F.array(*[
        F.struct(F.lit(r).alias("kind"), F.lit(0).alias("ord"), F.col(f"{r}_col").alias("given")) for r in ROLES
    ])).alias("x")).select("run_id", "file_id", "x.*")
    segs = run_table.select("run_id", "file_id", F.posexplode("segment_cols").alias("ord", "given")) \
        .select("run_id", "file_id", F.lit("segment").alias("kind"), "ord", "given")
    wanted = roles.unionByName(segs).withColumn("_clean", clean_name(F.col("given")))
    exact = columns.select("file_id", F.col("column_name").alias("given"), F.lit(True).alias("_exact"))
    cleaned = columns.select("file_id", F.col("column_name").alias("_clean"), F.lit(True).alias("_cleaned"))
    hits = wanted.join(exact, ["file_id", "given"], "left").join(cleaned, ["file_id", "_clean"], "left")
    return hits.select("run_id", "file_id", "kind", "ord", "given",
                       F.when(F.col("_exact"), F.col("given")).when(F.col("_cleaned"), F.col("_clean")).alias("bound"))


def _typed_rows(values: DataFrame, bindings: DataFrame) -> DataFrame:
    """Per run and record: typed revenue, quantity, date and product text."""
    role_cols = bindings.where(F.col("kind") != "segment").where(F.col("bound").isNotNull()) \
        .select("run_id", "file_id", "kind", F.col("bound").alias("column_name"))
    cells = values.join(role_cols, ["file_id", "column_name"])
    wide = cells.groupBy("run_id", "rec").pivot("kind", list(ROLES)).agg(F.first("value"))
    return wide.select(
        "run_id", "rec",
        csv_tables.money_value(F.col("revenue")).alias("_rev"),
        csv_tables.money_value(F.col("quantity")).alias("_qty"),
        parse_revenue_date(csv_tables.null_token(F.col("date"))).alias("_ts"),
        csv_tables.null_token(F.col("product")).alias("product"),
    ).withColumn("_m", F.trunc("_ts", "month")).withColumn("_d", F.col("_ts").cast("date"))


def _segment_rows(values: DataFrame, bindings: DataFrame, typed: DataFrame) -> DataFrame:
    seg_cols = bindings.where((F.col("kind") == "segment") & F.col("bound").isNotNull()) \
        .groupBy("run_id", "file_id", "bound").agg(F.min("ord").alias("ord")) \
        .select("run_id", "file_id", F.col("bound").alias("column_name"), "ord")
    cells = values.join(seg_cols, ["file_id", "column_name"]).select(
        "run_id", "rec", F.col("column_name").alias("segment"), "ord",
        csv_tables.null_token(F.col("value")).alias("value"))
    return cells.where(F.col("value").isNotNull()).join(typed.select("run_id", "rec", "_rev"), ["run_id", "rec"])


def _struct_of(df: DataFrame, names: list[str], rename: dict[str, Column] | None = None) -> Column:
    """A struct of ``names`` with non-finite doubles as nulls (JSON has no infinity)."""
    rename = rename or {}
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[(rename[n] if n in rename else finite(F.col(n), types[n])).alias(n) for n in names])


def _sorted_section(df: DataFrame, keys: list[str], order: str, item: Column, name: str) -> DataFrame:
    """Per ``keys`` group, the items as one array sorted by ``order`` (bounded per run)."""
    arr = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("_k"), item.alias("_v"))))
                                .alias("_a"))
    return arr.select(*keys, F.transform("_a", lambda x: x["_v"]).alias(name))


JSON_OPTIONS = {"ignoreNullFields": "false"}


def run_sections(typed: DataFrame, segs: DataFrame, todo: DataFrame) -> DataFrame:
    """One row per run: the report's summary, top products, trend and segments (``_seg_text``, JSON without braces)."""
    k = ["run_id"]
    head = typed.groupBy("run_id").agg(
        F.coalesce(F.sum("_rev").cast("double"), F.lit(0.0)).alias("total_revenue"),
        truncated_units(F.sum("_qty")).alias("total_units"),
        mean_or_null(F.sum("_rev"), F.count("_rev")).alias("avg_order_value"),
        F.count("_rev").alias("num_transactions"),
        F.stddev_samp("_rev").cast("double").alias("revenue_std"),
        F.min("_d").alias("_start"), F.max("_d").alias("_end"))
    med = exact_median(typed, "_rev", k, out="median_order_value")
    head = head.join(med, k, "left")
    money = ["total_revenue", "avg_order_value", "median_order_value", "revenue_std"]
    summary = head.select("run_id", _struct_of(
        head, ["total_revenue", "total_units", "avg_order_value", "median_order_value", "num_transactions",
               "revenue_std", "period"],
        {**{m: finite(round_money(F.col(m)), DoubleType()) for m in money},
         "period": period_label(F.col("_start"), F.col("_end"))}).alias("summary"))

    prod = typed.where(F.col("product").isNotNull()).groupBy("run_id", "product").agg(*revenue_measures(F.col("_rev")))
    ranked_prod = ranked(prod, [F.desc("total_revenue"), F.asc("product")], k, out="_rank") \
        .join(todo.select("run_id", "_top_n"), k).where(F.col("_rank") <= F.col("_top_n"))
    top = _sorted_section(ranked_prod, k, "_rank",
                          _struct_of(ranked_prod, ["product", "total_revenue", "num_orders", "avg_revenue"]), "top_products")

    monthly = typed.where(F.col("_m").isNotNull()).groupBy("run_id", "_m").agg(*revenue_measures(F.col("_rev")))
    trend = gap_free(monthly, k)
    trend_sec = _sorted_section(trend, k, "month", _struct_of(
        trend, ["month", "total_revenue", "num_orders", "avg_revenue"],
        {"month": F.date_format("month", "yyyy-MM-dd")}), "monthly_trend")

    per_seg = segs.groupBy("run_id", "segment", "ord", "value").agg(
        *revenue_measures(F.col("_rev"), mean_name="avg_order_value", with_std=True))
    per_seg = ranked(per_seg, [F.desc("total_revenue"), F.asc("value")], ["run_id", "segment"], out="_rank")
    per_seg = share_of_total(per_seg, "total_revenue", ["run_id", "segment"])
    seg_item = _struct_of(per_seg, ["value", "total_revenue", "num_orders", "avg_order_value", "revenue_std",
                                    "revenue_share_pct"])
    seg_arrays = _sorted_section(per_seg, ["run_id", "segment", "ord"], "_rank", seg_item, "_rows")
    # '"segment_<name>":[{"<name>":...}]' — the value key is renamed to the segment column.
    seg_obj = F.to_json(F.create_map(F.concat(F.lit("segment_"), F.col("segment")), F.col("_rows")), JSON_OPTIONS)
    seg_obj = F.replace(seg_obj, F.lit('"value":'), F.concat(F.lit('"'), F.col("segment"), F.lit('":')))
    seg_obj = F.substring(seg_obj, F.lit(2), F.length(seg_obj) - 2)
    seg_json = seg_arrays.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("ord", seg_obj.alias("j")))),
                                 lambda p: p["j"]), ",").alias("_seg_text"))

    doc = todo.select("run_id").join(summary, k, "left").join(top, k, "left").join(trend_sec, k, "left").join(seg_json, k, "left")
    empty = lambda table, name: F.coalesce(name, F.array().cast(table.schema[name].dataType)).alias(name)
    return doc.select("run_id", "summary", empty(top, "top_products"), empty(trend_sec, "monthly_trend"), F.coalesce("_seg_text", F.lit("")).alias("_seg_text"))


def run_charts(sections: DataFrame, todo: DataFrame) -> DataFrame:
    """One row per run: the chart datasets that apply to it."""
    none = F.array().cast("array<string>")
    charts = F.when(F.col("_charts_on"), F.concat(
        F.when(F.size("monthly_trend") > 0, F.array(F.lit("revenue_trend"), F.lit("growth_rates"))).otherwise(none),
        F.when(F.size("top_products") > 0, F.array(F.lit("top_products"))).otherwise(none),
        F.transform(F.col("_segments"), lambda s: F.concat(F.lit("segment_"), s)))).otherwise(none)
    return todo.join(sections, "run_id").select("run_id", charts.alias("charts"))


def run_documents(sections: DataFrame, charts: DataFrame, todo: DataFrame) -> DataFrame:
    """One row per run: output folder and the report document as JSON text."""
    main = F.to_json(F.struct("summary", "top_products", "monthly_trend"), JSON_OPTIONS)
    document = F.concat(
        F.substring(main, F.lit(1), F.length(main) - 1),
        F.when(F.length("_seg_text") > 0, F.concat(F.lit(","), "_seg_text")).otherwise(F.lit("")),
        F.lit(',"charts":'), F.to_json("charts"), F.lit("}"))
    return todo.select("run_id", "output_dir").join(sections, "run_id").join(charts, "run_id").select("run_id", "output_dir", document.alias("document"))


# Characters that Spark escapes as %XX in partition folder names, '%' first.
PATH_ESCAPES = ("%", '"', "#", "'", "*", "/", ":", "=", "?", "\\", "{", "[", "]", "^", "\x7f")


def partition_text(value: Column) -> Column:
    """A value as it appears in a partition folder name written by Spark."""
    out = value
    for ch in PATH_ESCAPES:
        out = F.replace(out, F.lit(ch), F.lit(f"%{ord(ch):02X}"))
    return out


def load_runs(u, runs_t: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bind and type the columns that runs ask for: the runs with the ``reason`` why one can't load, their rows, their segment values."""
    outcome = dispatch.dispatch(u.files).select("file_id", "outcome", F.col("message").alias("_message"))
    missing_sheet = workbooks.missing_sheets(u.cells, u.workbook_files).select("file_id", F.col("reason").alias("_sheet"))
    refused = csv_text.rejected_files(u.structure).select("file_id", F.col("reason").alias("_refused"))
    runs_d = runs_t.join(outcome, "file_id", "left").join(missing_sheet, "file_id", "left").join(refused, "file_id", "left")

    values = materialize(upload_values(u), "run_values")
    bindings = materialize(bind_run_columns(runs_t, upload_columns(u)), "run_bindings")
    revenue_bound = bindings.where(F.col("kind") == "revenue").select("run_id", F.col("bound").alias("_rev_col"))
    known = bindings.where((F.col("kind") == "segment") & F.col("bound").isNotNull()) \
        .groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("ord", "bound"))).alias("_k")) \
        .select("run_id", F.array_distinct(F.transform("_k", lambda x: x["bound"])).alias("_segments"))
    runs_d = runs_d.join(revenue_bound, "run_id", "left").join(known, "run_id", "left")

    reason = (F.when(F.col("outcome").isNull(), F.lit("Data file not found"))
              .when(F.col("outcome").isin("missing", "unsupported"), F.col("_message"))
              .when(F.col("_sheet").isNotNull(), F.col("_sheet"))
              .when(F.col("_refused").isNotNull(), F.col("_refused"))
              .when(F.col("_rev_col").isNull(), F.concat(F.lit("Missing required columns: ['"), F.col("revenue_col"), F.lit("']"))))
    plan = materialize(runs_d.select(
        "run_id", "attempt", "output_dir", reason.alias("message"),
        F.coalesce(F.col("top_n"), F.lit(DEFAULT_TOP_N)).alias("_top_n"),
        F.col("generate_charts").alias("_charts_on"),
        F.coalesce(F.col("_segments"), F.array().cast("array<string>")).alias("_segments")), "run_plan")
    bound = bindings.join(plan.where("message IS NULL").select("run_id"), "run_id", "left_semi")
    typed = materialize(_typed_rows(values, bound), "run_rows")
    return plan, typed, _segment_rows(values, bound, typed)


def batch_report_runs(spark: SparkSession, folder: str, base: str | None = None, stop_after: str | None = None) -> DataFrame:
    """Bring every requested analysis run to its saved report; one result row per run.

    Result columns: run_id, status (``saved``, ``already_saved``, ``failed``, or ``stopped`` if the job was told to
    ``stop_after`` an earlier stage), message and report_path. Reports go below ``base``, stage results to ``<base>_stages``. A
    second call with the same ``base`` goes on where the first one stopped.
    """
    from revlens.plans.ingest import Uploads
    base = (base or scratch_folder(spark, "run_reports")).rstrip("/")
    stages = RunStages(f"{base}_stages")
    runs_t = read_table(spark, folder, "analysis_runs")
    points = run_ops.resume_points(runs_t, stages.log(read_table(spark, folder, "run_log")))
    order = F.array(*[F.lit(s) for s in run_ops.STAGES])
    has = stages.stored(spark).groupBy("run_id").agg(F.collect_set("stage").alias("_stored"))
    stored = F.coalesce("_stored", F.array().cast("array<string>"))
    first_missing = F.element_at(F.filter(order, lambda s: ~F.array_contains(stored, s) | (s == "save")), 1)
    start = F.least(F.array_position(order, F.col("resume_stage")), F.array_position(order, first_missing)).cast("int")
    open_runs = materialize(points.join(has, "run_id", "left").select(
        "run_id", (F.coalesce("last_attempt", F.lit(0)) + 1).alias("attempt"), start.alias("_start")), "open_runs")
    failed = None

    for number, stage in enumerate(run_ops.STAGES, 1):
        skips = open_runs.where(F.col("_start") > number)
        if not skips.isEmpty():
            stages.record(skips, stage)  # it holds in this attempt too
        due = open_runs.where(F.col("_start") <= number)
        if stage == "load":
            fresh = runs_t.join(due.select("run_id", "attempt"), "run_id")
            if not due.isEmpty():
                files = read_table(spark, folder, "source_files").join(fresh.select("file_id"), "file_id", "left_semi")
                plan, typed, segs = load_runs(Uploads(spark, folder, files=files), fresh)
                failed = plan.where("message IS NOT NULL")
                stages.record(failed, stage, "failed")
                stages.save(stage, plan.where("message IS NULL"), plan=plan.where("message IS NULL").drop("message"), rows=typed, segments=segs)
        else:
            due = due if failed is None else due.join(failed, "run_id", "left_anti")
            if not due.isEmpty():
                plan = stages.read("load", "plan", due)
                if stage == "analyze":
                    stages.save(stage, due, sections=run_sections(stages.read("load", "rows", due), stages.read("load", "segments", due), plan))
                elif stage == "charts":
                    stages.save(stage, due, charts=run_charts(stages.read("analyze", "sections", due), plan))
                elif stage == "report":
                    stages.save(stage, due, documents=run_documents(stages.read("analyze", "sections", due), stages.read("charts", "charts", due), plan))
                else:
                    # Only the folders of the runs written now are replaced; reports saved earlier stay.
                    stages.read("report", "documents", due).select("output_dir", "run_id", "document").write.mode("overwrite") \
                        .option("partitionOverwriteMode", "dynamic").partitionBy("output_dir", "run_id").text(base)
                    stages.save(stage, due)
        if stage == stop_after:
            break

    path = F.concat(F.lit(f"{base}/output_dir="), partition_text(F.col("output_dir")), F.lit("/run_id="), F.col("run_id").cast("string"))
    here = stages.stored(spark).where("stage = 'save'").select("run_id", F.lit(True).alias("_here"))
    done = runs_t.select("run_id", "output_dir").join(open_runs.select("run_id", F.lit(True).alias("_open")), "run_id", "left").join(here, "run_id", "left")
    reasons = spark.createDataFrame([], "run_id bigint, message string") if failed is None else failed.select("run_id", "message")
    return done.join(reasons, "run_id", "left").select(
        "run_id",
        F.when(F.col("_open").isNull(), "already_saved").when(F.col("message").isNotNull(), "failed").when(F.col("_here"), "saved").otherwise("stopped").alias("status"),
        "message", F.when(F.col("_here"), path).alias("report_path"))
