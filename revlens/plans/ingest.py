"""Named ingest reports and jobs over the uploaded files of a table folder.

Uploaded CSV text lives in ``csv_lines`` and workbooks in ``workbook_cells``;
``source_files`` lists every upload. :class:`Uploads` assembles the shared
steps (dispatch, record building, structure check, header names) once per
report, so each report is one Spark plan over the stored uploads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import clean_name
from revlens.sources import column_roles, csv_tables, csv_text, dispatch, workbooks
from revlens.sources.files import ReadOptions
from revlens.sources.staging import materialize, scratch_folder
from revlens.tables import read_table

#: The columns that most revenue exports share, with few null tokens so that ``NA`` stays text.
DECLARED = ReadOptions(null_tokens=("", "null"), thousands=",",
                       column_types={"region": "string", "channel": "string", "quantity": "bigint", "revenue": "double"})


class Uploads:
    """The uploads of one table folder and the CSV steps derived from them."""

    def __init__(self, spark: SparkSession, folder: str, block_lines: int = csv_text.BLOCK_LINES,
                 files: DataFrame | None = None, sep: str = ","):
        self.spark = spark
        self.folder = folder
        self.block_lines = block_lines
        self._files = files
        self.sep = sep

    @cached_property
    def files(self) -> DataFrame:
        """The uploads to read: all of ``source_files``, or the subset given."""
        return self._files if self._files is not None else read_table(self.spark, self.folder, "source_files")

    @cached_property
    def csv_files(self) -> DataFrame:
        return dispatch.files_for(self.files, "csv")

    @cached_property
    def workbook_files(self) -> DataFrame:
        return dispatch.files_for(self.files, "workbook")

    @cached_property
    def csv_lines(self) -> DataFrame:
        lines = read_table(self.spark, self.folder, "csv_lines")
        if self._files is not None:  # a part of all uploads: their range of ids lets the scan skip the others' lines
            lines = lines.where(F.col("file_id").between(*self.csv_files.agg(F.min("file_id"), F.max("file_id")).first()))
        return lines.join(self.csv_files.select("file_id"), "file_id", "left_semi")

    @cached_property
    def cells(self) -> DataFrame:
        cells = read_table(self.spark, self.folder, "workbook_cells")
        return cells.join(self.workbook_files.select("file_id"), "file_id", "left_semi")

    @cached_property
    def records(self) -> DataFrame:
        """The parsed records, written once as a table in the shared folder.

        Every later step reads this table, so the ordered passes over the raw
        lines run once per load, and a lost executor recomputes from it rather
        than from the raw lines.
        """
        return materialize(csv_text.parsed_records(self.csv_lines, self.block_lines, self.sep), "csv_records")

    @cached_property
    def structure(self) -> DataFrame:
        """One row per CSV file (small), stored because every later step joins it."""
        return materialize(csv_text.file_structure(self.records, self.csv_files), "csv_structure")

    @cached_property
    def names(self) -> DataFrame:
        return csv_tables.header_names(self.records)

    @cached_property
    def data(self) -> DataFrame:
        return csv_tables.data_records(self.records, self.structure)

    @cached_property
    def long(self) -> DataFrame:
        return csv_tables.scan_long(self.data)

    @cached_property
    def loaded_names(self) -> DataFrame:
        """Header names of the CSV files that passed the structure check."""
        ok = self.structure.where(F.col("status") == "ok").select("file_id")
        return self.names.join(ok, "file_id", "left_semi")

    @cached_property
    def types(self) -> DataFrame:
        return csv_tables.infer_types(self.long, self.loaded_names)


def load_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """For every upload: its extension and which reader loads it, or why it fails."""
    return dispatch.dispatch(Uploads(spark, folder).files)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV file's header fields with their unique snake_case names."""
    return csv_tables.header_names(csv_text.header_records(read_table(spark, folder, "csv_lines")))


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text fields of every data record of the loadable CSV uploads."""
    return Uploads(spark, folder).long


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """CSV uploads refused by the structure check, with the reason."""
    return csv_text.rejected_files(Uploads(spark, folder).structure)


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type and null count of every column of the loadable CSV uploads."""
    return Uploads(spark, folder).types


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed timestamps of the date-like text columns of the CSV uploads."""
    u = Uploads(spark, folder)
    return csv_tables.coerce_dates(u.long, u.types)


def csv_structure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Record structure of every CSV upload, with the rejected ones marked."""
    return Uploads(spark, folder).structure.drop("open_quote_line")


def salvage_broken_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load what is sound in every CSV upload and list the broken records with place and reason.

    The sound records of all files go to ``<output>/rows`` as one typed revenue table, the broken ones with
    their text to ``<output>/broken`` (a record whose quote never closes has none: it is the rest of its file).
    ``output`` must not hold these yet; by default it is a new shared folder.
    """
    target = output or scratch_folder(spark, "salvaged_csv")
    u = Uploads(spark, folder)
    sound, broken = csv_text.sound_and_broken(u.records, u.structure)
    csv_tables.revenue_table(sound, u.names).write.parquet(f"{target}/rows")
    broken.write.parquet(f"{target}/broken")
    kept = u.structure.select("file_id", (F.col("records") - F.col("long_records")).alias("kept_records"))
    found = spark.read.parquet(f"{target}/broken").join(kept, "file_id")
    return found.select("file_id", F.col("first_line").cast("int").alias("first_line"), F.col("last_line").cast("int").alias("last_line"), "reason", "kept_records")


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every loadable CSV upload."""
    s = Uploads(spark, folder).structure.where(F.col("status") == "ok")
    return s.select("file_id", F.col("records").alias("num_rows"), F.col("header_fields").alias("num_columns"))


def tenant_of(path) -> F.Column:
    """The tenant segment of a landing path ``/landing/<tenant>/...``."""
    return F.regexp_extract(path, r"^/landing/([^/]+)/", 1)


def multi_file_csv_union(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Store all uploads as one table matched by column name; report which columns a tenant's files share.

    The table goes to ``<output>/values``, the files refused for ambiguous headers to
    ``<output>/refused``. The report has one row for each tenant and column name and counts the
    refused files too. ``output`` must not hold these yet; by default it is a new shared folder.
    """
    target = output or scratch_folder(spark, "csv_union")
    u = Uploads(spark, folder)
    values, refused = union_by_name(u)
    values.write.parquet(f"{target}/values")
    refused.write.parquet(f"{target}/refused")
    tenants = u.csv_files.select("file_id", tenant_of(F.col("path")).alias("tenant"))
    ok = u.structure.where(F.col("status") == "ok").select("file_id")
    files = tenants.join(ok, "file_id", "left_semi")
    per_tenant = files.groupBy("tenant").agg(F.count(F.lit(1)).alias("files"))
    cols = u.loaded_names.join(files, "file_id").select("tenant", "file_id", "column_name").distinct()
    have = cols.groupBy("tenant", "column_name").agg(F.count(F.lit(1)).alias("files_with_column"))
    return have.join(per_tenant, "tenant").select(
        "tenant", "column_name", "files_with_column", "files",
        (F.col("files_with_column") == F.col("files")).alias("consistent"))


def union_by_name(u: Uploads) -> tuple[DataFrame, DataFrame]:
    """All loadable CSV records of every file as (file, record, column name, value).

    Values are matched by cleaned column name, never by position. Files whose
    headers are blank or repeat after cleaning cannot be matched by name and
    are refused; they come back in the second table with the reason.
    """
    bad = u.loaded_names.where(clean_name(F.coalesce(F.col("raw_header"), F.lit(""))) != F.col("column_name"))
    refused = bad.groupBy("file_id").agg(F.lit("blank or repeated header after cleaning").alias("reason"))
    values = u.long.join(u.loaded_names, ["file_id", "position"]).join(refused, "file_id", "left_anti")
    return values.select("file_id", "record_no", "column_name", "value"), refused


def csv_load_with_schema(spark: SparkSession, folder: str, options: ReadOptions = DECLARED) -> DataFrame:
    """Every CSV record under the caller's schema, separators and null tokens; misfits are null and counted.

    Stored lines are text already, so the encoding in ``options`` matters only to files
    (:func:`revlens.sources.files.load_table`).
    """
    u = Uploads(spark, folder, sep=options.sep)
    return csv_tables.declared_columns(u.data, u.loaded_names, options.column_types, options.null_tokens, options.thousands)


def match_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the loadable CSV uploads with the role that its values suggest, whatever its header says."""
    u = Uploads(spark, folder)
    return column_roles.match_roles(u.loaded_names, column_roles.profile(u.long))


def csv_typed_rows(spark: SparkSession, folder: str, unknown_headers: bool = False) -> DataFrame:
    """Every loadable CSV record as one typed revenue row, bound by header name.

    With ``unknown_headers``, a file whose headers name no revenue, quantity, date or product column
    gets the one that its values suggest.
    """
    u = Uploads(spark, folder)
    matched = column_roles.match_roles(u.loaded_names, column_roles.profile(u.long)) if unknown_headers else None
    return csv_tables.revenue_table(u.data, u.loaded_names, matched=matched)


def csv_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load every CSV upload into one typed revenue table written as Parquet.

    The table is partitioned by upload and written to ``output``, which must not exist yet (by
    default a new folder below the cluster's shared checkpoint folder); the result is
    read back from storage, so later reports do not redo the parsing. Uploads
    that fail the structure check are quarantined apart from it: their raw
    lines and the reason go to ``<output>_quarantine``.
    """
    target = (output or scratch_folder(spark, "csv_revenue")).rstrip("/")
    u = Uploads(spark, folder)
    rows = csv_tables.revenue_table(u.data, u.loaded_names)
    rows.write.partitionBy("file_id").parquet(target)
    rejected = csv_text.rejected_files(u.structure)
    u.csv_lines.join(rejected, "file_id").write.parquet(f"{target}_quarantine")
    return spark.read.schema(rows.schema).parquet(target)


def workbook_date_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Date-formatted workbook numbers as timestamps under each workbook's day system."""
    u = Uploads(spark, folder)
    return workbooks.date_serials(read_table(spark, folder, "workbook_cells"), u.files)


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Named text fields of every data row of each workbook's requested sheet."""
    u = Uploads(spark, folder)
    return workbooks.sheet_rows(u.cells, u.workbook_files)


def workbook_missing_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook uploads whose requested sheet cannot be found."""
    u = Uploads(spark, folder)
    return workbooks.missing_sheets(u.cells, u.workbook_files)


def workbook_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every workbook data row as one typed revenue row, bound by header name as CSV uploads are."""
    u = Uploads(spark, folder)
    names = workbooks.sheet_columns(u.cells, u.workbook_files)
    roles = csv_tables.role_positions(names).unpivot("file_id", list(csv_tables.ROLE_NAMES), "_role", "position") \
        .join(names, ["file_id", "position"]).select("file_id", "column_name", "_role")
    bound = workbooks.sheet_rows(u.cells, u.workbook_files).join(roles, ["file_id", "column_name"], "left")
    wide = bound.groupBy("file_id", "row_no").pivot("_role", list(csv_tables.ROLE_NAMES)).agg(F.first("value"))
    return wide.select(
        "file_id", F.col("row_no").alias("record_no"),
        csv_tables.null_token(F.col("order_ref")).alias("order_ref"),
        csv_tables.parse_revenue_date(csv_tables.null_token(F.col("txn_date"))).alias("txn_date"),
        csv_tables.null_token(F.col("product")).alias("product"),
        csv_tables.null_token(F.col("region")).alias("region"),
        csv_tables.null_token(F.col("channel")).alias("channel"),
        csv_tables.money_value(F.col("quantity")).alias("quantity"),
        csv_tables.money_value(F.col("revenue")).alias("revenue"),
    )


def workbook_ingest_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Decode every workbook's requested sheet into the typed revenue table, written as Parquet to the new folder ``output``."""
    target = output or scratch_folder(spark, "workbook_revenue")
    rows = workbook_typed_rows(spark, folder)
    rows.write.partitionBy("file_id").parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def bind_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Each CSV analysis run's role and segment names resolved against its file's columns.

    A name binds as given when it is a column, else in cleaned form when that is
    a column. Segments keep first-occurrence order and appear once.
    """
    u = Uploads(spark, folder)  # only its files are read; the headers come from the first lines alone
    runs = read_table(spark, folder, "analysis_runs").join(u.csv_files.select("file_id"), "file_id", "left_semi")
    roles = runs.select("run_id", "file_id", F.explode(F.array(
        *[F.struct(F.lit(r).alias("kind"), F.lit(0).alias("ord"), F.col(f"{r}_col").alias("given"))
          for r in ("revenue", "quantity", "date", "product")])).alias("x")).select("run_id", "file_id", "x.*")
    segs = runs.select("run_id", "file_id", F.posexplode("segment_cols").alias("ord", "given")) \
        .select("run_id", "file_id", F.lit("segment").alias("kind"), "ord", "given")
    names = roles.unionByName(segs).withColumn("_clean", clean_name(F.col("given")))
    cols = normalize_headers(spark, folder).select("file_id", "column_name").distinct()
    exact = cols.select("file_id", F.col("column_name").alias("given"), F.lit(True).alias("_exact"))
    cleaned = cols.select("file_id", F.col("column_name").alias("_clean"), F.lit(True).alias("_cleaned"))
    hits = names.join(exact, ["file_id", "given"], "left").join(cleaned, ["file_id", "_clean"], "left")
    bound = hits.withColumn("bound", F.when(F.col("_exact"), F.col("given"))
                            .when(F.col("_cleaned"), F.col("_clean")))

    def role(kind: str):
        return F.max(F.when(F.col("kind") == kind, F.col("bound")))

    seg = F.col("kind") == "segment"
    per_run = bound.groupBy("run_id").agg(
        role("revenue").alias("revenue_bound"), role("quantity").alias("quantity_bound"),
        role("date").alias("date_bound"), role("product").alias("product_bound"),
        F.array_sort(F.collect_list(F.when(seg & F.col("bound").isNotNull(),
                                           F.struct("ord", F.col("bound").alias("v"))))).alias("_known"),
        F.array_sort(F.collect_list(F.when(seg & F.col("bound").isNull(),
                                           F.struct("ord", F.col("given").alias("v"))))).alias("_unknown"),
    )
    return runs.select("run_id").join(per_run, "run_id", "left").select(
        "run_id", "revenue_bound", "quantity_bound", "date_bound", "product_bound",
        F.col("revenue_bound").isNull().alias("missing_required"),
        F.array_distinct(F.transform(F.coalesce("_known", F.array()), lambda s: s["v"])).alias("known_segments"),
        F.array_distinct(F.transform(F.coalesce("_unknown", F.array()), lambda s: s["v"])).alias("unknown_segments"),
    )
