"""Loading revenue exports from files: CSV text and ``.xlsx`` workbooks.

:func:`load_table` is the file-level entry point: it checks that the path
exists, picks a reader by extension, and returns a typed ``DataFrame`` with
cleaned snake_case column names, null tokens as nulls, inferred column types
and parsed date columns.

CSV files are read line by line, so a large file is split into byte ranges that
load in parallel; lines get their numbers from the counts of the ranges before. They then go through the same record, header, type and date
steps as uploads stored line by line (:mod:`revlens.sources.csv_text`), so a
quoted newline, a doubled quote or a blank line means the same thing on both
paths. Workbooks are unzipped on the executors (one task per file) into stored
cells and read like ``workbook_cells``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revlens.functions.text import DATE_KEYWORDS, parse_revenue_date
from revlens.sources import csv_tables, csv_text, workbooks
from revlens.sources.dispatch import READERS, SUPPORTED_TEXT
from revlens.sources.staging import materialize


@dataclass(frozen=True)
class ReadOptions:
    """How a file is read: its field separator (one character) and encoding, the texts that stand
    for a missing value, Spark types by cleaned column name for columns not to be inferred, and the
    character (if any) that parts thousands in numbers of these columns."""

    sep: str = ","
    encoding: str = "UTF-8"
    null_tokens: tuple[str, ...] = csv_tables.NULL_TOKENS
    column_types: Mapping[str, str] = field(default_factory=dict)
    thousands: str | None = None


def _file_bytes(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.format("binaryFile").load(path).select("path", "content")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            raise FileNotFoundError(f"Data file not found: {path}") from None
        raise


def csv_file_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The CSV file(s) at ``path`` as ``file_id``, ``line_no``, ``line`` rows.

    Spark cuts files into byte ranges of ``spark.sql.files.maxPartitionBytes``. Each range's lines are counted, and a
    line's number is its place in its range after all earlier ranges. One empty line follows the last, as
    if the text was split at each newline. Encodings with several bytes to a newline can't be cut and are read file by file.
    """
    if encoding.upper().startswith(("UTF-16", "UTF-32")):
        whole = _file_bytes(spark, path)
        return whole.select(F.xxhash64("path").alias("file_id"), F.posexplode(F.split(F.decode("content", encoding), "\n", -1)).alias("pos", "line")) \
            .select("file_id", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")
    # The ids rise along the lines of a range. They hold for one reading, so lines are stored with them.
    lines = materialize(spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"), F.decode(F.col("value").cast("binary"), encoding).alias("line")), "csv_file_lines")
    order = Window.partitionBy("file_id").orderBy("range")
    ranges = lines.groupBy("file_id", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")) \
        .withColumn("up_to", F.sum("n").over(order))
    numbered = lines.join(ranges, ["file_id", "range"]).select(
        "file_id", (F.col("up_to") - F.col("n") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")
    return numbered.unionByName(ranges.groupBy("file_id").agg((F.max("up_to") + 1).alias("line_no"), F.lit("").alias("line")))


def header_list(names: DataFrame) -> list[str]:
    """Column names in order; they are few and fix the schema of what is loaded."""
    return list(dict.fromkeys(r.column_name for r in names.orderBy("position").select("column_name").collect()))


def typed_columns(wide: DataFrame, header: list[str], types: DataFrame, key: list[str], options: ReadOptions) -> DataFrame:
    """Text columns of the names in ``header`` with their inferred or given types.

    Date-like text columns are parsed when at least one value parses; numbers and booleans are
    cast. A value that does not fit a type given in ``options`` is null.
    """
    kinds = {r.column_name: r.inferred_type for r in types.select("column_name", "inferred_type").collect()}

    def typed(name: str) -> Column:
        v = csv_tables.null_token(F.col(f"`{name}`"), options.null_tokens)
        if name in options.column_types:
            return csv_tables.number_text(v, options.thousands).try_cast(options.column_types[name])
        kind = kinds.get(name, "string")
        if kind == "boolean":
            return F.lower(v) == "true"
        if kind != "string":
            return v.try_cast(kind)
        return v

    out = wide.select(*key, *[typed(n).alias(n) for n in header])
    date_cols = [n for n in header if kinds.get(n, "string") == "string" and any(k in n for k in DATE_KEYWORDS)
                 and n not in options.column_types]
    if date_cols:
        parsed_any = out.agg(*[F.count(parse_revenue_date(F.col(f"`{n}`"))).alias(n) for n in date_cols]).first()
        for n in date_cols:
            if parsed_any[n]:
                out = out.withColumn(n, parse_revenue_date(F.col(f"`{n}`")))
    return out


def load_csv(spark: SparkSession, path: str, options: ReadOptions = ReadOptions()) -> DataFrame:
    """A CSV file as a typed table with cleaned column names, records in file order."""
    recs = materialize(csv_text.parsed_records(csv_file_lines(spark, path, options.encoding), sep=options.sep), "csv_file_records")
    structure = csv_text.file_structure(recs, recs.select("file_id").distinct())
    refused = csv_text.rejected_files(structure).orderBy("file_id").first()
    if refused:
        raise ValueError(f"{path}: {refused['reason']}")
    names = materialize(csv_tables.header_names(recs), "csv_file_headers")
    data = csv_tables.data_records(recs, structure)
    types = csv_tables.infer_types(csv_tables.scan_long(data), names, options.null_tokens)
    header = header_list(names)
    # Files read together may order their columns differently; a record's fields are picked by its file's places.
    places = names.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "position"))).alias("places"))
    wide = data.join(places, "file_id").select("file_id", F.col("record_index").alias("record_no"),
                                               *[F.get("fields", F.col("places")[n]).alias(n) for n in header])
    return typed_columns(wide, header, types, ["file_id", "record_no"], options).orderBy("file_id", "record_no").drop("file_id", "record_no")


def load_workbook(spark: SparkSession, path: str, sheet_name: str | None = None,
                  options: ReadOptions = ReadOptions()) -> DataFrame:
    """The requested sheet (or the first) of ``.xlsx`` workbook(s) as a typed table."""
    from revlens.sources.xlsx import workbook_cells
    raw = _file_bytes(spark, path)
    cells = workbook_cells(raw)
    files = raw.select(F.xxhash64("path").alias("file_id"), F.lit(sheet_name).cast("string").alias("sheet_name"),
                       F.lit(None).cast("int").alias("date_system"))
    files = files.join(cells.select("file_id", "date_system").distinct().withColumnRenamed("date_system", "_ds"),
                       "file_id", "left").select("file_id", "sheet_name", F.coalesce("_ds", "date_system").alias("date_system"))
    cells = cells.drop("date_system")
    missing = workbooks.missing_sheets(cells, files).collect()
    if missing:
        raise ValueError(missing[0]["reason"])
    rows = workbooks.sheet_rows(cells, files)
    names = workbooks.sheet_columns(cells, files)
    long = rows.join(names, ["file_id", "column_name"]).select(
        "file_id", F.col("row_no").alias("record_no"), "position", "value")
    types = csv_tables.infer_types(long, names.withColumn("raw_header", F.col("column_name")), options.null_tokens)
    header = header_list(names)
    cells = long.join(names.select("file_id", "position", "column_name"), ["file_id", "position"])
    wide = cells.groupBy("file_id", "record_no").pivot("column_name", header).agg(F.first("value"))
    return typed_columns(wide, header, types, ["file_id", "record_no"], options).orderBy("file_id", "record_no").drop("file_id", "record_no")


def load_table(spark: SparkSession, path: str, sheet_name: str | None = None,
               options: ReadOptions = ReadOptions()) -> DataFrame:
    """Load a revenue export by extension: ``.csv`` text or an ``.xlsx`` / ``.xls`` workbook.

    Workbooks use the null tokens and column types of ``options``, CSV files all of it.

    Raises ``FileNotFoundError`` when nothing exists at ``path`` (checked first)
    and ``ValueError`` for any other extension.
    """
    ext = PurePosixPath(path.rstrip("/")).suffix.lower()
    _file_bytes(spark, path)
    reader = READERS.get(ext)
    if reader is None:
        raise ValueError(f"Unsupported file format: {ext}. Supported: {SUPPORTED_TEXT}")
    if reader == "csv":
        return load_csv(spark, path, options)
    if ext == ".xls":
        raise ValueError("Legacy binary .xls workbooks cannot be decoded; save them as .xlsx")
    return load_workbook(spark, path, sheet_name, options)

