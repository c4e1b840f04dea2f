"""Reading spreadsheet uploads from their stored cells.

Workbooks are kept as one row per stored cell. Reading a sheet means picking
the requested sheet, naming its columns from row 1, and laying out every data
row up to the sheet's last row, with absent cells as nulls. The row skeleton is
generated in chunks spread over tasks and joined to the cells on the full cell
position, so a workbook holding a third of all cells is split like any other
data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import serial_to_timestamp
from revlens.sources.csv_tables import unique_names

TEXT_KINDS = ("s", "inlineStr", "str")
ROWS_PER_CHUNK = 4096


def date_serials(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Date-formatted number cells as ``timestamp_ntz`` under each workbook's day system."""
    dated = cells.where(F.col("date_styled") & (F.col("cell_kind") == "n"))
    systems = files.select("file_id", "date_system")
    return dated.join(systems, "file_id", "left").select(
        "file_id", "sheet_index", "row_num", "col_num",
        serial_to_timestamp(F.col("raw_value"), F.col("date_system")).alias("value"))


def cell_text(kind: Column, raw: Column, date_styled: Column, date_system: Column) -> Column:
    """A cell as text: strings and formula text as stored, numbers as their decimal
    text, date-styled numbers as ``yyyy-MM-dd HH:mm:ss``, errors as null."""
    as_date = F.date_format(serial_to_timestamp(raw, date_system), "yyyy-MM-dd HH:mm:ss")
    return (
        F.when(kind.isin(*TEXT_KINDS), raw)
        .when((kind == "n") & date_styled, as_date)
        .when(kind == "n", raw)
    )


def chosen_sheets(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per workbook file: the sheet to read, or a null index when it cannot be found.

    The requested name must equal a sheet's name exactly; no request means the
    first sheet (index 0).
    """
    sheets = cells.select("file_id", "sheet_index", "sheet_name").distinct()
    wanted = files.select("file_id", F.col("sheet_name").alias("_want"))
    match = wanted.join(sheets, "file_id", "left").where(
        (F.col("_want").isNull() & (F.col("sheet_index") == 0)) | (F.col("_want") == F.col("sheet_name")))
    picked = match.groupBy("file_id").agg(F.min("sheet_index").alias("sheet_index"))
    return wanted.join(picked, "file_id", "left").select("file_id", "_want", "sheet_index")


def missing_sheets(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Workbook files whose requested sheet does not exist, with the reason."""
    chosen = chosen_sheets(cells, files)
    return chosen.where(F.col("sheet_index").isNull()).select(
        "file_id",
        F.concat(F.lit("Worksheet named '"), F.coalesce(F.col("_want"), F.lit("")), F.lit("' not found"))
        .alias("reason"))


def _sheet_layout(cells: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cells of each requested sheet, the sheet's extent, and its unique column names."""
    chosen = chosen_sheets(cells, files).where(F.col("sheet_index").isNotNull()).select("file_id", "sheet_index")
    sheet_cells = cells.join(chosen, ["file_id", "sheet_index"], "left_semi")
    extent = sheet_cells.groupBy("file_id", "sheet_index").agg(
        F.max("row_num").alias("_last_row"), F.max("col_num").alias("_last_col"))
    header_cells = sheet_cells.where(F.col("row_num") == 1).select(
        "file_id", "sheet_index", "col_num", cell_text(F.col("cell_kind"), F.col("raw_value"), F.col("date_styled"),
                                                       F.lit(None)).alias("_text"))
    columns = extent.select("file_id", "sheet_index",
                            F.explode(F.sequence(F.lit(1), F.col("_last_col"))).alias("col_num"))
    columns = columns.join(header_cells, ["file_id", "sheet_index", "col_num"], "left") \
        .select("file_id", "sheet_index", "col_num", (F.col("col_num") - 1).alias("position"),
                F.col("_text").alias("raw_header"))
    return sheet_cells, extent, unique_names(columns, ["file_id", "sheet_index"])


def sheet_columns(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per workbook file: the column names of its requested sheet (from row 1)."""
    return _sheet_layout(cells, files)[2].select("file_id", "position", "column_name")


def sheet_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Every data row and header column of each workbook's requested sheet.

    Output: ``file_id``, ``row_no`` (row number minus one), ``column_name`` and
    ``value`` as text (null for error and absent cells).
    """
    sheet_cells, extent, named = _sheet_layout(cells, files)
    header_arrays = named.groupBy("file_id", "sheet_index").agg(
        F.collect_list(F.struct("col_num", "column_name")).alias("_cols"))

    chunks = extent.where(F.col("_last_row") >= 2).select(
        "file_id", "sheet_index", "_last_row",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_last_row") - 2) / ROWS_PER_CHUNK))).alias("_chunk"))
    chunks = chunks.join(header_arrays, ["file_id", "sheet_index"]) \
        .repartition("file_id", "sheet_index", "_chunk")
    first = F.col("_chunk") * ROWS_PER_CHUNK + 2
    last = F.least(first + ROWS_PER_CHUNK - 1, F.col("_last_row"))
    skeleton = chunks.select("file_id", "sheet_index", "_cols",
                             F.explode(F.sequence(first, last)).alias("row_num")) \
        .select("file_id", "sheet_index", "row_num", F.explode("_cols").alias("_c")) \
        .select("file_id", "sheet_index", "row_num", F.col("_c.col_num").alias("col_num"),
                F.col("_c.column_name").alias("column_name"))

    systems = files.select("file_id", "date_system")
    data_cells = sheet_cells.where(F.col("row_num") >= 2).join(systems, "file_id", "left").select(
        "file_id", "sheet_index", "row_num", "col_num",
        cell_text(F.col("cell_kind"), F.col("raw_value"), F.col("date_styled"), F.col("date_system")).alias("value"))
    laid_out = skeleton.join(data_cells, ["file_id", "sheet_index", "row_num", "col_num"], "left")
    return laid_out.select("file_id", (F.col("row_num") - 1).cast("bigint").alias("row_no"), "column_name", "value")
