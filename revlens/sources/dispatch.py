"""Choosing a reader for every uploaded file, or the reason it cannot load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# File extensions the loader reads, and the reader each one selects.
READERS = {".csv": "csv", ".xlsx": "workbook", ".xls": "workbook"}

SUPPORTED_TEXT = "['.csv', '.xlsx', '.xls']"


def extension(path: Column) -> Column:
    """Lower-cased last suffix of the final path name (``'.CSV'`` gives ``'.csv'``).

    As with Python's ``Path.suffix``, a name that starts or ends with its only
    dot has no suffix, and ``a.csv.txt`` has the suffix ``.txt``.
    """
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.lower(F.regexp_extract(name, r"^.+(\.[^.]+)$", 1))


def dispatch(files: DataFrame) -> DataFrame:
    """One row per file: its extension, outcome and, for failures, a message.

    Outcomes: ``missing`` when the file is gone from the landing area (checked
    first), ``csv`` or ``workbook`` by extension, otherwise ``unsupported``.
    """
    ext = extension(F.col("path"))
    outcome = F.when(~F.col("present"), F.lit("missing"))
    for suffix, reader in READERS.items():
        outcome = outcome.when(ext == suffix, F.lit(reader))
    outcome = outcome.otherwise(F.lit("unsupported"))
    message = (
        F.when(~F.col("present"), F.concat(F.lit("Data file not found: "), F.col("path")))
        .when(outcome == "unsupported",
              F.concat(F.lit("Unsupported file format: "), ext, F.lit(f". Supported: {SUPPORTED_TEXT}")))
    )
    return files.select("file_id", ext.alias("ext"), outcome.alias("outcome"), message.alias("message"))


def files_for(files: DataFrame, reader: str) -> DataFrame:
    """The uploads (all ``source_files`` columns) that ``reader`` should load."""
    chosen = dispatch(files).where(F.col("outcome") == reader).select("file_id")
    return files.join(chosen, "file_id", "left_semi")
