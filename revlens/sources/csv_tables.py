"""From CSV records to named, typed columns and one cleaned revenue table.

The pieces, in the order a load applies them:

* :func:`unique_names` cleans header text into unique snake_case names.
* :func:`scan_long` lays every data record out as one row per header position.
* :func:`infer_types` decides per file and column between bigint, double,
  boolean and string after missing-value tokens become nulls.
* :func:`coerce_dates` parses date-like text columns with a fixed format list.
* :func:`revenue_table` binds revenue roles by column name and types them, giving
  one table for all uploads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import clean_name, is_date_like_name, parse_revenue_date

# The text tokens a CSV reader treats as a missing value (case and spaces matter).
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null")

INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
GROUPED_TEXT = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?\z"
BOOLEAN_TEXT = ("True", "False", "TRUE", "FALSE", "true", "false")

# Words that end the cleaned header name of each role's column, the most telling first.
ROLE_NAMES = {
    "order_ref": ("order_id", "orderid", "order_ref"),
    "txn_date": ("date", "time", "timestamp", "created", "updated"),
    "product": ("product", "product_name", "item"),
    "region": ("region", "zone"),
    "channel": ("channel",),
    "quantity": ("quantity", "qty", "units_sold", "units"),
    "revenue": ("revenue", "amount", "total"),
}

# Columns of the typed table that can be found by their values, with their role's name.
MATCHED_ROLES = {"txn_date": "date", "product": "product", "quantity": "quantity", "revenue": "revenue"}


def null_token(value: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The value, or null when it is missing or exactly one of ``tokens``."""
    return F.when(~value.isin(*tokens), value)


def unique_names(headers: DataFrame, keys: list[str]) -> DataFrame:
    """Clean raw header text into unique column names within each ``keys`` group.

    Input columns: ``keys``, ``position`` (0-based) and ``raw_header``. A name
    that cleans to nothing becomes ``unnamed_<position>``; the k-th later
    repeat of a name gets the suffix ``_k``.
    """
    cleaned = F.coalesce(F.nullif(clean_name(F.coalesce(F.col("raw_header"), F.lit(""))), F.lit("")),
                         F.concat(F.lit("unnamed_"), F.col("position").cast("string")))
    named = headers.withColumn("_base", cleaned)
    repeat = F.row_number().over(Window.partitionBy(*keys, "_base").orderBy("position")) - 1
    return named.withColumn("column_name", F.when(repeat == 0, F.col("_base"))
                            .otherwise(F.concat(F.col("_base"), F.lit("_"), repeat.cast("string")))) \
        .drop("_base")


def header_names(recs: DataFrame) -> DataFrame:
    """Per file and header position: the raw header text and its unique clean name."""
    header = recs.where(~F.col("blank") & (F.col("record_index") == 0)) \
        .select("file_id", F.posexplode("fields").alias("position", "raw_header"))
    return unique_names(header.withColumn("position", F.col("position").cast("int")), ["file_id"]) \
        .select("file_id", "position", "raw_header", "column_name")


def data_records(recs: DataFrame, structure: DataFrame) -> DataFrame:
    """Data records of files that passed the structure check, with the header width."""
    ok = structure.where(F.col("status") == "ok").select("file_id", "header_fields")
    return recs.where(~F.col("blank") & (F.col("record_index") >= 1)).join(ok, "file_id")


def scan_long(data: DataFrame) -> DataFrame:
    """One row per data record and header position; a missing trailing field is null."""
    positions = F.sequence(F.lit(0), F.col("header_fields") - 1)
    exploded = data.where(F.col("header_fields") > 0).select(
        "file_id", F.col("record_index").cast("bigint").alias("record_no"), "fields",
        F.explode(positions).alias("position"))
    return exploded.select("file_id", "record_no", F.col("position").cast("int").alias("position"),
                           F.get(F.col("fields"), F.col("position")).alias("value"))


def infer_types(long: DataFrame, names: DataFrame, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per file and column: the inferred type and the number of null values.

    ``bigint`` when no value is null and all are integers; ``double`` when every
    non-null value is a decimal number or all are null; ``boolean`` when none is
    null and all are true/false words; otherwise ``string``, also without any record. Partial aggregation
    keeps this one small row per task and column however long a file is.
    """
    v = null_token(F.col("value"), null_tokens)
    stats = long.groupBy("file_id", "position").agg(
        F.count(F.when(v.isNull(), 1)).alias("null_count"),
        F.count(v).alias("_filled"),
        F.count(F.when(v.rlike(INTEGER_TEXT), 1)).alias("_ints"),
        F.count(F.when(v.rlike(DECIMAL_TEXT), 1)).alias("_decimals"),
        F.count(F.when(v.isin(*BOOLEAN_TEXT), 1)).alias("_bools"),
    )
    kind = (
        F.when((F.col("null_count") == 0) & (F.col("_ints") == F.col("_filled")), "bigint")
        .when(F.col("_decimals") == F.col("_filled"), "double")
        .when((F.col("null_count") == 0) & (F.col("_bools") == F.col("_filled")), "boolean")
        .otherwise("string")
    )
    typed = names.join(stats, ["file_id", "position"], "left").select(
        "file_id", "position", "column_name",
        F.when(F.col("_filled").isNull(), F.lit("string")).otherwise(kind).alias("inferred_type"),
        F.coalesce(F.col("null_count"), F.lit(0).cast("bigint")).alias("null_count"))
    return typed


def coerce_dates(long: DataFrame, types: DataFrame) -> DataFrame:
    """Parsed timestamps for every record of each date-like text column.

    Candidates are string columns whose name holds a date keyword; a candidate
    in which no value parses is left out. Parsing depends on the value alone.
    """
    candidates = types.where((F.col("inferred_type") == "string") & is_date_like_name(F.col("column_name"))) \
        .select("file_id", "position", "column_name")
    values = long.join(candidates, ["file_id", "position"]).select(
        "file_id", "record_no", "column_name", F.col("value").alias("raw_value"),
        parse_revenue_date(null_token(F.col("value"))).alias("parsed"))
    parsed_any = values.groupBy("file_id", "column_name").agg(F.count("parsed").alias("_ok")) \
        .where(F.col("_ok") > 0).select("file_id", "column_name")
    return values.join(parsed_any, ["file_id", "column_name"], "left_semi")


def role_positions(names: DataFrame, roles: dict[str, tuple[str, ...]] = ROLE_NAMES) -> DataFrame:
    """Per file, the header position of each role: the column with the most telling name, then the first."""
    choices = []
    for role, words in roles.items():
        rank = F.lit(None).cast("int")
        for i, word in reversed(list(enumerate(words))):
            rank = F.when((F.col("column_name") == word) | F.col("column_name").endswith(f"_{word}"), F.lit(i)).otherwise(rank)
        choices.append(F.min(F.when(rank.isNotNull(), F.struct(rank.alias("rank"), "position"))).alias(role))
    return names.groupBy("file_id").agg(*choices).select("file_id", *(F.col(f"{role}.position").alias(role) for role in roles))


def money_value(text: Column) -> Column:
    """A money amount from text such as ``1,234.50``, ``$5`` or ``-12``; null otherwise.

    Commas count only between groups of three digits; ``12,5`` and ``1.234,50`` are ambiguous and null.
    """
    stripped = F.regexp_replace(null_token(text), r"[\s$€£]", "")
    plain = F.when(stripped.rlike(GROUPED_TEXT), F.replace(stripped, F.lit(","), F.lit(""))).otherwise(stripped)
    return F.when(plain.rlike(DECIMAL_TEXT), plain.try_cast("double"))


def number_text(text: Column, thousands: str | None) -> Column:
    """``text`` without its thousands separators, or unchanged if they do not part whole groups of three digits."""
    if not thousands:
        return text
    mark = rf"\x{{{ord(thousands):x}}}"
    grouped = rf"^[+-]?[0-9]{{1,3}}({mark}[0-9]{{3}})+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
    return F.when(text.rlike(grouped), F.replace(text, F.lit(thousands), F.lit(""))).otherwise(text)


def declared_columns(data: DataFrame, names: DataFrame, types: Mapping[str, str],
                     null_tokens: tuple[str, ...] = NULL_TOKENS, thousands: str | None = None) -> DataFrame:
    """Every data record under a given schema, with ``bad_values``: how many of its values do not fit.

    ``types`` gives a Spark type by cleaned column name. A column that the file lacks, a missing
    field and an exact null token are null; so is a value that does not fit, and no record is dropped.
    """
    places = names.groupBy("file_id").agg(*[F.min(F.when(F.col("column_name") == name, F.col("position"))).alias(f"_at_{i}")
                                            for i, name in enumerate(types)])
    texts = data.join(places, "file_id", "left").select(
        "file_id", F.col("record_index").cast("bigint").alias("record_no"),
        *[null_token(F.get("fields", f"_at_{i}"), null_tokens).alias(f"_text_{i}") for i in range(len(types))])
    columns, bad = [], F.lit(0)
    for i, (name, kind) in enumerate(types.items()):
        text = F.col(f"_text_{i}")
        if kind == "string":
            columns.append(text.alias(name))
            continue
        number = number_text(text, thousands)
        if kind in ("tinyint", "smallint", "int", "bigint"):
            value = F.when(number.rlike(INTEGER_TEXT), number.try_cast(kind))
        elif kind in ("float", "double") or kind.startswith("decimal"):
            value = F.when(number.rlike(DECIMAL_TEXT), number.try_cast(kind))
        else:
            value = text.try_cast(kind)
        columns.append(value.alias(name))
        bad = bad + (text.isNotNull() & value.isNull()).cast("int")
    return texts.select("file_id", "record_no", *columns, bad.alias("bad_values"))


def with_matched_positions(positions: DataFrame, matched: DataFrame) -> DataFrame:
    """Fill roles that no header names from ``matched`` (file, position, role), unless the column already has another role."""
    found = matched.groupBy("file_id").agg(*(F.min(F.when(F.col("role") == role, F.col("position"))).alias(f"_{column}")
                                             for column, role in MATCHED_ROLES.items()))
    taken = F.array(*ROLE_NAMES)
    free = {c: F.coalesce(c, F.when(~F.coalesce(F.array_contains(F.array_compact(taken), F.col(f"_{c}")), F.lit(False)), F.col(f"_{c}"))) for c in MATCHED_ROLES}
    return positions.join(found, "file_id", "left").withColumns(free).select("file_id", *ROLE_NAMES)


def revenue_table(data: DataFrame, names: DataFrame, roles: dict[str, tuple[str, ...]] = ROLE_NAMES,
                  matched: DataFrame | None = None) -> DataFrame:
    """All CSV data records as one typed revenue table.

    Each record keeps its ``file_id`` and ``record_no``; role columns are picked
    by header name, missing-value tokens become nulls, dates are parsed with the
    accepted formats and money text loses currency signs and separators. A file
    that lacks a role has nulls there, unless ``matched`` finds a column for it by its values.
    """
    pos = role_positions(names, roles)
    if matched is not None:
        pos = with_matched_positions(pos, matched)
    joined = data.join(pos, "file_id", "left")

    def field(r: str) -> Column:
        return null_token(F.get(F.col("fields"), F.col(r)))

    return joined.select(
        "file_id", F.col("record_index").cast("bigint").alias("record_no"),
        field("order_ref").alias("order_ref"),
        parse_revenue_date(field("txn_date")).alias("txn_date"),
        field("product").alias("product"),
        field("region").alias("region"),
        field("channel").alias("channel"),
        money_value(field("quantity")).alias("quantity"),
        money_value(field("revenue")).alias("revenue"),
    )
