"""Rebuilding CSV records from the stored text lines of uploaded files.

Uploads are kept as one row per physical line (``file_id``, ``line_no``,
``line``). A record ends at a newline outside a quoted field. A quote opens a
field only as its first character, so each line maps the state before it (outside
or inside a quoted field) to the state after it. Gathering a file in one task would
not survive a file holding a third of all lines, so these maps are composed by a
blocked prefix scan. A map either leads to one state from both, or keeps the state,
or swaps it; the state at a line follows from the last map of the first kind and the
number of swaps since then.

1. Lines are grouped into blocks of ``block_lines`` consecutive line numbers.
   One ordered window pass per block computes, for both possible states at
   the block's start, the last record start and the number of non-blank records
   so far (so no second pass over lines is needed once the start is known).
2. A per-block table (one row per block) resolves each block's real starting
   state and carries record counts and the last record start across blocks.
3. Joining that small table back fixes every line's record and record number.

Single-line records, the common case, never move again; only lines of records
that span several lines are grouped by their record start and joined with
``\\n`` in line order. A quote that never closes would make the rest of its file one
record; the per-block table shows it beforehand, and the record is named but not built. Fields are split by a JVM regular expression, so the
whole path stays inside Spark's generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16

# One CSV field after its leading separator (the record is matched with one put
# in front): a quoted part with doubled quotes inside (one still open at the end of
# the file runs to the end) and any text up to the next one, or text that does not
# start with a quote, in which quotes are ordinary characters. Every match consumes
# its separator, so empty fields at the start, middle and end of a record all count.
QUOTED = r'(?:[^"]++|"")*+'
FIELD = r'{sep}("{quoted}(?:"[^{sep}]*+|\z)|(?!")[^{sep}]*+)'
WHOLE_FIELDS = r'(?:{sep}(?:"{quoted}"[^{sep}]*+|(?!")[^{sep}]*+))*+\z'
REST_OF_QUOTED = r'{quoted}"[^{sep}]*+'

BYTE_ORDER_MARK = "\ufeff"
# ``$`` would also match before another line end, such as a second carriage return.
CARRIAGE_RETURN = r"\r\z"


def _pattern(template: str, sep: str) -> str:
    """A pattern above for fields parted by the character ``sep``."""
    return template.replace("{quoted}", QUOTED).replace("{sep}", rf"\x{{{ord(sep):x}}}")


def _with_states(rows: DataFrame, upto_prev, upto_here) -> DataFrame:
    """The state before each row if the first one starts outside (``_state0``) or inside quotes (``_state1``).

    ``_from0`` and ``_from1`` are a row's map, ``_swap`` whether it exchanges the states.
    """
    settles = F.when(F.col("_from0") == F.col("_from1"), (F.col("_from0") + F.sum("_swap").over(upto_here)) % 2)
    swaps = F.coalesce(F.sum("_swap").over(upto_prev), F.lit(0))
    rows = rows.withColumn("_settles", settles).withColumn("_swaps", swaps)
    rows = rows.withColumn("_settled", (F.last("_settles", ignorenulls=True).over(upto_prev) + F.col("_swaps")) % 2)
    return rows.withColumn("_state0", F.coalesce("_settled", F.col("_swaps") % 2)) \
        .withColumn("_state1", F.coalesce("_settled", (F.col("_swaps") + 1) % 2)) \
        .drop("_settles", "_swaps", "_settled")


def line_states(lines: DataFrame, block_lines: int = BLOCK_LINES, sep: str = ",") -> DataFrame:
    """Per line: whether it starts a record, its record's first line and record index.

    Output columns: ``file_id``, ``line_no``, ``line`` (byte-order mark removed
    from line 1), ``blank`` (empty apart from a carriage return), ``is_start``,
    ``continues`` (the record goes on past this line), ``record_start`` (first
    line of the record) and ``record_index`` (0 for the header record, counting
    only non-blank records), and ``open_start`` and ``file_end``: the first line of the
    record whose quote never closes, if there is one, and the file's last line. An empty
    last line outside quotes is dropped: it only marks that the file ends with a newline.
    """
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", "")) \
        .otherwise(F.col("line"))
    base = lines.select(
        "file_id", "line_no", line.alias("line"),
        F.floor(F.col("line_no") / block_lines).alias("_blk"),
    ).withColumn("blank", F.regexp_replace("line", CARRIAGE_RETURN, "") == "")
    quoted = F.col("line").contains('"')
    base = base.select(
        "*",
        (quoted & ~F.concat(F.lit(sep), "line").rlike(_pattern("^" + WHOLE_FIELDS, sep))).cast("int").alias("_from0"),
        (~quoted | ~F.col("line").rlike(_pattern("^" + REST_OF_QUOTED + WHOLE_FIELDS, sep))).cast("int").alias("_from1"),
    ).withColumn("_swap", ((F.col("_from0") == 1) & (F.col("_from1") == 0)).cast("int"))

    w = Window.partitionBy("file_id", "_blk").orderBy("line_no")
    upto_prev = w.rowsBetween(Window.unboundedPreceding, -1)
    upto_here = w.rowsBetween(Window.unboundedPreceding, 0)
    within = _with_states(base, upto_prev, upto_here)
    even, odd = F.col("_state0") == 0, F.col("_state1") == 0
    within = within.select(
        "*",
        F.max(F.when(even, F.col("line_no"))).over(upto_here).alias("_last0"),
        F.max(F.when(odd, F.col("line_no"))).over(upto_here).alias("_last1"),
        F.count(F.when(even & ~F.col("blank"), 1)).over(upto_here).alias("_cnt0"),
        F.count(F.when(odd & ~F.col("blank"), 1)).over(upto_here).alias("_cnt1"),
    )

    def after(state: str) -> Column:
        return F.max_by(F.when(F.col(state) == 0, F.col("_from0")).otherwise(F.col("_from1")), "line_no")

    blocks = within.groupBy("file_id", "_blk").agg(
        after("_state0").alias("_from0"),
        after("_state1").alias("_from1"),
        F.max("line_no").alias("_bmax"),
        F.max(F.when(even, F.col("line_no"))).alias("_blast0"),
        F.max(F.when(odd, F.col("line_no"))).alias("_blast1"),
        F.count(F.when(even & ~F.col("blank"), 1)).alias("_bcnt0"),
        F.count(F.when(odd & ~F.col("blank"), 1)).alias("_bcnt1"),
    ).withColumn("_swap", ((F.col("_from0") == 1) & (F.col("_from1") == 0)).cast("int"))
    wb = Window.partitionBy("file_id").orderBy("_blk")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    blocks = _with_states(blocks, before, wb.rowsBetween(Window.unboundedPreceding, 0)).withColumn("_off", F.col("_state0"))
    blocks = blocks.withColumn("_blast", F.when(F.col("_off") == 0, F.col("_blast0")).otherwise(F.col("_blast1"))) \
        .withColumn("_bcnt", F.when(F.col("_off") == 0, F.col("_bcnt0")).otherwise(F.col("_bcnt1"))) \
        .withColumn("_end", F.when(F.col("_off") == 0, F.col("_from0")).otherwise(F.col("_from1")))
    file = Window.partitionBy("file_id")
    blocks = blocks.select(
        "file_id", "_blk", "_off", F.max("_bmax").over(file).alias("file_end"),
        F.when(F.max_by("_end", "_blk").over(file) == 1, F.max("_blast").over(file)).alias("open_start"),
        F.max("_blast").over(before).alias("_prev_start"),
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_prev_cnt"),
    )

    j = within.join(blocks, ["file_id", "_blk"])
    from_zero = F.col("_off") == 0
    state = F.when(from_zero, F.col("_state0")).otherwise(F.col("_state1"))
    # An empty last line is what follows the file's final newline, not a blank line.
    end_mark = (F.col("line_no") == F.col("file_end")) & (F.col("line") == "")
    return j.where(~(end_mark & (state == 0))).select(
        "file_id", "line_no", "line", "blank",
        (state == 0).alias("is_start"),
        (F.when(state == 0, F.col("_from0")).otherwise(F.col("_from1")) == 1).alias("continues"),
        F.coalesce(F.when(from_zero, F.col("_last0")).otherwise(F.col("_last1")), F.col("_prev_start"))
        .alias("record_start"),
        (F.col("_prev_cnt") + F.when(from_zero, F.col("_cnt0")).otherwise(F.col("_cnt1")) - 1)
        .alias("record_index"),
        "open_start", "file_end",
    )


def records(states: DataFrame) -> DataFrame:
    """Records: ``file_id``, ``record_index``, ``record_start``, ``record_end``, ``text``, ``blank`` and ``open_quote``.

    Blank lines outside quotes come back as ``blank`` rows (``record_index``
    null) so that one table carries both the records and the skipped lines.
    The terminating carriage return of a record is removed; carriage returns
    inside quoted values are kept. A record whose quote never closes runs to the
    file's end: it is marked ``open_quote`` and has no text, so its lines are never gathered.
    """
    is_open = F.coalesce(F.col("record_start") == F.col("open_start"), F.lit(False))
    starts = states.where(F.col("is_start") & ~F.col("continues"))
    single = starts.select(
        "file_id", F.when(~F.col("blank"), F.col("record_index")).alias("record_index"), "record_start",
        F.col("line_no").alias("record_end"), F.regexp_replace("line", CARRIAGE_RETURN, "").alias("text"), "blank",
        F.lit(False).alias("open_quote"))
    multi_lines = states.where(((F.col("is_start") & F.col("continues")) | ~F.col("is_start")) & ~is_open)
    multi = multi_lines.groupBy("file_id", "record_index", "record_start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"), F.max("line_no").alias("record_end"))
    multi = multi.select(
        "file_id", "record_index", "record_start", "record_end",
        F.regexp_replace(F.array_join(F.transform("_parts", lambda p: p["line"]), "\n"), CARRIAGE_RETURN, "").alias("text"),
        F.lit(False).alias("blank"), F.lit(False).alias("open_quote"))
    never_closed = states.where(is_open & F.col("is_start")).select(
        "file_id", "record_index", "record_start", F.col("file_end").alias("record_end"), F.lit(None).cast("string").alias("text"),
        F.lit(False).alias("blank"), F.lit(True).alias("open_quote"))
    return single.unionByName(multi).unionByName(never_closed)


def split_fields(text: Column, sep: str = ",") -> Column:
    """The record's fields, unquoted: outer quotes removed and doubled quotes made single."""
    raw = F.regexp_extract_all(F.concat(F.lit(sep), text), F.lit(_pattern(FIELD, sep)), 1)

    def unquote(f: Column) -> Column:
        parts = rf'(?s)^"({QUOTED})(?:"(.*))?\z'
        inside = F.replace(F.regexp_extract(f, parts, 1), F.lit('""'), F.lit('"'))
        return F.when(f.startswith('"'), F.concat(inside, F.regexp_extract(f, parts, 2))).otherwise(f)
    return F.transform(raw, unquote)


def header_records(lines: DataFrame) -> DataFrame:
    """The first line of every file as a record; the filter on ``line_no`` reaches the scan."""
    first = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(F.regexp_replace("line", f"^{BYTE_ORDER_MARK}", ""), CARRIAGE_RETURN, "")
    return first.select("file_id", F.lit(0).alias("record_index"), F.lit(False).alias("blank"), split_fields(text).alias("fields"))


def parsed_records(lines: DataFrame, block_lines: int = BLOCK_LINES, sep: str = ",") -> DataFrame:
    """Records (and blank-line markers) with their field arrays."""
    recs = records(line_states(lines, block_lines, sep))
    return recs.withColumn("fields", F.when(~F.col("blank"), split_fields(F.col("text"), sep)))


def file_structure(recs: DataFrame, files: DataFrame) -> DataFrame:
    """Per CSV file: header width, record counts, blank lines, short and long records.

    ``status`` is ``rejected`` when any record has more fields than the header
    (such a file would silently shift values) or a quote that never closes, else ``ok``.
    ``open_quote_line`` is where that record starts; it is in no other count. Every row of
    ``files`` appears, also a file without lines.
    """
    real = recs.where(~F.col("blank") & ~F.col("open_quote"))
    header = real.where(F.col("record_index") == 0).select("file_id", F.size("fields").alias("header_fields"))
    data = real.where(F.col("record_index") >= 1).join(header, "file_id")
    counts = data.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.size("fields") < F.col("header_fields"), 1)).alias("short_records"),
        F.count(F.when(F.size("fields") > F.col("header_fields"), 1)).alias("long_records"),
    )
    others = recs.where(F.col("blank") | F.col("open_quote")).groupBy("file_id").agg(
        F.count_if("blank").alias("blank_lines"), F.max(F.when(F.col("open_quote"), F.col("record_start"))).alias("open_quote_line"))
    zero = F.lit(0).cast("bigint")
    out = files.select("file_id").join(header, "file_id", "left").join(counts, "file_id", "left") \
        .join(others, "file_id", "left")
    refused = (F.coalesce(F.col("long_records"), zero) > 0) | F.col("open_quote_line").isNotNull()
    return out.select(
        "file_id",
        F.coalesce(F.col("header_fields"), F.lit(0)).cast("int").alias("header_fields"),
        F.coalesce(F.col("records"), zero).alias("records"),
        F.coalesce(F.col("blank_lines"), zero).alias("blank_lines"),
        F.coalesce(F.col("short_records"), zero).alias("short_records"),
        F.coalesce(F.col("long_records"), zero).alias("long_records"),
        F.when(refused, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        "open_quote_line",
    )


def rejected_files(structure: DataFrame) -> DataFrame:
    """The files that a structure check refuses, with the reason."""
    return structure.where(F.col("status") == "rejected").select("file_id", F.when(
        F.col("open_quote_line").isNotNull(), F.format_string("the quote opened in the record at line %d is never closed", F.col("open_quote_line")))
        .otherwise(F.format_string("%d record(s) have more fields than the %d header fields", F.col("long_records"), F.col("header_fields"))).alias("reason"))


def sound_and_broken(recs: DataFrame, structure: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split every file's data records into those that can be loaded and the broken ones.

    Broken are a record with more fields than the header (``surplus_fields``) and one whose quote never closes
    (``open_quote``), be it the header. The sound ones have ``header_fields``, as loading needs it.
    """
    known = recs.where(~F.col("blank")).join(structure.select("file_id", "header_fields"), "file_id")
    surplus = (F.col("record_index") >= 1) & (F.size("fields") > F.col("header_fields"))
    reason = F.when(F.col("open_quote"), "open_quote").when(surplus, "surplus_fields")
    broken = known.withColumn("reason", reason).where("reason IS NOT NULL")
    sound = known.where((F.col("record_index") >= 1) & reason.isNull())
    return sound, broken.select("file_id", F.col("record_start").alias("first_line"), F.col("record_end").alias("last_line"), "reason", "text")
