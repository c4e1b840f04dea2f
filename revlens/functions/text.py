"""Header cleaning and date parsing as JVM-side column expressions.

Both run once per value inside whole-stage code generation, so they scale with
the data rather than passing headers or cells through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings that mark a column as date-like when deciding which columns to parse.
DATE_KEYWORDS = ("date", "time", "created", "updated")

# English month abbreviations accepted in 'MMM d yyyy' dates, in calendar order.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")


def clean_name(c: Column) -> Column:
    """Snake-case a header: trim, lower-case, runs of non-word characters to ``_``.

    Word characters are Unicode letters, digits and ``_`` (as Python's ``\\w``);
    outer underscores are stripped and CamelCase is not split. The result can be
    empty; callers decide how to name such a column.
    """
    s = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    s = F.lower(s)
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def is_date_like_name(name: Column) -> Column:
    """True when a cleaned column name contains one of the date keywords."""
    cond = F.lit(False)
    for kw in DATE_KEYWORDS:
        cond = cond | name.contains(kw)
    return cond


def _int(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).try_cast("int")


def _ts(s: Column, pattern: str, y: int, m: int, d: int,
        hh: int | None = None, mi: int | None = None, ss: int | None = None) -> Column:
    def part(i: int | None) -> Column:
        if i is None:
            return F.lit(0)
        return F.coalesce(F.nullif(F.regexp_extract(s, pattern, i), F.lit("")).try_cast("int"),
                          F.lit(0))
    return F.when(
        s.rlike(pattern) & (part(ss) < 60),
        F.try_make_timestamp_ntz(_int(s, pattern, y), _int(s, pattern, m), _int(s, pattern, d),
                                 part(hh), part(mi), part(ss)),
    )


ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})\z"
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?\z"
YMD_SLASH = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
COMPACT = r"^(\d{4})(\d{2})(\d{2})\z"
MONTH_NAME = r"^(?i)([a-z]{3}) (\d{1,2}) (\d{4})\z"


def parse_revenue_date(s: Column) -> Column:
    """Parse text in any accepted revenue-date format to ``timestamp_ntz``.

    Accepted: ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` with an
    optional `` H:mm`` or `` H:mm:ss``, ``yyyy/M/d``, ``yyyyMMdd`` and
    ``MMM d yyyy``. The value must match a format completely; impossible dates
    and anything else give null. The result depends on the value alone, never on
    other rows or the session time zone.
    """
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                                F.lower(F.regexp_extract(s, MONTH_NAME, 1))).cast("int")
    by_name = F.when(
        s.rlike(MONTH_NAME) & (month_no > 0),
        F.try_make_timestamp_ntz(_int(s, MONTH_NAME, 3), month_no, _int(s, MONTH_NAME, 2),
                                 F.lit(0), F.lit(0), F.lit(0)),
    )
    return F.coalesce(
        _ts(s, ISO_DATE, 1, 2, 3),
        _ts(s, ISO_DATETIME, 1, 2, 3, 4, 5, 6),
        _ts(s, US_DATE, 3, 1, 2, 4, 5, 6),
        _ts(s, YMD_SLASH, 1, 2, 3),
        _ts(s, COMPACT, 1, 2, 3),
        by_name,
    )


def serial_to_timestamp(serial: Column, date_system: Column) -> Column:
    """A spreadsheet day count as ``timestamp_ntz``, rounded to the nearest second.

    Day 0 is 1899-12-30 in the 1900 system (also when the system is unknown) and
    1904-01-01 in the 1904 system; the fraction is the time of day.
    """
    day0 = F.when(date_system == 1904, F.lit("1904-01-01 00:00:00")) \
        .otherwise(F.lit("1899-12-30 00:00:00")).cast("timestamp_ntz")
    seconds = F.round(serial.try_cast("decimal(38,12)") * F.lit(86400), 0).try_cast("bigint")
    return F.timestamp_add("SECOND", seconds, day0)
