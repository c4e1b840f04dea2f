"""Quality rules: a table of thresholds, compiled into one projection of Spark expressions.

No user function runs. The text is split into words once and every measure is
taken from that array inside the same projection, so the job is a single pass
over the table without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = tuple(sorted(set((
    "the of and to a in is that it for was on with as by be this are at from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les en un du une que pour est dans qui par sur pas au avec "
    "el y los se las del por con no su para al es lo").split())))


@dataclass(frozen=True)
class Rule:
    """A document passes if ``top / per`` of its measures lies within the bounds; a null bound is open."""

    name: str
    top: str
    per: str
    low: float | None = None
    high: float | None = None


#: Shares of a document's words or lines that running prose keeps to and menus, tables and noise do not.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=3, high=10),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.06),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text.

    Windows are sorted by hash with their position; equal neighbours are repeats. The
    positions found then cover up to three words each, less where the next one overlaps.
    """
    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    found = _let(F.sort_array(windows), lambda s: F.transform(
        F.filter(s, lambda x, j: F.coalesce(x["h"] == F.get(s, j + 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False))), lambda x: x["i"]))
    covered = _let(F.sort_array(found), lambda f: F.aggregate(
        F.transform(f, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(f, j + 1) - x, F.lit(3)))),
        F.lit(0), lambda total, n: total + n))
    return covered.cast("bigint")


def _measures(text: Column) -> Column:
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
        _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda n: F.struct(
        F.size(n).cast("bigint").alias("n_lines"), (F.size(n) - F.size(F.array_distinct(n))).cast("bigint").alias("n_dup_lines")))
    letters = F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("bigint")
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint")
    return F.struct(of_words.alias("words"), of_lines.alias("lines"), letters.alias("word_chars"), symbols.alias("n_symbols"))


def compile_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of measures breaks, as one array expression."""
    broken = []
    for rule in rules:
        share = F.when(F.col(rule.per) > 0, F.col(rule.top) / F.col(rule.per)).otherwise(F.lit(0.0))
        fails = F.lit(False)
        if rule.low is not None:
            fails = fails | (share < rule.low)
        if rule.high is not None:
            fails = fails | (share > rule.high)
        broken.append(F.when(fails, F.lit(rule.name)))
    return F.filter(F.array(*broken), lambda name: name.isNotNull()) if broken else F.array().cast("array<string>")


def quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """Measure every whole text and say which documents to keep.

    Returns one row for each row of ``docs``: ``doc_id``, the measures, ``base_failed`` (under
    ``min_words`` words, or more than ``max_repeat_percent`` percent of them in repeated
    three-word windows), ``broken_rules`` and ``kept``. A null or blank text has no words and is
    not kept. Repeated rows are measured alike; other columns of ``docs`` are ignored.
    """
    m = docs.select("doc_id", _measures(F.col("text")).alias("m"))
    flat = m.select("doc_id", "m.words.*", "m.lines.*", "m.word_chars", "m.n_symbols")
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    judged = flat.withColumns({"base_failed": base, "broken_rules": compile_rules(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept", "n_stop_words", "n_lines", "broken_rules")
