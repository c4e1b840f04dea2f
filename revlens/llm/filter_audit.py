"""What each of five document filters removes, alone and in every order of application.

A filter's count depends on those before it. Each document's failures are one number, a mask
with a bit for each filter, so the 120 orders are worked out from a table of at most 32 masks for each part
of the corpus. Repeated texts are found in tries (see ``text_trie``).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.text_trie import flag_copies

FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COPY = 1 << FILTERS.index("E")


def text_failures(text: str) -> int:
    """Mask of the filters that a text fails by itself: A too short, B repetitive, C shouting, D symbols.

    Words are what ASCII white space separates, as ``bytes.split`` does.
    """
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2 | (len(data.translate(None, SYMBOLS)) < len(data)) << 3)


def _bits(letters: Column) -> Column:
    """The mask of a string of filter letters."""
    return sum((F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts for each value of ``part``, order of the filters and step: 600 rows for each part, zeros included.

    ``docs`` has ``doc_id``, ``text`` and ``part``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``, of which a repeated
    row counts once. A null text is empty, a null part the empty string. Documents without labels are in no ``_lost`` count.
    An empty table has no parts and gives no rows.
    """
    rows = docs.select("doc_id", "text", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"))
    flagged = flag_copies(rows, text_failures, ["part"])
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    fails = F.col("measured") + F.when(F.col("is_copy"), COPY).otherwise(0)
    count = lambda of: F.sum(F.when(F.col(of), F.col("n")).otherwise(0))
    masks = flagged.join(marks, "doc_id", "left").groupBy("part", fails.alias("fails")).agg(
        F.sum("n").alias("n"), count("good").alias("good"), count("toxic").alias("toxic"))

    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = masks.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    own = _bits(F.col("filter_order").substr(F.col("step"), F.lit(1)))
    earlier = F.col("fails").bitwiseAND(_bits(F.col("filter_order").substr(F.lit(1), F.col("step") - 1))) != 0
    fails_own = F.col("fails").bitwiseAND(own) != 0
    total = lambda when, of="n": F.sum(F.when(when, F.col(of)).otherwise(0)).cast("bigint")
    counts = steps.groupBy("part", "filter_order", "step").agg(
        total(~earlier & ~fails_own).alias("kept"), total(~earlier & fails_own).alias("removed"),
        total(earlier & fails_own).alias("redundant"), total(F.col("fails") == own).alias("unique_fails"),
        total(~earlier & fails_own, "good").alias("good_lost"), total(~earlier & fails_own, "toxic").alias("toxic_lost"))
    letter = F.col("filter_order").substr(F.col("step"), F.lit(1))
    by_filter = counts.groupBy(F.col("part").alias("p"), letter.alias("f")).agg(F.sum("removed").alias("shapley"))
    return counts.join(by_filter, (F.col("part") == F.col("p")) & (letter == F.col("f"))).drop("p", "f")


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
