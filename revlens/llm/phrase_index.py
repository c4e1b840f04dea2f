"""Benchmark passages in training texts, found over a positional inverted index.

1. *Index.* Every word of the documents that also stands in an item becomes a posting
   (term, document, position) in a stored table. One more posting marks each text's end.
2. *Rarest terms first.* An item is looked for window by window. The two terms of a window
   with the fewest postings are read; taking each term's place in the window off its
   positions gives two lists of possible starts, and a match is in both.
3. *Words.* The starts that are left are compared with the text itself. All words in order
   are an exact phrase; most words within a slightly wider span are a proximity match.

Everything is DataFrame expressions. No list is gathered: a term that stands in every
document is a long column of postings, and it is only read for windows that have
nothing rarer. Terms and windows are 64-bit hashes up to step 3, which compares words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.staging import materialize

#: ASCII characters that are neither letters nor digits separate words; so do capitals, which are gone by then.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SLOP = 2
#: Share of a window's distinct words that a proximity match holds.
NEAR = 0.8
END = ""  # no word is empty, so this term can mark the end of a text


def plain_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; a null text has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), SEPARATORS), "")


def item_windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id`` (string), ``window``, ``words`` and ``n`` of every run of ``width`` words; a shorter item is one window."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text").cast("string")).alias("all"))
    starts = words.where(F.size("all") > 0).select(
        "item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - width + 1, F.lit(1)))).alias("at"))
    cut = starts.select("item_id", F.slice("all", F.col("at"), F.lit(width)).alias("words"))
    return cut.select("item_id", F.xxhash64("words").alias("window"), "words", F.size("words").alias("n")).distinct()


def _with_key(docs: DataFrame) -> DataFrame:
    """Rows that differ in id or text are different documents, whatever they share."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return docs.select(F.xxhash64("doc_id", "text").alias("doc"), "doc_id", "text")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term``, ``doc``, ``doc_id`` and ``position`` of each occurrence of ``terms`` (a column ``term``) in the texts."""
    words = F.concat(plain_words(F.col("text")), F.array(F.lit(END)))
    found = _with_key(docs).select("doc", "doc_id", F.posexplode(words).alias("position", "word"))
    return found.select(F.xxhash64("word").alias("term"), "doc", "doc_id", "position").join(terms, "term")


def _starts(index: DataFrame, rare: DataFrame, nth: int) -> DataFrame:
    """Where windows would start, judged by their ``nth`` rarest term alone."""
    wanted = rare.where(F.col("nth") == nth).select("term", "window", "place", "n")
    return index.join(wanted, "term").select("window", "n", "doc", (F.col("position") - F.col("place")).alias("start"))


def phrase_matches(docs: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = SLOP) -> tuple[DataFrame, DataFrame]:
    """Where the texts of ``items`` (``item_id``, ``text``) stand in those of ``docs`` (``doc_id``, ``text``).

    The first table has a row for each document: ``doc`` (a key), ``doc_id`` and ``n_words``. The second
    has a row for each match of a window: ``doc``, ``item_id``, ``start`` (the first word, from 0),
    ``n`` words, and ``exact``. Proximity matches (not ``exact``) hold four fifths of the window's
    words within ``slop`` words of their places, among them the two rarest.

    Null and blank texts have no words and match nothing. Rows equal in id and text share one key.
    Only the named columns are read.
    """
    windows = materialize(item_windows(items, width), "item-windows")
    places = windows.dropDuplicates(["window"]).select("window", "n", F.posexplode("words").alias("place", "word"))
    places = places.select("window", "n", "place", F.xxhash64("word").alias("term"))
    end = docs.sparkSession.range(1).select(F.xxhash64(F.lit(END)).alias("term"))
    terms = materialize(places.select("term").union(end).distinct(), "item-terms")
    index = materialize(postings(docs, terms), "postings")

    is_end = F.col("term") == F.xxhash64(F.lit(END))
    lengths = index.where(is_end).select("doc", "doc_id", F.col("position").alias("n_words"))
    counts = index.where(~is_end).groupBy("term").agg(F.count("*").alias("postings"))
    by_rarity = F.struct("postings", "place", "term")
    rarest = places.join(counts, "term").groupBy("window", "n").agg(F.slice(F.array_sort(F.collect_list(by_rarity)), 1, 2).alias("rare"), F.count("*").alias("known"))
    rarest = rarest.where("known = n").select("window", "n", F.posexplode("rare").alias("nth", "rare"))  # else a word is in no document
    rare = materialize(rarest.select("window", "n", "nth", "rare.term", "rare.place"), "rarest-terms")

    first, second = _starts(index, rare, 0), _starts(index, rare, 1)
    bucket = (F.col("start") / (slop + 1)).cast("int")
    around = first.where("n > 1").withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1)))
    other = second.select("window", "doc", F.col("start").alias("other"), (F.col("start") / (slop + 1)).cast("int").alias("bucket"))
    both = around.join(other, ["window", "doc", "bucket"]).where(F.abs(F.col("start") - F.col("other")) <= slop)
    both = both.select("window", "n", "doc", "start").union(first.where("n = 1"))
    starts = both.groupBy("doc").agg(F.collect_set(F.struct("window", "start", "n")).alias("starts"))
    starts = materialize(starts, "phrase-starts")  # at most a few for each word of the text

    # The documents with a start grow with the table, so both sides are always dealt out by document.
    words = _with_key(docs).join(starts.hint("merge"), "doc").select("doc", "starts", plain_words(F.col("text")).alias("words"))
    low = lambda s: F.greatest(s["start"] - slop, F.lit(0))
    spans = F.transform("starts", lambda s: F.struct(
        s["window"].alias("window"), s["start"].alias("start"),
        F.when(s["start"] >= 0, F.slice("words", F.greatest(s["start"], F.lit(0)) + 1, s["n"])).alias("own"),
        F.slice("words", low(s) + 1, s["start"] + s["n"] + slop - low(s)).alias("wide")))
    spans = words.select("doc", F.inline(spans))
    found = spans.join(windows, "window").withColumn("exact", F.coalesce(F.col("own") == F.col("words"), F.lit(False)))
    near = F.size(F.array_intersect("wide", "words")) >= NEAR * F.size(F.array_distinct("words"))
    return lengths, found.where(F.col("exact") | near).select("doc", "item_id", "start", "n", "exact").distinct()


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """How much of each document stands in ``items``: one row for each row of ``docs``.

    ``n_hit`` of its ``n_words`` words lie in an exact match; ``items`` lists the items matched, sorted as
    strings, and ``near_items`` counts those with a proximity match only.
    """
    lengths, matches = phrase_matches(docs, items, width)
    matches = materialize(matches, "phrase-matches")
    exact = matches.where("exact")
    hit = exact.select("doc", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("word")).distinct()
    hit = hit.groupBy("doc").agg(F.count("*").alias("n_hit"))
    by_item = matches.groupBy("doc", "item_id").agg(F.max("exact").alias("exact"))
    by_item = by_item.groupBy("doc").agg(F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
                                         F.count_if(~F.col("exact")).alias("near_items"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return lengths.join(by_item, "doc", "left").join(hit, "doc", "left").select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), zero("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), zero("near_items"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in each document, with a digest of their ids."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_items")
