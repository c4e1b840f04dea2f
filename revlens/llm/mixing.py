"""Mix sources to target weights: how many words the training mix takes from each document.

Documents of a source are put in the order of a hash-random key. The key's
ranges are summed first, a running sum over the ranges finds the one in which
the source's budget ends, and only that range is sorted row by row. What comes
out is one cut key for each source, so the documents themselves never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.sources.staging import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the random key that are summed at once; one range of the largest source is sorted in a task.
KEY_RANGES = 1 << 12


def text_size(text: Column) -> Column:
    """The number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sizes: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give the sources, by code point with null last, the weights in turn. One row for each source."""
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double"))


def targets(sizes: DataFrame, total_share: float, most_repeats: float) -> DataFrame:
    """Add ``target``: each source's part of ``total_share`` times all words, by weight.

    No source goes beyond ``most_repeats`` times its own words; what is cut off goes to the
    others by weight. Sources reach their limit in the order of limit over weight, so one
    running sum over the sources settles which of them do.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    order = W.orderBy((limit / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.orderBy(F.lit(0)).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(total_share))
    left = budget - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rated = sizes.withColumn("rate", left / weight_left).withColumn("full", F.col("rate") * F.col("weight") >= limit)
    rate = F.max(F.when(~F.col("full"), F.col("rate"))).over(everything)  # that of the first source below its limit
    return rated.withColumn("target", F.when(F.col("full"), limit).otherwise(rate * F.col("weight"))).drop("rate", "full")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), total_share: float = 1.5,
                most_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """Add to each row of ``docs`` how many words the mix takes from it.

    New columns: ``size`` (words), ``source_size``, ``target`` (the source's words in the mix) and
    ``taken``, repeats counted: whole passes over the source, then documents by random key until
    the target is met; the document at the cut gives a part. The key depends on ``doc_id`` and
    ``seed`` alone, so reruns agree. Rows with equal ``doc_id`` share a key and are cut in
    proportion. A null source is a source of its own; a null or blank text has size 0 and gives 0.
    Columns of ``docs`` that have one of the new names are replaced.
    """
    added = ("size", "source_size", "target", "taken")
    docs = docs.drop(*added)
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = materialize(docs.select("source", key.alias("key"), text_size(F.col("text")).alias("size")), "mix-sizes")

    key_range = F.shiftrightunsigned("key", 64 - (KEY_RANGES.bit_length() - 1))
    ranges = materialize(sized.groupBy("source", key_range.alias("range")).agg(F.sum("size").alias("size")), "mix-ranges")
    sources = ranges.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = targets(cyclic_weights(sources, weights), total_share, most_repeats)
    words = F.floor(F.col("target") + 0.5).cast("bigint")
    passes = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("bigint")
    plan = materialize(plan.withColumn("passes", passes).withColumn("rest", words - F.col("passes") * F.col("source_size"))
                       .withColumnRenamed("source", "of_source"), "mix-plan")

    running = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, 0)
    same = F.col("source").eqNullSafe(F.col("of_source"))
    last = (ranges.withColumn("up_to", F.sum("size").over(running)).join(plan, same)
            .where((F.col("up_to") > F.col("rest")) & (F.col("up_to") - F.col("size") <= F.col("rest")))
            .select("of_source", F.col("range").alias("last_range"), (F.col("rest") - F.col("up_to") + F.col("size")).alias("need")))
    inside = (sized.withColumn("range", key_range).join(last, same & (F.col("range") == F.col("last_range")))
              .groupBy("of_source", "need", "key").agg(F.sum("size").alias("size")))
    running = W.partitionBy("of_source").orderBy("key").rowsBetween(W.unboundedPreceding, 0)
    cut = (inside.withColumn("up_to", F.sum("size").over(running))
           .where((F.col("up_to") > F.col("need")) & (F.col("up_to") - F.col("size") <= F.col("need")))
           .select(F.col("of_source").alias("cut_source"), F.col("key").alias("cut_key"),
                   ((F.col("need") - F.col("up_to") + F.col("size")) / F.col("size")).alias("cut_part"),
                   F.shiftrightunsigned("key", 64 - (KEY_RANGES.bit_length() - 1)).alias("cut_range")))
    plan = plan.join(cut, F.col("of_source").eqNullSafe(F.col("cut_source")), "left")
    own = "mix_plan"
    while own in docs.columns:
        own += "_"
    plan = materialize(plan.select(F.struct("*").alias(own)), "mix-cuts")

    p = lambda name: F.col(f"{own}.{name}")
    out = docs.join(plan, F.col("source").eqNullSafe(p("of_source")))
    out = out.withColumn("size", text_size(F.col("text")))
    own_range = F.shiftrightunsigned(key, 64 - (KEY_RANGES.bit_length() - 1))
    before_cut = (own_range < p("cut_range")) | ((own_range == p("cut_range")) & (key < p("cut_key")))
    extra = (F.when(key == p("cut_key"), F.floor(F.col("size") * p("cut_part") + 0.5).cast("bigint"))
             .when(before_cut, F.col("size")).otherwise(F.lit(0).cast("bigint")))
    return out.select(*docs.columns, "size", p("source_size").alias("source_size"), p("target").alias("target"),
                      (p("passes") * F.col("size") + extra).alias("taken"))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the training mix takes from every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
