"""From raw documents to training tokens: a pipeline of five stages over a folder of tables.

Each stage takes the session, the documents its predecessor kept and the folder, and
returns the documents that go on. ``run`` stores the result of every stage in the
shared folder, so a lost executor costs one stage's tasks, not the whole run.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.bpe import RANK_FILE, encode_texts, read_file
from revlens.llm.line_runs import remove_repeated_lines
from revlens.llm.mixing import mix_sources
from revlens.llm.shingle_join import similar_documents
from revlens.llm.toxicity import fit_toxicity, score_toxicity
from revlens.sources.staging import materialize


def _apart(docs: DataFrame, used: tuple[str, ...], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator while columns that it doesn't use go by other names, so that none clashes with those it adds."""
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    done = operator(docs.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())))
    return done.select(*(F.col(f"`{n}`").alias(c) for c, n in names.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores under 0.5; null and empty texts are among them."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _apart(docs, ("doc_id", "text"), lambda d: score_toxicity(d, model).where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the line runs that an earlier one holds; one may be left without text.

    Rows without a ``doc_id`` stay whole. ``n_chars``, if there is one, follows a shortened text.
    """
    def shorten(d: DataFrame) -> DataFrame:
        done = remove_repeated_lines(d)
        length = F.length("text").cast("bigint")
        return done.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars"))) if "n_chars" in d.columns else done

    return _apart(docs, ("doc_id", "text", "n_chars"), shorten)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Texts without words are in no group and stay. Rows with the same id are one document: they stay or go together.
    """
    groups = similar_documents(docs)
    copies = materialize(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "near-copies")
    return _apart(docs, ("doc_id", "text"), lambda d: d.join(copies, "doc_id", "left_anti"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix passes over it; those beyond their source's budget go, and so do texts without words."""
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return _apart(docs, ("doc_id", "text", "source"), lambda d: mix_sources(d).where("taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(1), copies))))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = read_file(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokens = encode_texts(docs.select("doc_id", "source", "text"), ranks, decode=True)
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "source", "ids", F.size("ids").cast("bigint").alias("n_tokens"), exact.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
