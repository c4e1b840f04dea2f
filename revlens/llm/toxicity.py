"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if one of its sentences is. With p(s) the chance that
sentence s is toxic, the document's chance is the noisy-or 1 - prod(1 - p(s)).
Fitting that to document labels teaches the sentence scorer, which then also
says which sentences offend. A sentence's score is a logistic function of the
words in it; a word has a weight only if it helps on the labelled sample.

Offending sentences often hold several telling words, and a fit can share the
credit among them so that none suffices alone. So each step of the fit leaves out
most words at random, and those that are left must explain the label.

Sentences with the same known words count once. Each plain sentence has a small
chance of its own, and a long clean text would otherwise add up thousands of
them and pass for toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.arrays import pieces
from revlens.sources.staging import materialize

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Share of the words that each step of the fit leaves out.
LEFT_OUT = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def weighted_words(self, sentence: str) -> frozenset[str]:
        weights = self.weights
        return frozenset([w for w in WORD.findall(sentence) if w in weights])

    def logit(self, words: frozenset[str]) -> float:
        return self.bias + sum([self.weights[w] for w in words])


def _fit(docs: list[tuple[int, list[list[int]]]], n_words: int, empty: np.ndarray, steps: int = 400) -> tuple[float, np.ndarray]:
    """Noisy-or fit by gradient steps (Adam) with a slight pull towards zero weights.

    ``docs`` has the label and the distinct sets of known words in a sentence; ``empty`` is 1 where a
    document also has sentences without any, which score the bias alone.
    """
    chance = np.random.default_rng(0)
    label = np.array([d[0] for d in docs], float)
    owner = np.repeat(np.arange(len(docs)), [len(d[1]) for d in docs])
    bags = [bag for _, sentences in docs for bag in sentences]
    sentence = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    word = np.array([w for b in bags for w in b], np.int64)
    theta = np.zeros(n_words + 1)
    share = min(max(label.mean(), 1e-3), 0.5)
    theta[-1] = np.log(share / (1 + np.median(empty) + len(bags) / len(docs)))
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        seen = chance.random(len(word)) >= LEFT_OUT
        p = sigmoid(theta[-1] + np.bincount(sentence[seen], theta[word[seen]], len(bags)))
        p0 = sigmoid(theta[-1])
        # -log of the chance that no sentence is toxic
        clean = np.bincount(owner, -np.log1p(-np.minimum(p, 1 - 1e-9)), len(docs)) - empty * np.log1p(-min(p0, 1 - 1e-9))
        toxic = np.maximum(-np.expm1(-clean), 1e-9)
        pull = 1 - label / toxic  # d loss / d clean
        by_sentence = pull[owner] * p
        grad = np.append(np.bincount(word[seen], by_sentence[sentence[seen]], n_words), by_sentence.sum() + (pull * empty).sum() * p0) / len(docs)
        grad[:-1] += 4e-5 * np.tanh(theta[:-1] * 10) + 2e-5 * theta[:-1]
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad ** 2
        theta -= 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    theta[:-1][np.abs(theta[:-1]) < 0.3] = 0
    return float(theta[-1]), theta[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 8000, known_words: int = 3000) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of those documents.

    At most ``sample_docs`` labelled documents are read, chosen by a hash of ``doc_id``; of their
    words the ``known_words`` that differ most between the labels enter the fit, which runs on
    that bounded sample. Null labels are skipped; without both labels every score is 0.
    """
    spark = docs.sparkSession
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_docs))
    texts = docs.select("doc_id", F.lower(F.col("text")).alias("text"))
    # The broadcast side has at most sample_docs rows of two numbers.
    sample = materialize(texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).where("text is not null")
                         .select("toxic", "text"), "toxicity-sample")
    count = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(count) < 2:
        return ToxicityModel(-30.0, {})
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"(?U)\w+"), F.lit(0)))).alias("word"))
    found = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n >= 3")
    rate = (F.col("bad") + 0.5) / (count[1] + 1), (F.col("n") - F.col("bad") + 0.5) / (count[0] + 1)
    gain = (rate[0] - rate[1]) * F.log(rate[0] / rate[1])
    vocabulary = {r["word"]: i for i, r in enumerate(found.orderBy(gain.desc(), "word").limit(known_words).collect())}

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                every = {tuple(sorted({vocabulary[w] for w in WORD.findall(s) if w in vocabulary})) for s in SENTENCE.findall(text)}
                rows.append({"toxic": toxic, "bags": [b for b in sorted(every) if b], "empty": int(() in every)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("toxic", pa.int32()), ("bags", pa.list_(pa.list_(pa.int32()))), ("empty", pa.int32())]))

    rows = sample.mapInArrow(bags, "toxic int, bags array<array<int>>, empty int").collect()
    rows.sort(key=repr)
    bias, weights = _fit([(r["toxic"], r["bags"]) for r in rows], len(vocabulary), np.array([r["empty"] for r in rows], float))
    return ToxicityModel(bias, {w: float(weights[i]) for w, i in vocabulary.items() if weights[i]})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``offending``, the sentences that are toxic in themselves (0.5 or more).

    Whole texts are read; only the text enters the score. A null or empty text scores 0. Other
    columns pass through; columns with the new names are replaced.
    """
    docs = docs.drop("score", "offending")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            scores, offending = [], []
            for text in batch.column("text").to_pylist():
                logits, bad = {}, []
                for sentence in SENTENCE.findall(text or ""):
                    words = model.weighted_words(sentence.lower())
                    if words not in logits:
                        logits[words] = model.logit(words)
                    if logits[words] >= 0:
                        bad.append(sentence.strip())
                # the sum is -log of the chance that no sentence is toxic
                scores.append(float(-np.expm1(-np.logaddexp(0, list(logits.values())).sum())))
                offending.append(bad)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(offending, pa.list_(pa.string()))],
                                             [*batch.schema.names, "score", "offending"])

    fields = [T.StructField("score", T.DoubleType()), T.StructField("offending", T.ArrayType(T.StringType()))]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *fields]))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by checksum of the id; their labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has not seen the labels of the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
