"""Phrases whose words stand together more often than chance, by prefix-free parsing.

1. *Parsing.* Words whose hash meets a condition start a new chunk, wherever they stand. Equal
   passages are cut alike, so copies give equal chunks. The distinct chunks with their number of
   occurrences are the dictionary. A chunk also holds the next four words of the sentence piece:
   every phrase of up to five words lies whole in the chunk in which it starts, and only counts there.
2. *Counting.* Phrases are counted inside distinct chunks, times the chunk's number. A phrase can only be
   frequent if all its parts are: pairs are counted where both words are frequent, and each longer phrase where
   both phrases one word shorter are. The frequent ones are sent to the tasks as a bitmap of fixed size.
   A bit set by chance costs a row that is counted and dropped, never a phrase.
3. *Scoring.* Each cut of a phrase in two compares its count with what the counts of its parts
   would give by chance, in whole decimal numbers.

Phrases are 64-bit hashes while they are counted: of all words but the last, and of the last. Only frequent ones get their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.arrays import SLICE_BYTES, RollingHash, U, lower_ascii, mix, sliced, slices, text_bytes
from revlens.sources.staging import materialize

MIN_COUNT = 100
LONGEST = 5
#: One word in so many starts a chunk.
CHUNK_WORDS = 32
BITMAP_BITS = 1 << 26
_BUCKET = 1 << 15  # bits in one of Spark's bitmaps
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_GAPS = _BREAKS | np.isin(np.arange(256), [0x20, 0x09])
_PAIR = U(0x9E3779B97F4A7C15)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text and sentence piece of each word; pieces are numbered through all texts."""
    gap = np.r_[True, _GAPS[data], True]
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    inside = ~gap[1:-1]
    start = np.flatnonzero(inside & (gap[:-2] | new[:-1]))
    end = np.flatnonzero(inside & (gap[2:] | new[1:])) + 1
    text = np.searchsorted(offsets, start, side="right") - 1
    piece = np.cumsum(_BREAKS[data])[start] + text if len(start) else start
    return start, end, text, piece


def _follows(piece: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from here on exist and share a piece."""
    found = np.zeros(len(piece), bool)
    if len(piece) >= n:
        found[:len(piece) - n + 1] = piece[n - 1:] == piece[:len(piece) - n + 1]
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks; ``own`` is how many words start in the chunk, the others are overlap."""
    for batch in batches:
        every, offs = text_bytes(batch.column("text"))
        for i, j in slices(offs):
            data, offsets = lower_ascii(every[offs[i]:offs[j]]), offs[i:j + 1] - offs[i]
            start, end, text, piece = _words(data, offsets)
            if not len(start):
                continue
            opens = RollingHash(data).of(start, end) % U(CHUNK_WORDS) == 0
            opens |= np.r_[True, text[1:] != text[:-1]]
            first = np.flatnonzero(opens)
            after = np.append(first[1:], len(start))  # the first word of the next chunk
            last = after - 1
            for step in range(LONGEST - 1):
                more = np.minimum(after + step, len(start) - 1)
                last = np.where((after + step < len(start)) & (piece[more] == piece[after - 1]), more, last)
            flat = data.tobytes()
            chunks = pa.array([flat[a:b] for a, b in zip(start[first].tolist(), end[last].tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(text[first] + i)), chunks, pa.array(after - first)], ["lang", "chunk", "own"])


def _summed(batches: Iterator[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows that are equal but for ``f`` as one with the sum, as far as ``limit`` rows of a task meet."""
    waiting, rows = [], 0

    def merged() -> pa.Table:
        table = pa.Table.from_batches(waiting)
        keys = [c for c in table.column_names if c != "f"]
        return table.group_by(keys, use_threads=False).aggregate([("f", "sum")]).rename_columns([*keys, "f"]).select(table.column_names)

    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= limit:
            waiting = merged().combine_chunks().to_batches()
            rows = sum(map(len, waiting))
            if rows >= limit // 2:
                yield from waiting
                waiting, rows = [], 0
    if rows:
        yield from merged().to_batches()
    waiting.clear()
    pa.default_memory_pool().release_unused()  # the process waits for its next task with what it holds


class _Counted:
    """The words of many chunks, with what counting phrases in them needs."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, offsets = text_bytes(batch.column("chunk"))
        self.start, self.end, self.chunk, self.piece = _words(self.data, offsets)
        langs = batch.column("lang").dictionary_encode()
        self.lang, self.langs = langs.indices.to_numpy()[self.chunk], langs.dictionary
        names, ends = text_bytes(self.langs)
        salt = RollingHash(names).of(ends[:-1], ends[1:])
        self.key = mix(RollingHash(self.data).of(self.start, self.end) * _PAIR + salt[self.lang])
        first = np.searchsorted(self.chunk, np.arange(len(batch)))
        own = np.arange(len(self.start)) - first[self.chunk] < batch.column("own").to_numpy()[self.chunk]
        self.times = np.where(own, batch.column("times").to_numpy()[self.chunk], 0)  # overlaps count in the next chunk

    def keys(self, n: int) -> np.ndarray:
        """A key for each word with the ``n - 1`` words after it."""
        key = self.key
        for i in range(1, n):
            key = mix(key * _PAIR + np.roll(self.key, -i))
        return key

    def sums(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place for each distinct key among the words ``at``, and how often it occurs."""
        keys, where, which = np.unique(keys[at], return_index=True, return_inverse=True)
        return at[where], np.bincount(which, self.times[at], len(keys)).astype(np.int64)

    def words(self, at: np.ndarray) -> pa.Array:
        flat = self.data.tobytes()
        return pa.array([flat[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist())], pa.binary()).cast(pa.string())

    def of(self, at: np.ndarray) -> pa.Array:
        return self.langs.take(pa.array(self.lang[at]))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[_Counted]:
    """Chunks of about ``SLICE_BYTES`` at a time: the arrays to count a text take some sixty times its size."""
    for batch in batches:
        for part in sliced(batch, pc.binary_length(batch.column("chunk")).to_numpy(), SLICE_BYTES):
            yield _Counted(part)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for c in _counted(batches):
        at, f = c.sums(np.flatnonzero(c.times), c.key)
        yield pa.RecordBatch.from_arrays([c.of(at), c.words(at), pa.array(c.key[at].view(np.int64)), pa.array(f)], ["lang", "phrase", "key", "f"])


def _count_phrases(batches: Iterator[pa.RecordBatch], n: int, shorter: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases of ``n`` words where the bitmap ``shorter`` may hold both phrases of one word less; ``a`` is the key of the first of these, ``b`` of the last word."""
    for c in _counted(batches):
        heads = c.keys(n - 1)
        frequent = _may_hold(shorter, heads)
        at, f = c.sums(np.flatnonzero(_follows(c.piece, n) & frequent & np.r_[frequent[1:], False] & (c.times > 0)), c.keys(n))
        yield pa.RecordBatch.from_arrays([pa.array(heads[at].view(np.int64)), pa.array(c.key[at + n - 1].view(np.int64)), pa.array(f)], ["a", "b", "f"])


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each phrase's own key, as ``_Counted.keys`` has it."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy().view(U) for k in ("a", "b"))
        yield batch.append_column("key", pa.array(mix(a * _PAIR + b).view(np.int64)))


def _bits(table: DataFrame, key: str) -> np.ndarray:
    """A bitmap of the hashes in a column: at most ``BITMAP_BITS`` bits come to the driver, whatever the table's size."""
    bit = F.pmod(F.col(key), F.lit(BITMAP_BITS))
    parts = table.groupBy(F.floor(bit / _BUCKET).alias("bucket")).agg(F.bitmap_construct_agg((bit % _BUCKET).cast("bigint")).alias("bits"))
    found = np.zeros((BITMAP_BITS // _BUCKET, _BUCKET // 8), np.uint8)
    for row in parts.collect():
        found[row["bucket"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return found.ravel()


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = (keys & U(BITMAP_BITS - 1)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` (1 to 5 words) and ``f`` of all phrases with at least ``min_count`` occurrences; words in all by ``lang``.

    Sentence pieces end at ``. , ; : ! ?`` and line ends, words at spaces and tabs. A-Z are lower-cased. A null text is
    empty; a null ``lang`` is ``und``.
    """
    context = docs.sparkSession.sparkContext
    count = lambda each, schema: chunks.mapInArrow(lambda batches: _summed(each(batches)), schema)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(_parse, "lang string, chunk string, own bigint").groupBy("lang", "chunk", "own").agg(F.count("*").alias("times"))
    chunks = materialize(chunks, "phrase-chunks")
    counts = materialize(count(_count_words, "lang string, phrase string, key bigint, f bigint")
                         .groupBy("lang", "phrase", "key").agg(F.sum("f").alias("f")), "words")
    single = counts.where(F.col("f") >= min_count)
    last = single.select(F.col("key").alias("b"), F.col("phrase").alias("last"))

    def longer(shorter: DataFrame, n: int) -> DataFrame:
        """The frequent phrases of ``n`` words, from those of one word less."""
        bits = context.broadcast(_bits(shorter, "key"))
        found = count(lambda batches: _count_phrases(batches, n, bits.value), "a bigint, b bigint, f bigint")
        found = found.groupBy("a", "b").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count).mapInArrow(_keyed, "a bigint, b bigint, f bigint, key bigint")
        first = shorter.select(F.col("key").alias("a"), "lang", F.col("phrase").alias("first"))
        return materialize(found.join(first, "a").join(last, "b").select("lang", F.concat_ws(" ", "first", "last").alias("phrase"), "key", "f"), "longer-phrases")

    levels = [single]
    for n in range(2, LONGEST + 1):
        levels.append(longer(levels[-1], n))
    found = reduce(DataFrame.unionByName, [level.select("lang", "phrase", F.lit(n).alias("size"), "f") for n, level in enumerate(levels, 1)])
    return materialize(found, "frequent-phrases"), counts.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Scored phrases of two to five words: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``a`` is the phrase's count; its weakest cut has parts that occur ``l`` and ``r`` times among ``n`` words, and ``score`` is
    1000 * a * n / (l * r), rounded down. A phrase that only occurs inside one longer phrase is left out. See ``count_phrases`` for what a
    phrase is and for nulls. Without frequent phrases the result is empty.
    """
    found, totals = count_phrases(docs, min_count)
    words = F.split("phrase", " ")
    joined = lambda start, n: F.array_join(F.slice(words, start, n), " ")
    size = F.col("size")
    # All parts of a frequent phrase are frequent, so it's enough to look at phrases one word longer.
    inside = found.where("size > 2").select("lang", "f", F.explode(F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))).alias("phrase"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = found.where("size > 1").join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < f")
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    part = lambda name, count: found.select("lang", F.col("phrase").alias(name), F.col("f").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("n").cast("decimal(15,0)")).withColumn("below", exact("l") * exact("r"))
    cuts = cuts.withColumn("score", F.expr("above div below"))
    lowest = F.min(F.struct("score", "k", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a", "n").agg(lowest.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 highest-scoring phrases of each language."""
    scored = collocations(spark.read.parquet(f"{folder}/documents.parquet"))
    ranked = scored.selectExpr("*", "CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS bigint) AS rank")
    return ranked.where("rank <= 2000").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
