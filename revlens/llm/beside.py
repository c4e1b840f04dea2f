"""Bring packed notes about documents back to the documents' texts, in one shuffle.

A step that finds something about parts of many texts returns notes: packed
arrays whose rows name a document. Notes and documents are dealt to the same
blocks by ``doc_id``; within a task the notes come first, and the texts then
stream past them. No task holds more than its own block's notes and one batch
of texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.arrays import from_byte_planes, pieces


def partitions(spark: SparkSession) -> int:
    """How many partitions the cluster's settings ask for; parts of packed arrays follow it."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def block_count(spark: SparkSession) -> int:
    """A prime at or above the partition count, so that ids in steps still spread evenly."""
    n = partitions(spark) | 1
    while any(n % k == 0 for k in range(3, int(n ** 0.5) + 1, 2)):
        n += 2
    return n


def texts_beside_notes(docs: DataFrame, notes: DataFrame, dtypes: dict[str, str],
                       each: Callable[[dict[str, np.ndarray], pa.RecordBatch], Iterator[pa.RecordBatch]],
                       schema: str, carry: bool = True) -> DataFrame:
    """Call ``each(notes of the block, batch of documents)`` for all documents.

    ``docs`` has ``doc_id`` and ``text``. With ``carry``, its other columns come as the struct
    ``carried``, which each returned batch must hold first. ``notes`` has ``block`` (``doc_id`` modulo
    ``block_count``) and one packed binary column for each entry of ``dtypes``, of
    which the first is ``doc``. The notes come sorted by ``doc``.
    """
    spark = docs.sparkSession
    blocks = block_count(spark)
    others = [c for c in docs.columns if c != "text"] if carry else ["doc_id"]
    texts = docs.select(F.coalesce(F.pmod("doc_id", F.lit(blocks)), F.lit(0)).cast("int").alias("block"),
                        F.lit(True).alias("is_text"), "doc_id",
                        F.col("text").cast("string").alias("text"), F.struct(*(F.col(f"`{c}`") for c in others)).alias("carried"))
    both = notes.select("block", F.lit(False).alias("is_text"), *dtypes).unionByName(texts, allowMissingColumns=True)
    names = list(dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[np.ndarray]] = {k: [] for k in names}
        joined: dict[str, np.ndarray] | None = None
        for batch in batches:
            flags = batch.column("is_text")
            n_notes = len(flags) - (flags.true_count or 0)
            for name in names:
                found[name] += [from_byte_planes(x, dtypes[name])
                                for x in batch.column(name).slice(0, n_notes).to_pylist() if x]
            if n_notes == len(flags):
                continue
            if joined is None:
                joined = {k: np.concatenate(v) if v else np.zeros(0, dtypes[k]) for k, v in found.items()}
                order = np.argsort(joined[names[0]], kind="stable")
                joined = {k: v[order] for k, v in joined.items()}
            for piece in pieces(iter([batch.slice(n_notes).select(["doc_id", "text", "carried"])])):
                yield from each(joined, piece)

    dealt = both.repartition(partitions(spark), "block").sortWithinPartitions("is_text")
    if not carry:
        return dealt.mapInArrow(run, schema)
    carried = T.StructType([T.StructField("carried", texts.schema["carried"].dataType)])
    return dealt.mapInArrow(run, T.StructType(carried.fields + T.StructType.fromDDL(schema).fields))
