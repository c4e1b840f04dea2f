"""Count the tokens of each document in flat token files that have no index.

A flat file is one run of token ids with an end-of-document id after each
document. It is read as numbered blocks that ignore document borders. Each
block is searched for end ids at once; a running sum over the blocks' totals
then tells how much of a document earlier blocks hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.sources.staging import materialize


def count_document_tokens(blocks: DataFrame, end_id: int, dtype: str = "<u4") -> DataFrame:
    """One row for each document: ``file``, ``document`` (its place in the file, from 0), ``n_tokens``.

    ``blocks`` has ``file``, ``block`` (the order within the file) and ``ids``, the block's ids as
    packed numbers of ``dtype``. End ids are not counted. Ids after a file's last end id are one more
    document; a file that ends with an end id has none. Two end ids in a row mean an empty document.
    Null or empty blocks add nothing, and rows with a null ``file`` form a file of their own. Blocks
    must not repeat.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids = np.frombuffer(batch.column("ids")[i].as_py() or b"", dtype)
                ends = np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("file").slice(i, 1), batch.column("block").slice(i, 1).cast(pa.int64()), pa.array([len(ids)], pa.int64()),
                     pa.array([ends[-1] + 1 if len(ends) else None], pa.int64()), pa.array([np.diff(ends, prepend=-1) - 1], pa.list_(pa.int64()))],
                    ["file", "block", "n_ids", "last_end", "lengths"])

    file_type = dict(blocks.dtypes)["file"]
    found = materialize(blocks.select("file", "block", "ids").mapInArrow(
        scan, f"file {file_type}, block bigint, n_ids bigint, last_end bigint, lengths array<bigint>"), "separators")

    order = W.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(W.unboundedPreceding, -1)
    # One row of totals for each block.
    totals = found.select("file", "block", "n_ids", "last_end", F.size("lengths").alias("n_ends"))
    totals = totals.withColumn("first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    totals = totals.withColumn("ended", F.col("first_id") + F.col("last_end"))
    totals = totals.select("file", "block", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("first_document"),
                           (F.col("first_id") - F.coalesce(F.max("ended").over(earlier), F.lit(0))).alias("open_before"),
                           (F.col("first_id") + F.col("n_ids")).alias("up_to"), "n_ends", "ended")
    joined = found.select(F.col("file").alias("f"), F.col("block").alias("b"), "lengths").where(F.size("lengths") > 0).join(
        totals, F.col("f").eqNullSafe(F.col("file")) & (F.col("b") == F.col("block")))
    closed = joined.select("file", "first_document", "open_before", F.posexplode("lengths").alias("i", "n")).select(
        "file", (F.col("first_document") + F.col("i")).alias("document"),
        (F.col("n") + F.when(F.col("i") == 0, F.col("open_before")).otherwise(0)).alias("n_tokens"))
    tail = totals.groupBy("file").agg(F.sum("n_ends").alias("document"), (F.max("up_to") - F.coalesce(F.max("ended"), F.lit(0))).alias("n_tokens"))
    return closed.unionByName(tail.where("n_tokens > 0"))
