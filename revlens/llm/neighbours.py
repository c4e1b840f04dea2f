"""Approximate nearest neighbours: one layered small-world graph for each shard of vectors.

Equal vectors are indexed once, with the smallest ids that carry them. The
distinct vectors are dealt to shards by hash. A shard's graph has layers, each
about a sixteenth of the one below; in every layer a vector links to near ones
in different directions. The graph is stored as flat arrays: the nodes of a
layer and a fixed number of neighbours for each. A search walks down the layers
with a beam of candidates, for many queries at once, and the shards' results
are merged. Reported distances are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.sources.staging import materialize

SHARD_VECTORS = 8192
LINKS = 16
BEAM = 96
QUERY_BLOCK = 20_000


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``; good enough to rank by."""
    return (a * a).sum(-1)[..., None] + (b * b).sum(-1)[..., None, :] - 2 * (a @ np.swapaxes(b, -1, -2))


def _layer_links(points: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of every point within one layer, -1 where there are fewer.

    From the nearest points on, one is taken if it is nearer to the point than to all taken
    before; this keeps links in different directions. Links are then made mutual where a
    place is free.
    """
    n, wide = len(points), min(len(points) - 1, 3 * links)
    out = np.full((n, 2 * links), -1, np.int32)
    if wide < 1:
        return out
    for a in range(0, n, 512):
        block = points[a:a + 512]
        far = _distances(block, points)
        far[np.arange(len(block)), np.arange(a, a + len(block))] = np.inf
        near = np.argpartition(far, wide - 1, axis=1)[:, :wide]
        far = np.take_along_axis(far, near, 1)
        order = np.argsort(far, axis=1, kind="stable")
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        between = _distances(points[near], points[near])
        taken = np.zeros(near.shape, bool)
        for k in range(wide):
            blocked = (taken[:, :k] & (between[:, k, :k] < far[:, k:k + 1])).any(1) if k else np.zeros(len(block), bool)
            taken[:, k] = ~blocked & (taken.sum(1) < links)
        place = np.cumsum(taken, 1) - 1
        rows, cols = np.nonzero(taken)
        out[a + rows, place[rows, cols]] = near[rows, cols]
    source, slot = np.nonzero(out[:, :links] >= 0)
    target = out[source, slot]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    free = links + rank
    fits = free < 2 * links
    out[target[fits], free[fits]] = source[fits]
    return out


def build_graph(points: np.ndarray, links: int = LINKS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from all points up to a few: the nodes, and their neighbours as node places in the layer."""
    height = np.floor(-np.log(np.random.default_rng(7).random(len(points))) / np.log(links)).astype(int)
    layers, nodes = [], np.arange(len(points), dtype=np.int32)
    while True:
        layers.append((nodes, _layer_links(points[nodes], links)))
        above = nodes[height[nodes] >= len(layers)]
        if len(nodes) <= 4 * links or not len(above):
            return layers
        nodes = above


def search_graph(points: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
                 beam: int = BEAM) -> np.ndarray:
    """The ``beam`` nearest points found for each query, nearest first, -1 where there are fewer."""
    found = np.tile(layers[-1][0], (len(queries), 1))  # the top layer is small and looked at whole
    rows = np.arange(len(queries))[:, None]
    place = np.full(len(points), -1, np.int32)
    for nodes, links in reversed(layers):
        place[nodes] = np.arange(len(nodes))
        far = ((points[found] - queries[:, None]) ** 2).sum(-1)
        far[found < 0] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found, far = np.take_along_axis(found, order, 1), np.take_along_axis(far, order, 1)
        seen = np.zeros((len(queries), len(points) + 1), bool)
        seen[rows, found] = True
        seen[:, -1] = True  # the place of -1
        walked = np.zeros(found.shape, bool)
        while True:
            open_far = np.where(walked | ~np.isfinite(far), np.inf, far)
            best = np.argsort(open_far, axis=1)[:, :4]  # a few steps at a time
            if not np.isfinite(np.take_along_axis(open_far, best[:, :1], 1)).any():
                break
            live = np.isfinite(np.take_along_axis(open_far, best, 1))
            walked[np.broadcast_to(rows, best.shape)[live], best[live]] = True
            near = links[place[np.take_along_axis(found, best, 1)]]
            near = np.where(live[:, :, None] & (near >= 0), nodes[near], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows, near]] = -1
            seen[rows, near] = True
            keep = min(near.shape[1], max(1, int((near >= 0).sum(1).max())))
            near = np.take_along_axis(near, np.argsort(near < 0, axis=1, kind="stable")[:, :keep], 1)
            new_far = ((points[near] - queries[:, None]) ** 2).sum(-1)
            new_far[near < 0] = np.inf
            found, far = np.concatenate([found, near], 1), np.concatenate([far, new_far], 1)
            walked = np.concatenate([walked, np.zeros(near.shape, bool)], 1)
            order = np.argsort(far, axis=1, kind="stable")[:, :beam]
            found, far, walked = (np.take_along_axis(x, order, 1) for x in (found, far, walked))
        found = np.where(np.isfinite(far), found, -1)
    return found


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def build_index(vectors: DataFrame, members: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """One row for each shard and vector length: its distinct vectors, their smallest ids and the flat graph arrays.

    ``vectors`` has ``vec_id`` and ``key``, the vector as little-endian doubles.
    """
    # Spark applies the rank limit before the shuffle too, so a vector on a third of all rows moves few of them.
    order = W.partitionBy("key").orderBy("vec_id")
    few = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= members)
    distinct = materialize(few.groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // shard_vectors))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        points = _vectors(group["key"])
        layers = build_graph(points.astype(np.float32))
        return pd.DataFrame([{
            "shard": int(group["shard"].iloc[0]), "width": points.shape[1], "vectors": points.tobytes(),
            "ids": np.concatenate(group["ids"].to_list()).astype("<i8").tobytes(),
            "n_ids": group["ids"].map(len).to_numpy("<i4").tobytes(),
            "nodes": [nodes.tobytes() for nodes, _ in layers], "links": [links.tobytes() for _, links in layers]}])

    dealt = distinct.withColumn("width", (F.octet_length("key") / 8).cast("int")).withColumn(
        "shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))
    return materialize(dealt.groupBy("shard", "width").applyInPandas(
        build, "shard int, width int, vectors binary, ids binary, n_ids binary, nodes array<binary>, links array<binary>"), "vector-index")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, by Euclidean distance.

    Both have ``vec_id`` and ``embedding`` (an array of numbers). Returns ``query_id``, ``rank``,
    ``vec_id`` and ``score`` (the distance); ties go to the smaller id, and rows with the query's
    own id are left out. Vectors that are null, empty, all zero or hold nulls or non-finite numbers
    take no part. Vectors of different length are never compared. Repeated rows of an id count once.
    """
    def usable(table: DataFrame) -> DataFrame:
        e = F.col("embedding").cast("array<double>")
        good = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
        return table.select("vec_id", e.alias("embedding")).where(F.col("vec_id").isNotNull() & good).mapInArrow(_as_key, "vec_id bigint, key binary")

    rows = usable(vectors).distinct()
    index = build_index(rows, members=k + 1)
    asked = materialize(usable(queries).distinct().withColumnRenamed("vec_id", "query_id"), "vector-queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    places = index.select(F.col("shard").alias("to_shard"), F.col("width").alias("to_width"))
    questions = (asked.withColumn("width", (F.octet_length("key") / 8).cast("int")).withColumn("to_block", block)
                 .join(places, F.col("width") == F.col("to_width")))  # every shard of that length answers every query
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def answer(questions: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(questions) and len(shard):
            row = shard.iloc[0]
            exact = np.frombuffer(row["vectors"], "<f8").reshape(-1, row["width"])
            ids, n_ids = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["n_ids"], "<i4")
            first = np.cumsum(n_ids) - n_ids
            layers = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32).reshape(-1, 2 * LINKS))
                      for a, b in zip(row["nodes"], row["links"])]
            points, wanted = exact.astype(np.float32), _vectors(questions["key"])
            for a in range(0, len(wanted), 256):
                some = wanted[a:a + 256]
                found = search_graph(points, layers, some.astype(np.float32))
                score = np.sqrt(((exact[found] - some[:, None]) ** 2).sum(-1))
                score[found < 0] = np.inf
                # All as near as the last one wanted (and the query itself) stay: among them, the smaller ids count.
                enough = np.sort(score, axis=1)[:, min(k, score.shape[1] - 1)]
                score[score > enough[:, None]] = np.inf
                for query, nodes, scores in zip(questions["query_id"].iloc[a:a + 256], found, score):
                    hits = [(s, i) for node, s in zip(nodes, scores) if np.isfinite(s)
                            for i in ids[first[node]:first[node] + n_ids[node]] if i != query]
                    out += [(query, i, s) for s, i in sorted(hits)[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    answers = questions.groupBy("to_shard", "to_width", "to_block").cogroup(copies.groupBy("shard", "width", "block")).applyInPandas(
        answer, "query_id bigint, vec_id bigint, score double")
    # A query id with several vectors keeps the nearest of them for each row found.
    best = answers.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _as_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes, so that equal ones can be grouped; -0.0 becomes 0.0."""
    for batch in batches:
        column = batch.column("embedding")
        values, offsets = column.values.to_numpy(zero_copy_only=False) + 0.0, column.offsets.to_numpy()
        keys = [values[a:b].astype("<f8").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), pa.array(keys, pa.binary())], ["vec_id", "key"])


def neighbours_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors for every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
