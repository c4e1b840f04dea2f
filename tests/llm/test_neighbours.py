"""Recall and exact distances against a full comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.llm import neighbours
from revlens.llm.neighbours import build_graph, nearest_neighbours, search_graph


def brute_force(ids, vectors, queries, k=10):
    out = {}
    for q in queries:
        far = np.sqrt(((vectors - vectors[ids.index(q)]) ** 2).sum(1))
        out[q] = [(i, s) for s, i in sorted((s, i) for i, s in zip(ids, far) if i != q)[:k]]
    return out


@pytest.mark.parametrize("kind", ["even", "clusters", "line"])
def test_graph_recall(kind):
    r = np.random.default_rng(1)
    points = {"even": r.normal(size=(5000, 32)), "clusters": r.normal(size=(40, 32))[r.integers(0, 40, 5000)] * 9 + r.normal(size=(5000, 32)),
              "line": np.linspace(0, 1, 5000)[:, None] * np.ones(8)}[kind].astype(np.float32)
    queries = points[:100]
    found = search_graph(points, build_graph(points), queries)[:, :10]
    far = ((points[None] - queries[:, None]) ** 2).sum(-1)
    near = np.argsort(far, axis=1, kind="stable")[:, :10]
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found, near)]) > 0.9


def test_against_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 7)
    r = np.random.default_rng(2)
    vectors = r.normal(size=(900, 16)).astype(np.float32).astype(float)
    vectors[300:600] = vectors[0]  # one vector on a third of all rows
    ids = list(range(0, 1800, 2))
    rows = [(i, v.tolist(), 1.0) for i, v in zip(ids, vectors)]
    odd = [(1, None, 0.0), (3, [], 0.0), (5, [0.0] * 16, 0.0), (7, [float("nan")] * 16, 0.0), (9, [None] + [1.0] * 15, 0.0),
           (11, [float("inf")] * 16, 0.0), (None, [1.0] * 16, 0.0), (13, [1.0, 2.0], 0.0), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score double")
    got = {}
    for x in nearest_neighbours(table, table.where("vec_id % 100 = 0 or vec_id < 14")).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
        assert x["rank"] == len(got[x["query_id"]])
    want = brute_force(ids, vectors, [i for i in ids if i % 100 == 0 or i < 14])
    assert set(got) == set(want)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want]
    assert sum(hits) >= 9.5 * len(want)
    assert got[0] == [(i, 0.0) for i in range(600, 620, 2)]
    assert nearest_neighbours(table.limit(0), table.limit(0)).collect() == []


def test_ties_go_to_the_smaller_id(spark):
    """Whole-number vectors, many of them equally far from each query."""
    r = np.random.default_rng(5)
    vectors = np.unique(r.integers(1, 5, size=(400, 4)), axis=0).astype(float)
    r.shuffle(vectors)
    ids = list(range(len(vectors)))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id bigint, embedding array<double>")
    got = {}
    for x in nearest_neighbours(table, table.where("vec_id < 40")).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    want = brute_force(ids, vectors, range(40))
    assert sum(got[q] == want[q] for q in want) >= 38  # the graph may miss a vector, but not by its id


def test_recall_on_stored_embeddings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = [r for r in table.collect() if r["embedding"]]
    want = brute_force([r["vec_id"] for r in rows], np.array([r["embedding"] for r in rows], float), [r["vec_id"] for r in rows if r["vec_id"] % 100 == 0])
    got = {}
    for r in neighbours.neighbours_report(spark, f"{data_dir}/sf0.1").collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 10 for q in want]) > 0.95
