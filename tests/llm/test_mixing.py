"""The mix against the budget worked out by repeated resharing in plain Python."""

from __future__ import annotations

import random

import pytest

from revlens.llm.mixing import mix_sources


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), 1.5 * sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= 2 * sizes[s]}
        if not over:
            target |= share
            break
        for s in over:
            target[s] = 2.0 * sizes[s]
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


def made_up_docs(n=3000):
    r = random.Random(5)
    sources = ["a", "B", "é", "z", "", None, "only blank"]
    rows = []
    for i in range(n):
        s = "B" if i % 3 == 0 else r.choice(sources[:-1])
        rows.append((i, "w " * r.randint(0, 40), s, 1))
    rows += [(n, "long " * 5000, "z", 1), (n + 1, None, "a", 1), (n + 2, " ", "only blank", 1)] + [rows[0], rows[0]]
    rows += [(None, "no id here", "a", 1)]
    return rows


def test_each_source_meets_its_target(spark):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for r in got:
        assert r["size"] == len((r["text"] or "").split()) and 0 <= r["taken"] <= 2 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    want = expected_targets(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 2, s
    again = mix_sources(docs.repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, got))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(docs).collect() == []
