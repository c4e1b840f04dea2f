"""Similarity groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from revlens.llm import shingle_join
from revlens.llm.components import connected_components
from revlens.llm.shingle_join import _sketches, may_be_similar, similar, similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(d, shingles(t)) for d, t in rows]
    parent = {d: d for d, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if a is not None and b is not None and x and 100 * len(x & y) >= 80 * len(x | y):
                p, q = sorted((find(a), find(b)))
                parent[q] = p
    return sorted(((d, len(s), None if d is None else find(d)) for d, s in sets), key=repr)


def made_up_rows(seed, families=8):
    """Random texts, families of edited copies, short texts and shared passages."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdEé") for _ in range(3))
    passage = [word() for _ in range(25)]
    rows = []
    for _ in range(families):
        base = [word() for _ in range(r.choice([3, 6, 9, 12, 30, 80]))]
        for _ in range(r.randint(1, 12)):
            text = list(base)
            for _ in range(r.randint(0, 3)):
                text[r.randrange(len(text))] = word()
            if r.random() < 0.4:
                text = text[:len(text) // 2] + passage + text[len(text) // 2:]
            rows.append(" ".join(text))
    r.shuffle(rows)
    rows = [(5 * i, t) for i, t in enumerate(rows)]
    return rows + [(1, None), (2, ""), (3, " \n"), (4, "Same  words"), (6, "same words"), (None, rows[0][1]), rows[1], (rows[2][0], rows[3][1])]


@pytest.mark.parametrize(("seed", "frequent", "block"), [(1, 64, 1024), (2, 2, 1024), (3, 0, 5), (4, 4, 3)])
def test_matches_a_comparison_of_all_pairs(spark, monkeypatch, seed, frequent, block):
    monkeypatch.setattr(shingle_join, "FREQUENT", frequent)
    monkeypatch.setattr(shingle_join, "FAMILY_BLOCK", block)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(a, b, 0, 0) for a, b in rows], "doc_id bigint, text string, node int, a int")
    assert sorted(map(tuple, similar_documents(docs.repartition(3)).collect()), key=repr) == expected(rows)


def test_sketches_lose_no_similar_pair():
    r = np.random.default_rng(5)
    for n in (1, 5, 63, 64, 70, 129, 500):
        a = r.integers(1, 1 << 63, n).astype(np.uint64)
        for cut in range(0, n // 5 + 1):
            b = a[cut:]
            tokens, doc, size = np.concatenate([a, b]), np.repeat([0, 1], [n, len(b)]), np.array([n, len(b)])
            assert may_be_similar(*_sketches(np.array([4, 7]), size, doc, tokens)) or not similar(len(b), n, len(b))
    a, b = r.integers(1, 1 << 63, (2, 500)).astype(np.uint64)
    assert not may_be_similar(*_sketches(np.array([4, 7]), np.array([500, 500]), np.repeat([0, 1], 500), np.concatenate([a, b])))


def test_components(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, 3), (100, 4), (4, 7), (9, 9), (3, 100)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 10 for i in range(11, 61)} | {100: 3, 4: 3, 7: 3}


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
