"""Deletion of repeated byte strings, held against a direct search of every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revlens.llm import repeated_bytes
from revlens.llm.repeated_bytes import refined_matches, remove_repeated_bytes


def expected(rows, length):
    first = {}
    for doc, text in rows:
        b = (text or "").encode()
        for i in range(len(b) - length + 1 if doc is not None else 0):
            first[b[i:i + length]] = min(doc, first.get(b[i:i + length], doc))
    out = []
    for doc, text in rows:
        b = (text or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - length + 1 if doc is not None else 0):
            if first[b[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(b), sum(gone), spans, bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def made_up_rows(seed):
    """Random text with planted copies, edits, runs of one character and odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé ") for _ in range(r.randint(1, 7)))
    passage = " ".join(word() for _ in range(30))
    rows = []
    for i in range(40):
        text = " ".join(word() for _ in range(r.randint(0, 60)))
        if i % 3 == 0:
            text = text[:20] + passage[r.randint(0, 9):] + text[20:]
        if i % 7 == 0 and rows:
            copy = rows[r.randrange(len(rows))][1] or ""
            cut = r.randint(0, len(copy))
            text = copy[:cut] + "#" + copy[cut:]
        rows.append((r.randint(0, 30), text))
    rows += [(3, "x" * 200), (9, "x" * 90), (50, None), (51, ""), (None, passage), (12, rows[0][1]), rows[5], rows[5]]
    return rows


@pytest.mark.parametrize("wide", [50_000, 0])
def test_matches_a_search_of_every_window(spark, monkeypatch, wide):
    monkeypatch.setattr(repeated_bytes, "WIDE_BUCKET", wide)
    rows = made_up_rows(wide)
    docs = spark.createDataFrame([(a, b, "kept out", 7) for a, b in rows], "doc_id bigint, text string, part string, block int")
    got = [(r[0], r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_bytes(docs.repartition(3)).collect()]
    assert sorted(got, key=repr) == expected(rows, 50)


def test_passages_that_stand_twice_in_a_later_text(spark):
    """Both copies go, also where only the middle of the repeated block is shared."""
    r = random.Random(3)
    made_up = lambda n: "".join(r.choice("abcdefgh ") for _ in range(n))
    whole, middle = made_up(400), made_up(400)
    block = made_up(60) + middle + made_up(60)
    earlier = [(1, made_up(90) + whole + made_up(90) + middle + made_up(90))]
    later = [(2, made_up(70).join([whole, whole, block, block, ""]))]
    tables = [spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1) for rows in (earlier, later)]
    got = [(*x[:4], bytes(x[4])) for x in remove_repeated_bytes(tables[0].union(tables[1])).collect()]
    assert sorted(got, key=repr) == expected(earlier + later, 50)


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


@pytest.mark.parametrize("length", [5, 8, 13, 50])
def test_bucket_refinement_finds_exactly_the_equal_windows(length):
    r = random.Random(length)
    texts = [bytes(r.choice(b"ab") for _ in range(r.randint(0, 120))) * r.randint(1, 2) for _ in range(12)]
    doc = np.array([r.randint(0, 6) for _ in texts])
    offsets = np.r_[0, np.cumsum([len(t) for t in texts])]
    start, covered = refined_matches(np.frombuffer(b"".join(texts), np.uint8), offsets, doc, length)
    got = set(start[covered].tolist())
    first = {}
    for d, t in zip(doc, texts):
        for i in range(len(t) - length + 1):
            first[t[i:i + length]] = min(d, first.get(t[i:i + length], d))
    assert got == {int(o) + i for o, d, t in zip(offsets, doc, texts) for i in range(len(t) - length + 1)
                   if first[t[i:i + length]] < d}
