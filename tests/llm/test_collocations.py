"""Phrase counts and scores against plain counting of every phrase."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from revlens.llm.collocations import _count_phrases, _count_words, collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs, least):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 6):
                f[lang].update(zip(*(words[i:] for i in range(k))))
    rows = {}
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        inside = {q for p, a in frequent.items() for size in range(2, len(p)) for i in range(len(p) - size + 1) if (q := p[i:i + size]) in frequent and a >= frequent[q]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows[lang, " ".join(p)] = (a, count[p[:k]], count[p[k:]], n[lang], score)
    return rows


def result(docs, least):
    return {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in collocations(docs, least).collect()}


def test_odd_texts(spark):
    docs = [("en", "New York\tcity, new  york city! NEW york"), ("en", "new york city hall opens in new york"), (None, "new york new york"), ("und", "New York"),
            ("fr", None), ("fr", ""), ("fr", " \n,,"), ("de", "straße ÄRGER straße ÄRGER ärger"), ("en", "a b c d e f g " * 400), ("en", "the " * 5000), ("", "x y x y")]
    docs *= 3
    table = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS n", "3 AS chunk")
    assert result(table, 3) == counted(docs, 3)


@pytest.mark.parametrize("scale, least", [("sf0.001", 5), ("odd", 8), ("sf0.01", 100)])
def test_tables_match_plain_counts(spark, data_dir, scale, least):
    docs = spark.read.parquet(f"{data_dir}/{scale}/documents.parquet")
    expected = counted([(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()], least)
    assert expected
    assert result(docs, least) == expected


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_memory_does_not_grow_with_the_batch():
    chunk = " ".join(f"word{i}" for i in range(36))
    every = np.full(1 << 23, 255, np.uint8)  # a bitmap that holds all phrases

    def peak(n_chunks, count):
        batch = pa.RecordBatch.from_pydict({"lang": ["en"] * n_chunks, "chunk": [chunk] * n_chunks, "own": [32] * n_chunks, "times": [1] * n_chunks})
        tracemalloc.start()
        found = sum(sum(b.column("f").to_pylist()) for b in count(iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == 32 * n_chunks
        return most

    for count in (_count_words, lambda batches: _count_phrases(batches, 3, every)):
        peak(5_000, count)  # tables that are kept for later batches
        assert peak(40_000, count) < 1.5 * peak(5_000, count)
