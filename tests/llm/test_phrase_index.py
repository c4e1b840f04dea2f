"""Phrase matches against a plain search of every window in every text."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from revlens.llm.phrase_index import contamination, phrase_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def searched(docs, items, width=10):
    cut = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = {}
    for item, text in items:
        words = cut(text)
        for i in range(max(1, len(words) - width + 1)) if words else ():
            windows.setdefault(tuple(words[i:i + width]), set()).add(str(item))
    rows = []
    for doc, text in docs:
        words, hit, found = cut(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (window := tuple(words[i:i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[window]
        rows.append((doc, len(words), len(hit), tuple(sorted(found))))
    return Counter(rows)


def result(docs, items, **options):
    return Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in contamination(docs, items, **options).collect())


def test_odd_texts(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, f"Intro. {passage.upper()}! End"), (2, None), (3, ""), (4, "..."), (5, "one two three four five six seven eight nine x"),
            (6, f"{passage} {passage}"), (7, "ÄRGER Ärger ärger straße"), (7, "other text, same id: short item"), (7, "ÄRGER Ärger ärger straße"),
            (None, passage), (8, "the " * 3000 + "short item"), (9, "a a a a a a a a a a a a a")]
    items = [(10, passage), (9, "short item"), (2, None), (3, " - "), (4, "Ärger straße"), (5, "A a A a a a a a a a a"), (11, passage), (12, "the"), (12, "the")]
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS term", "2 AS doc", "3 AS window")
    found = result(table, spark.createDataFrame(items, "item_id bigint, text string"))
    assert found == searched(docs, items)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables_match_a_plain_search(spark, data_dir, scale):
    docs, items = (spark.read.parquet(f"{data_dir}/{scale}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = lambda df, key: [(r[key], r["text"]) for r in df.select(key, "text").collect()]
    expected = searched(rows(docs, "doc_id"), rows(items, "item_id"))
    assert sum(n for r, n in expected.items() if r[2]) > 0
    assert result(docs, items) == expected


def test_proximity_matches_allow_a_changed_word(spark):
    docs = spark.createDataFrame([(1, "red fox runs over green hills near old quiet town"), (2, "red fox runs swiftly over green hills near old quiet town"),
                                  (3, "town quiet old near hills green over runs fox red")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "red fox runs over green hills near old quiet town")], "item_id string, text string")
    lengths, matches = phrase_matches(docs, items)
    found = {(r["doc_id"], r["exact"]) for r in matches.join(lengths, "doc").collect()}
    assert found == {(1, True), (2, False)}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert result(docs, items.limit(0)) == Counter([(1, 2, 0, ())])
