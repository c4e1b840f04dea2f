"""The filter audit against a plain walk through all orders, and the trie against a dictionary."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, strategies as st

from revlens.llm import text_trie
from revlens.llm.filter_audit import audit_filters
from revlens.llm.text_trie import TextTrie, flag_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(text, copy):
    words = WORD.findall(text)
    found = [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search(r"[#$%&*|]", text) is not None, copy]
    return {f for f, fails in zip("ABCDE", found) if fails}


def walked(docs, labels):
    first = {}
    for doc, text, _ in docs:
        first[text or ""] = min(first.get(text or "", float("inf")), float("inf") if doc is None else doc)
    fails = [(lang or "", failures(text or "", (float("inf") if doc is None else doc) > first[text or ""]), labels.get(doc, (0, 0))) for doc, text, lang in docs]
    rows = {}
    for part in {lang for lang, _, _ in fails}:
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = [f for f in fails if f[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                out, left = [f for f in left if letter in f[1]], [f for f in left if letter not in f[1]]
                rows[part, order, step] = [len(left), len(out), sum(letter in f[1] for f in gone), sum(f[0] == part and f[1] == {letter} for f in fails),
                                           sum(f[2][0] == 1 for f in out), sum(f[2][1] == 1 for f in out)]
                gone += out
                shapley[letter] += len(out)
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return rows


def result(docs, labels):
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = audit_filters(docs, labels).collect()
    found = {(r["part"], r["filter_order"], r["step"]): [r[n] for n in names] for r in rows}
    assert len(found) == len(rows)
    return found


def test_made_up_documents(spark):
    long_text = " ".join(f"word{i}" for i in range(120))
    docs = [(1, long_text, "en"), (2, long_text, "en"), (3, long_text, None), (4, None, "de"), (5, "", "en"), (6, "HELLO #1", "en"),
            (7, "a " * 200, "en"), (7, "a " * 200, "en"), (None, long_text, "en"), (None, "only here", "de"), (None, "only here", "de"), (9, long_text.upper(), "")]
    labels = [(1, 1, 0), (2, 1, 0), (6, 0, 1), (7, None, 1), (99, 1, 1)]
    table = spark.createDataFrame(docs, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS part", "2 AS n", "3 AS measured", "4 AS kept")
    found = result(table, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    assert found == walked(docs, {doc: (q, t) for doc, q, t in labels})


def test_tables(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    assert result(docs, labels) == walked(rows, {r["doc_id"]: (r["quality"], r["toxic"]) for r in labels.collect()})


def test_empty_table(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet") for t in ("documents", "labels"))
    assert audit_filters(docs.limit(0), labels).count() == 0


def test_copies_over_many_ranges(spark, monkeypatch):
    """Small ranges: one text in a third of the rows, and many that share a long beginning."""
    monkeypatch.setattr(text_trie, "RANGE_BYTES", 20_000)
    header = "license " * 60
    docs = [(i, "hot text" if i % 3 == 0 else header + str(i % 500) if i % 3 == 1 else f"{i % 400} other") for i in range(1500, 0, -1)]
    found = flag_copies(spark.createDataFrame(docs, "doc_id bigint, text string"), len, ["doc_id"]).collect()
    first = {}
    for doc, text in docs:
        first[text] = min(first.get(text, doc), doc)
    assert Counter((r[0], r["measured"], r["is_copy"]) for r in found) == Counter((doc, len(text), first[text] != doc) for doc, text in docs)


@given(st.lists(st.text("abé", max_size=8)))
def test_trie_holds_each_text_once(texts):
    trie, seen = TextTrie(), {}
    for i, text in enumerate(texts):
        node = trie.end_of(text)
        if node[3] is None:
            assert text not in seen
            node[2], node[3] = i, [i]
            seen[text] = i
        else:
            assert node[2] == seen[text]
    assert {text: node[2] for text, node in trie.ends()} == seen
