"""Deletion of repeated line runs, held against a direct comparison of all runs."""

from __future__ import annotations

import random
import re

import pytest

from revlens.llm.line_runs import remove_repeated_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, min_words):
    """Every run with enough words, however long; all but the first place it occurs at are deleted."""
    runs, first = [], {}
    for doc, text in rows:
        full = [(i, x) for i, x in enumerate((text or "").split("\n")) if WORD.search(x)]
        mine = []
        for i in range(len(full) if doc is not None else 0):
            total = 0
            for j in range(i, len(full)):
                total += len(WORD.findall(full[j][1]))
                if total >= min_words:
                    key = tuple(x for _, x in full[i:j + 1])
                    mine.append((i, j, key))
                    first[key] = min(first.get(key, (doc, i)), (doc, i))
        runs.append((full, mine))
    out = []
    for (doc, text), (full, mine) in zip(rows, runs):
        gone = set()
        for i, j, key in mine:
            if first[key] != (doc, i):
                gone |= set(range(i, j + 1))
        kept = [x for k, (_, x) in enumerate(full) if k not in gone]
        out.append((doc, len(full), len(gone), sum(k in gone and k - 1 not in gone for k in gone), kept))
    return sorted(out, key=repr)


def made_up_rows():
    r = random.Random(11)
    line = lambda: " ".join(r.choice("ab cd e fgh é".split()) for _ in range(r.randint(1, 6)))
    shared = [[line() for _ in range(r.randint(1, 9))] for _ in range(4)]
    rows = []
    for i in range(60):
        lines = [line() for _ in range(r.randint(0, 12))]
        for block in r.sample(shared, r.randint(0, 2)):
            k = r.randint(0, len(lines))
            lines[k:k] = ([""] if i % 4 == 0 else []) + block
        rows.append((r.randint(0, 45), "\n".join(lines)))
    return rows + [(2, None), (3, ""), (4, "\n \n"), (None, rows[0][1]), rows[1], rows[1], (99, "a b c\r\n" * 30), (98, "x " * 3000)]


@pytest.mark.parametrize("min_words", [1, 9])
def test_matches_a_comparison_of_all_runs(spark, min_words):
    rows = made_up_rows()
    docs = spark.createDataFrame([(a, b, i, "x") for i, (a, b) in enumerate(rows)], "doc_id bigint, text string, part int, carried string")
    result = remove_repeated_lines(docs.repartition(4), min_words)
    assert result.columns == ["doc_id", "text", "part", "carried", "n_lines", "n_removed", "n_runs"]
    found = result.collect()
    got = [(r["doc_id"], r["n_lines"], r["n_removed"], r["n_runs"], [x for x in (r["text"] or "").split("\n") if WORD.search(x)])
           for r in found]
    assert sorted(got, key=repr) == expected(rows, min_words)
    for r in found:
        if not r["n_removed"]:
            assert r["text"] == rows[r["part"]][1]


def test_short_closing_lines_of_a_repeated_passage_go_too(spark):
    passage = " ".join(f"w{i}" for i in range(60)) + "\n" + " ".join(f"v{i}" for i in range(10))
    docs = spark.createDataFrame([(1, f"one\n{passage}\ntwo"), (2, f"three\n{passage}\nfour")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()} == {1: f"one\n{passage}\ntwo", 2: "three\nfour"}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
