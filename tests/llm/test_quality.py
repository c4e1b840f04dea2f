"""Quality measures against plain Python, and the verdict on clean and junk text."""

from __future__ import annotations

import random
import re
from collections import Counter

from revlens.llm.quality import Rule, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_random = random.Random(3)
PROSE = " ".join(_random.choice("the of and in is it".split() if i % 3 else "lamp mug desk oven red small old chair".split()) +
                 _random.choice(["", "", "", ","]) for i in range(120)) + "."


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c", "a a a a a a", "x\ny\nx\n\nx\r\n y", "é ñ 😀😀 #| <b>\x0b$   z",
             PROSE, PROSE + "\n" + PROSE, "w " * 20_000, "one two three four " * 3 + PROSE, "\n".join(["same line"] * 40)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, None)], "doc_id bigint, text string")
    cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in quality_rules(docs).collect():
        assert tuple(row[c] for c in cols) == expected(texts[row["doc_id"]]), row


def test_verdict(spark):
    junk = {2: PROSE.upper(), 3: PROSE.replace(" ", "### "), 4: PROSE.replace(" ", " | "), 5: None}
    docs = spark.createDataFrame([(1, PROSE), *junk.items()], "doc_id bigint, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules(docs).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_own_rules(spark):
    docs = spark.createDataFrame([(1, PROSE)], "doc_id bigint, text string")
    row = quality_rules(docs, [Rule("long", "n_words", "n_lines", high=10)]).first()
    assert row["broken_rules"] == ["long"] and not row["kept"] and not row["base_failed"]
    assert quality_rules(docs, []).first()["kept"]


def test_one_pass_without_user_functions(spark, capsys):
    quality_rules(spark.createDataFrame([(1, PROSE)], "doc_id bigint, text string")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan
