"""Documents found across block borders, against splitting the whole file."""

from __future__ import annotations

import random

import numpy as np
import pytest

from revlens.llm.separators import count_document_tokens


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_against_splitting_whole_files(spark, size):
    r, rows, want = random.Random(size), [], []
    for name in ("a", "b", "no end", "empty", None):
        ids = [r.choice([9, 9, 1, 2, 3, 4]) for _ in range(200)]
        ids = {"no end": [1] * 50, "empty": []}.get(name, ids)
        lengths, n = [], 0
        for x in ids:
            n += 1
            if x == 9:
                lengths.append(n - 1)
                n = 0
        want += [(name, i, x) for i, x in enumerate(lengths + [n] * (n > 0))]
        rows += [(name, i, np.array(ids[i:i + size], "<u4").tobytes(), "x") for i in range(0, max(1, len(ids)), size)]
    rows.append(("a", 10_000, None, "x"))
    r.shuffle(rows)
    blocks = spark.createDataFrame(rows, "file string, block bigint, ids binary, lengths string")
    got = [tuple(x) for x in count_document_tokens(blocks, end_id=9).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_empty_table(spark):
    assert count_document_tokens(spark.createDataFrame([], "file int, block int, ids binary"), 9).collect() == []
