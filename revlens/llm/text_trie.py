"""Texts that repeat an earlier document's, found in compressed tries over ranges of texts.

Texts are dealt out in ranges of their first characters. Each task puts whole texts into a
radix trie: a node holds the characters that its texts share, and the smallest id ends at the
last node of each text. A document repeats another if its text's last node has a smaller id.

Ranges adapt to the texts. Borders fall where equally many texts lie between them, and where
one beginning fills several ranges, its texts are spread by a salt. What such a border cuts apart meets
again: each task passes on one row for each text at its two borders, and the next round deals those
out by beginnings eight times as long. So a text copied into a third of all documents is one row for each
task after the first round, and texts that share a long licence header are told apart further back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.staging import materialize

RANGE_BYTES = 24 << 20
PREFIX = 32


class TextTrie:
    """A radix trie of whole texts; each text's last node keeps the smallest id and the rows with that id."""

    __slots__ = ("root",)

    def __init__(self):
        self.root = ["", {}, None, None]  # label, children by first character, smallest id, its rows

    def end_of(self, text: str) -> list:
        """The node at which ``text`` ends, made if need be."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = child = [text[at:], {}, None, None]
                return child
            label = child[0]
            if not text.startswith(label, at):
                shared = _shared(label, text, at)
                upper = [label[:shared], {label[shared]: child}, None, None]
                child[0] = label[shared:]
                node[1][text[at]] = child = upper
                label = upper[0]
            node, at = child, at + len(label)
        return node

    def ends(self) -> Iterator[tuple[str, list]]:
        """Every text with its last node, in no particular order."""
        waiting = [("", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node[0]
            if node[3] is not None:
                yield text, node
            waiting += [(text, child) for child in node[1].values()]


def _shared(label: str, text: str, at: int) -> int:
    """How many first characters of ``label`` stand in ``text`` from ``at``; fewer than all."""
    low, high = 0, len(label) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def flag_copies(docs: DataFrame, measure: Callable[[str], int], keep: list[str]) -> DataFrame:
    """Rows of ``doc_id``, ``keep``, ``measured`` and ``is_copy``, with ``n`` equal rows as one.

    ``measure`` is called once for each row's text and its number returned beside the flag. A row is a copy if its whole
    text is that of a smaller ``doc_id``. A null text equals an empty one; a null ``doc_id`` counts as larger than
    all others. Rows that share the smallest id are not copies of each other.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.lit(-1).alias("measured"), F.lit(1).cast("bigint").alias("n"))
    schema = f"doc_id bigint, text string, kept {rows.schema['kept'].dataType.simpleString()}, measured int, n bigint, is_copy boolean"
    done, length = None, PREFIX
    while True:
        size = rows.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
        ranges = math.ceil(size / RANGE_BYTES)
        dealt = rows.repartition(1) if ranges < 2 else rows.repartitionByRange(ranges, F.substring("text", 1, length), F.xxhash64("doc_id"))
        found = materialize(dealt.mapInArrow(_flagged(measure, length, last=ranges < 2), schema), "text-ranges")
        settled = found.where("is_copy is not null").drop("text")
        done = settled if done is None else done.unionByName(settled)
        if ranges < 2:
            return done.select("doc_id", "kept.*", "measured", "is_copy", "n")
        rows, length = found.where("is_copy is null").drop("is_copy"), length * 8


def _flagged(measure: Callable[[str], int], length: int, last: bool):
    """Put one range's rows into a trie; rows at the range's borders keep their text and stay open, unless it is the ``last``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, schema, out, low, high = TextTrie(), None, [], None, None

        def packed(some: list[tuple]) -> pa.RecordBatch:
            fields = [*schema, pa.field("is_copy", pa.bool_())]
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*some), fields)], schema=pa.schema(fields))

        for batch in batches:
            schema = batch.schema
            for doc, text, kept, measured, n in zip(*(c.to_pylist() for c in batch.columns)):
                if measured < 0:
                    measured = measure(text)
                begins = text[:length]
                low, high = begins if low is None or begins < low else low, begins if high is None or begins > high else high
                node, order = trie.end_of(text), math.inf if doc is None else doc
                if node[3] is None or order < node[2]:
                    out += [(d, None, k, m, c, True) for d, k, m, c in node[3] or ()]
                    node[2], node[3] = order, [(doc, kept, measured, n)]
                elif order > node[2]:
                    out.append((doc, None, kept, measured, n, True))
                else:
                    node[3] = _merged([*node[3], (doc, kept, measured, n)])
            if len(out) > 5000:
                yield packed(out)
                out = []
        for text, node in trie.ends():
            open_border = not last and text[:length] in (low, high)
            out += [(d, text if open_border else None, k, m, n, None if open_border else False) for d, k, m, n in node[3]]
            if len(out) > 5000 or open_border and len(text) > 1 << 20:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    return run


def _merged(rows: list[tuple]) -> list[tuple]:
    """Equal rows as one, with their number."""
    found: dict[str, tuple] = {}
    for doc, kept, measured, n in rows:
        name = repr((kept, measured))
        found[name] = (doc, kept, measured, n + (found[name][3] if name in found else 0))
    return list(found.values())
