"""Delete later copies of repeated runs of lines.

The lines that hold a word form a sequence of line identifiers for each text.
Prefix doubling ranks its suffixes: the rank by 2n lines is made from the ranks
by n lines at a line and n lines on. Ranks only have to tell different runs
apart, so they are hashes of content, and every task computes the same ranks
without an exchange. The shortest runs of ``min_words`` words that start or end
at each line are then ranked, sorted into the part of the suffix array that
their rank belongs to, and compared with their neighbours: an interval of equal
ranks is a run of lines that occurs at each of its positions. All but the first
are deleted. Overlapping runs join, and any longer repeated run is covered by the
short ones that start in it and the one that ends with it, so maximal runs go as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.arrays import RollingHash, U, deal, gather, mix, pieces, slices, text_bytes, words
from revlens.llm.beside import block_count, partitions, texts_beside_notes

_RUNS = {"rank": "u8", "doc": "i8", "line": "i4", "lines": "i4"}
_COPIES = {"doc": "i8", "line": "i4", "lines": "i4", "rank": "u8"}


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (with the line break), document and word count of every line of the joined texts."""
    breaks = np.flatnonzero(data == 0x0A) + 1
    start = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)]])
    end = np.append(start[1:], len(data))[:len(start)]
    word_start, _, _ = words(data, offsets)
    count = np.diff(np.searchsorted(word_start, np.append(start, len(data)))) if len(start) else np.zeros(0, np.int64)
    return start, end, np.searchsorted(offsets, start, "right") - 1, count


def ranked_runs(data: np.ndarray, offsets: np.ndarray, min_words: int) -> dict[str, np.ndarray]:
    """For each line with a word: the ranks of the shortest runs with ``min_words`` words that start and end here.

    ``line`` is the run's first place among the text's lines with words, ``lines`` its length in such
    lines. Each run comes once; where the text has too few words on that side, there is none.
    """
    start, end, doc, count = _lines(data, offsets)
    keep = count > 0
    start, end, doc, count = start[keep], end[keep], doc[keep], count[keep]
    end = end - ((end > start) & (data[end - 1] == 0x0A)) if len(end) else end
    n = len(start)
    first = np.searchsorted(doc, doc)
    total = np.r_[0, np.cumsum(count)]
    lines = np.searchsorted(total, total[:-1] + min_words) - np.arange(n)
    last = np.arange(n) + lines - 1
    whole = (last < n) & (doc[np.minimum(last, n - 1)] == doc) if n else np.zeros(0, bool)
    # The run that ends at a line starts as late as its words allow; many are also the shortest from their start.
    back = np.searchsorted(total[:-1], total[1:] - min_words, "right") - 1
    ends = np.flatnonzero((back >= 0) & (doc[back] == doc) & (last[back] != np.arange(n))) if n else np.zeros(0, np.int64)
    at, lines = np.r_[np.flatnonzero(whole), back[ends]], np.r_[lines[whole], ends - back[ends] + 1]
    rank, out, span = RollingHash(data).of(start, end), np.zeros(len(at), U), 1
    while True:
        # A run of up to 2 * span lines is covered by the ranks at its start and at span lines before its end.
        here = np.flatnonzero((lines >= span) & (lines < 2 * span))
        out[here] = mix(rank[at[here]] * U(3) + rank[at[here] + lines[here] - span] + lines[here].astype(U))
        if not (lines >= 2 * span).any():
            break
        doubled = rank.copy()
        doubled[:n - span] = mix(rank[:n - span] * U(5) + rank[span:])
        rank, span = doubled, 2 * span
    return {"rank": out, "doc": doc[at], "line": (at - first[at]).astype(np.int32), "lines": lines.astype(np.int32)}


def _later_copies(found: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sort runs by rank and place; split them into later copies and the first of each interval."""
    order = np.lexsort((found["line"], found["doc"], found["rank"]))
    rank, doc, line = (found[k][order] for k in ("rank", "doc", "line"))
    opens = np.r_[np.ones(min(1, len(rank)), bool), rank[1:] != rank[:-1]]
    head = np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(rank) else np.zeros(0, np.int64)
    later = (doc != doc[head]) | (line != line[head])
    return order[later], order[opens]


def _batch_rows(rows: Iterator[dict], first: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(first, pa.int32()), *((n, pa.binary()) for n in names)])
    rows = [{first: row.pop("part")} | row for row in rows]
    for i in range(0, len(rows), 500):
        yield pa.RecordBatch.from_pylist(rows[i:i + 500], schema)


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete runs of lines with ``min_words`` words or more that occur earlier in the table.

    Earlier means a smaller ``doc_id``, or the same text further up. Returns the rows of ``docs`` with
    ``text`` shortened, and with ``n_lines`` (lines with a word), ``n_removed`` and ``n_runs`` (maximal
    deleted runs). Lines without a word neither count nor part a run; those inside a deleted run go too.

    A null text stays null and has no lines. A row with a null ``doc_id`` stays whole and lends
    nothing. Fully repeated rows are one document and leave each other alone. Columns of ``docs``
    named like the new ones are replaced; all others are carried through.
    """
    spark = docs.sparkSession
    parts, blocks = partitions(spark), block_count(spark)
    docs = docs.drop("n_lines", "n_removed", "n_runs").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    kinds = [f"copy_{n}" for n in _COPIES]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for i, j in slices(offsets):
                some = ranked_runs(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], min_words)
                found.append(some | {"doc": ids[some["doc"] + i]})
            if not found:
                continue
            found = {k: np.concatenate([x[k] for x in found]) for k in _RUNS}
            later, first = _later_copies(found)
            copies = {f"copy_{k}": found[k][later] for k in _COPIES}
            yield from _batch_rows(deal(np.mod(copies["copy_doc"], blocks) % parts, copies), "part", [*_RUNS, *kinds])
            yield from _batch_rows(deal((found["rank"][first] % U(parts)).astype(np.int64),
                                        {k: v[first] for k, v in found.items()}), "part", [*_RUNS, *kinds])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        copies = gather(iter(batches), {f"copy_{k}": t for k, t in _COPIES.items()})
        copies = {k: copies[f"copy_{k}"] for k in _COPIES}
        yield from _batch_rows(deal(np.mod(copies["doc"], blocks), copies), "block", list(_COPIES))
        found = gather(iter(batches), _RUNS)
        later, _ = _later_copies(found)
        copies = {k: found[k][later] for k in _COPIES}
        yield from _batch_rows(deal(np.mod(copies["doc"], blocks), copies), "block", list(_COPIES))

    packed = lambda names: ", ".join(f"{n} binary" for n in names)
    notes = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
             .mapInArrow(find, f"part int, {packed([*_RUNS, *kinds])}").repartition(parts, "part")
             .mapInArrow(compare, f"block int, {packed(_COPIES)}"))

    def cut(notes: dict[str, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        column = batch.column("doc_id")
        ids = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        known = np.asarray(column.is_valid())
        low = np.where(known, np.searchsorted(notes["doc"], ids, "left"), 0)
        high = np.where(known, np.searchsorted(notes["doc"], ids, "right"), 0)
        texts, counts = [], []
        for i, text in enumerate(batch.column("text").to_pylist()):
            data = np.frombuffer((text or "").encode(), np.uint8)
            offsets = np.array([0, len(data)])
            start, end, _, count = _lines(data, offsets)
            at = np.flatnonzero(count > 0)
            gone = np.zeros(len(at) + 1, np.int64)
            if high[i] > low[i]:
                mine = ranked_runs(data, offsets, min_words)
                ranks = dict(zip(zip(mine["line"].tolist(), mine["lines"].tolist()), mine["rank"].tolist()))
                # A repeated doc_id may carry another text: a note holds only where its run stands.
                for k in range(low[i], high[i]):
                    line, lines = int(notes["line"][k]), int(notes["lines"][k])
                    if ranks.get((line, lines)) == int(notes["rank"][k]):
                        gone[line] += 1
                        gone[line + lines] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            runs = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
            counts.append((len(at), int(gone.sum()), runs))
            if runs:
                keep = np.ones(len(start), bool)
                keep[at[gone]] = False
                for a, b in zip(at[:-1][gone[:-1] & gone[1:]], at[1:][gone[:-1] & gone[1:]]):
                    keep[a:b] = False
                data = b"".join(data[start[k]:end[k]].tobytes() for k in np.flatnonzero(keep))
                text = (data[:-1] if data.endswith(b"\n") and not text.endswith("\n") else data).decode()
            texts.append(text)
        columns = [pa.array(texts, pa.string()), *(pa.array([c[k] for c in counts], pa.int64()) for k in range(3))]
        yield pa.RecordBatch.from_arrays([batch.column("carried"), *columns], ["carried", "text", "n_lines", "n_removed", "n_runs"])

    out = texts_beside_notes(docs, notes, _COPIES, cut, "text string, n_lines bigint, n_removed bigint, n_runs bigint")
    carried = [F.col("text") if c == "text" else F.col(f"carried.`{c}`") for c in docs.columns]
    return out.select(*carried, "n_lines", "n_removed", "n_runs")


def repeated_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its later copies of repeated line runs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "n_runs", "text")
