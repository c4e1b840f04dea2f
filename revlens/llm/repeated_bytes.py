"""Remove byte strings that an earlier document already holds (exact substring deduplication).

A byte goes if a string of ``length`` bytes covers it that also starts in a
document with a smaller ``doc_id``. The method is suffix sorting by bucket
refinement, cut down so that only shared text is ever sorted:

1. *Initial buckets.* Every window of ``length`` bytes belongs to the bucket of
   its smallest ``q``-gram hash. Equal windows share a bucket, and neighbouring
   windows mostly do too, so a text becomes one short run of windows for about
   17 bytes. A run is known by its bucket and the hash of its whole string.
2. *Settling equal runs.* A run that also occurs in a smaller document is
   covered whole. Each batch settles its own repeats and asks about a run only
   for the smallest document that holds it, at every place where it stands there,
   so a passage in a third of all documents sends one document's records for each batch.
3. *Refining shared buckets.* Buckets that hold different runs of several
   documents fetch those strings. All offsets are bucketed by 8 bytes, then
   refined by the bucket identifiers of later offsets: 16, 32 and so on up to
   ``length``. Each refinement uses the identifiers of the one before, and
   offsets alone in their bucket drop out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.arrays import RollingHash, U, deal, gather, pieces, slices, text_bytes
from revlens.llm.beside import block_count, partitions, texts_beside_notes
from revlens.sources.staging import materialize

GRAM = 20
#: A bucket with more places of runs than this is dealt out window by window.
WIDE_BUCKET = 50_000
#: Strings of one partition are refined in so many rounds, each over its own buckets.
ROUNDS = 16
_RUNS = {"bucket": "u8", "run": "u8", "doc": "i8", "at": "i8", "size": "i4"}
_SPANS = {"doc": "i8", "at": "i8", "size": "i4", "run": "u8"}
_ASKS = {"ask_doc": "i8", "ask_at": "i8", "ask_size": "i4", "ask_run": "u8", "ask_bucket": "u8", "ask_wide": "u1"}


def _packed(names) -> str:
    return ", ".join(f"{n} binary" for n in names)


def _rows(rows: list[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(rows), 500):
        yield pa.RecordBatch.from_pylist(rows[i:i + 500], schema)


def _arrow(first: str, *names: str) -> pa.Schema:
    return pa.schema([(first, pa.int32()), *((n, pa.binary()) for n in names)])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of windows with one bucket: bucket, hash of the run's string, document, start, number of windows."""
    gram = min(GRAM, length)
    if len(data) < length:
        return {k: np.zeros(0, t) for k, t in _RUNS.items()}
    rolling = RollingHash(data)
    low, width, span = rolling.every(gram), length - gram + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:len(low) - (width - span)], low[width - span:])
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = doc[:len(low)] == doc[length - 1:length - 1 + len(low)]
    change = np.ones(len(low), bool)
    change[1:] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1]) | (doc[1:len(low)] != doc[:len(low) - 1])
    start = np.flatnonzero(change)
    size = np.diff(np.append(start, len(low)))
    keep = whole[start]
    start, size = start[keep], size[keep]
    return {"bucket": low[start], "run": rolling.of(start, start + size + length - 1), "doc": doc[start],
            "at": start - offsets[doc[start]], "size": size.astype(np.int32)}


def later_of_equal(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which rows have an equal key in a smaller document; the others are all rows of each key's smallest document."""
    if not len(key):
        return np.zeros(0, bool)
    order = np.lexsort((doc, key))
    k, d = key[order], doc[order]
    first = np.r_[True, k[1:] != k[:-1]]
    smallest = d[first][np.cumsum(first) - 1]
    later = np.zeros(len(key), bool)
    later[order] = d > smallest
    return later


def _distinct_places(runs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Each place of a run once; fully repeated rows name the same places."""
    order = np.lexsort((runs["at"], runs["doc"], runs["run"]))
    runs = {k: v[order] for k, v in runs.items()}
    new = np.ones(len(order), bool)
    new[1:] = np.any([runs[k][1:] != runs[k][:-1] for k in ("run", "doc", "at")], axis=0)
    return {k: v[new] for k, v in runs.items()}


def refined_matches(data: np.ndarray, offsets: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts of the joined strings, and whether an equal window lies in a smaller document.

    ``doc`` has the document of each string. Exact: buckets start from the bytes themselves.
    """
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    left = offsets[1:][owner] - np.arange(len(data))  # bytes from here to the string's end
    depth = min(8, length)
    name = np.zeros(len(data), U)
    for i in range(depth):
        name[:len(data) - i] |= data[i:].astype(U) << U(8 * i)
    live = np.flatnonzero(left >= depth)
    bucket = np.zeros(len(data), np.int64)

    def assign(keys: np.ndarray) -> np.ndarray:
        """Give the live offsets their new buckets; keep those that several documents share."""
        _, ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        bucket[live] = ids + 1
        return counts[ids] > 1

    shared = assign(name[live])
    while depth < length:
        deeper = min(2 * depth, length)
        # An offset alone in its bucket stays alone however long the string; its later bucket 0 matches nothing shared.
        before = bucket.copy()
        before[live[~shared]] = 0
        live = live[shared & (left[live] >= deeper)]
        later = before[live + deeper - depth]
        live, later = live[later > 0], later[later > 0]
        keys = (before[live].astype(U) << U(32)) | later.astype(U)
        bucket[:] = 0
        shared = assign(keys)
        depth = deeper
    start = live
    return start, later_of_equal(bucket[start], doc[owner[start]])


def _joined(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of all ranges [start, start + size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _find_runs(length: int, parts: int, blocks: int):
    """Texts to runs: repeats within the batch are settled here, all other places are asked about."""
    schema = _arrow("part", *_RUNS, *(f"span_{n}" for n in _SPANS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            data, offsets = text_bytes(batch.column("text"))
            found = []
            for i, j in slices(offsets):
                runs = window_runs(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], length)
                found.append(runs | {"doc": ids[runs["doc"] + i]})
            if not found:
                continue
            runs = {k: np.concatenate([x[k] for x in found]).astype(t) for k, t in _RUNS.items()}
            later = later_of_equal(runs["run"], runs["doc"])
            spans = {f"span_{k}": runs[k][later] for k in _SPANS}
            rows = list(deal(np.mod(spans["span_doc"], blocks) % parts, spans))
            rows += deal((runs["bucket"][~later] % U(parts)).astype(np.int64), {k: v[~later] for k, v in runs.items()})
            yield from _rows(rows, schema)

    return run


def _settle_runs(blocks: int):
    """Runs of one part: covered ones become spans, unclear ones are asked for their text."""
    schema = _arrow("block", *_SPANS, *_ASKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, settled = [], []
        for batch in batches:
            asked.append(batch.select(list(_RUNS)))
            settled.append(batch.select([f"span_{n}" for n in _SPANS]))
        spans = gather(iter(settled), {f"span_{n}": t for n, t in _SPANS.items()})
        spans = {n: spans[f"span_{n}"] for n in _SPANS}
        yield from _rows([{"block": x.pop("part")} | x for x in deal(np.mod(spans["doc"], blocks), spans)], schema)
        runs = _distinct_places(gather(iter(asked), _RUNS))
        later = later_of_equal(runs["run"], runs["doc"])
        spans = {n: runs[n][later] for n in _SPANS}
        yield from _rows([{"block": x.pop("part")} | x for x in deal(np.mod(spans["doc"], blocks), spans)], schema)
        runs = {k: v[~later] for k, v in runs.items()}
        _, ids, counts = np.unique(runs["bucket"], return_inverse=True, return_counts=True)
        low, high = np.full(len(counts), np.iinfo(np.int64).max), np.full(len(counts), np.iinfo(np.int64).min)
        np.minimum.at(low, ids, runs["doc"])
        np.maximum.at(high, ids, runs["doc"])
        open_ = (low < high)[ids]
        asks = {f"ask_{n}": runs[n][open_] for n in ("doc", "at", "size", "run", "bucket")}
        asks["ask_wide"] = (counts[ids][open_] > WIDE_BUCKET).astype(np.uint8)
        yield from _rows([{"block": x.pop("part")} | x for x in deal(np.mod(asks["ask_doc"], blocks), asks)], schema)

    return run


def _matching(notes: dict[str, np.ndarray], ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, length: int,
              prefix: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The notes that hold for these texts: index of the note, start within ``data``.

    A repeated ``doc_id`` may carry different texts, so a note holds only where its string stands.
    """
    doc, at, size = notes[prefix + "doc"], notes[prefix + "at"], notes[prefix + "size"]
    a, b = np.searchsorted(doc, ids, "left"), np.searchsorted(doc, ids, "right")
    index = _joined(a, b - a)
    start = np.repeat(offsets[:-1], b - a) + at[index]
    fits = start + size[index] + length - 1 <= np.repeat(offsets[1:], b - a)
    index, start = index[fits], start[fits]
    if not len(index):
        return index, start
    same = RollingHash(data).of(start, start + size[index] + length - 1) == notes[prefix + "run"][index]
    return index[same], start[same]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column("doc_id")
    known = np.asarray(ids.is_valid())
    ids = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    data, offsets = text_bytes(batch.column("text"))
    for i, j in slices(offsets):
        yield i, j, ids[i:j], known[i:j], data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]


def _fetch_strings(length: int, parts: int):
    """Cut the asked strings out of the texts and deal them by bucket; windows of wide buckets go by content."""
    schema = _arrow("part", "doc", "at", "bytes_in", "data")

    def each(notes: dict[str, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for _, _, ids, known, data, offsets in _texts(batch):
            index, start = _matching(notes, ids, data, offsets, length, "ask_")
            if not len(index):
                continue
            doc, at, size = (notes[f"ask_{n}"][index] for n in ("doc", "at", "size"))
            part = (notes["ask_bucket"][index] % U(parts)).astype(np.int64)
            wide = notes["ask_wide"][index] > 0
            if wide.any():
                n = np.where(wide, size, 1)
                step = _joined(np.zeros(len(n), np.int64), n)
                doc, at, start, part = (np.repeat(x, n) for x in (doc, at, start, part))
                size, wide = np.repeat(np.where(wide, 1, size), n), np.repeat(wide, n)
                start, at = start + step, at + step
                part[wide] = (RollingHash(data).of(start[wide], start[wide] + length) % U(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            doc, at, start, part, size = (x[order] for x in (doc, at, start, part, size))
            edges = np.append(np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                sizes = size[a:b].astype(np.int64) + length - 1
                rows.append({"part": int(part[a]), "doc": doc[a:b].astype("i8").tobytes(), "at": at[a:b].astype("i8").tobytes(),
                             "bytes_in": sizes.astype("i8").tobytes(), "data": data[_joined(start[a:b], sizes)].tobytes()})
        yield from _rows(rows, schema)

    return each


def _refine(length: int, blocks: int):
    """Find the covered windows among the strings of one part's buckets."""
    schema = _arrow("block", *_SPANS)

    def one_round(rows: list[tuple[bytes, ...]]) -> Iterator[pa.RecordBatch]:
        doc, at, sizes = (np.frombuffer(b"".join(r[k] for r in rows), "i8") for k in range(3))
        data = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        offsets = np.r_[0, np.cumsum(sizes)]
        start, covered = refined_matches(data, offsets, doc, length)
        start = start[covered]
        if not len(start):
            return
        owner = np.searchsorted(offsets, start, "right") - 1
        first = np.flatnonzero(np.r_[True, (start[1:] != start[:-1] + 1) | (owner[1:] != owner[:-1])])
        size = np.diff(np.append(first, len(start)))
        start, owner = start[first], owner[first]
        spans = {"doc": doc[owner], "at": at[owner] + start - offsets[owner], "size": size.astype(np.int32),
                 "run": RollingHash(data).of(start, start + size + length - 1)}
        yield from _rows([{"block": x.pop("part")} | x for x in deal(np.mod(spans["doc"], blocks), spans)], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds: dict[int, list[tuple[bytes, ...]]] = {}
        for batch in batches:
            for part, *row in zip(*(batch.column(n).to_pylist() for n in ("part", "doc", "at", "bytes_in", "data"))):
                rounds.setdefault(part, []).append(tuple(row))
        while rounds:
            yield from one_round(rounds.popitem()[1])

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Delete from every text what a string of ``length`` bytes shares with a smaller ``doc_id``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row
    for each row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the remaining bytes (deletion may split a character, so they are binary).

    A null text counts as empty. Rows with a null ``doc_id`` are returned whole and lend nothing.
    Rows that share a ``doc_id`` never cause deletion in each other. Texts shorter than ``length``
    stay. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts, blocks = partitions(spark), block_count(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.mapInArrow(_find_runs(length, parts, blocks),
                            f"part int, {_packed(_RUNS)}, {_packed(f'span_{n}' for n in _SPANS)}")
    notes = materialize(found.repartition(parts, "part").mapInArrow(
        _settle_runs(blocks), f"block int, {_packed(_SPANS)}, {_packed(_ASKS)}"), "repeated-bytes-runs")
    strings = texts_beside_notes(docs, notes.where("ask_doc is not null"), _ASKS, _fetch_strings(length, parts * ROUNDS),
                                 "part int, doc binary, at binary, bytes_in binary, data binary", carry=False)
    refined = materialize(strings.repartition(parts, "part").mapInArrow(
        _refine(length, blocks), f"block int, {_packed(_SPANS)}"), "repeated-bytes-refined")
    spans = notes.where("doc is not null").select("block", *_SPANS).unionByName(refined)

    def cut(notes: dict[str, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for i, j, ids, known, data, offsets in _texts(batch):
            index, start = _matching(notes, ids, data, offsets, length)
            end = start + notes["size"][index] + length - 1
            keep = known[np.searchsorted(offsets, start, "right") - 1] if len(start) else np.zeros(0, bool)
            depth = np.bincount(start[keep], minlength=len(data) + 1) - np.bincount(end[keep], minlength=len(data) + 1)
            gone = np.cumsum(depth)[:len(data)] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            opens[edges] = gone[edges]
            total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][offsets])
            removed = total(gone)
            sizes = np.diff(offsets)
            kept_offsets = np.r_[0, np.cumsum(sizes - removed)].astype(np.int64)
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                None, pa.py_buffer(kept_offsets.tobytes()), pa.py_buffer(data[~gone].tobytes())]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("carried").slice(i, j - i), pa.array(sizes), pa.array(removed), pa.array(total(opens)), kept],
                ["carried", "n_bytes", "n_removed", "n_spans", "kept"])

    out = texts_beside_notes(docs, spans, _SPANS, cut, "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return out.select("carried.doc_id", "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes_report(spark, folder: str) -> DataFrame:
    """What deletion of repeated 50-byte strings leaves of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                              F.sha2("kept", 256).alias("kept_sha256"))
