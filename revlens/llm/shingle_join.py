"""Link documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Two similar sets share a token within the first fifth of both, in any one order of
all tokens (the prefix filter). The order used here is rare tokens first:

1. *Token classes.* All tokens are counted. Those of more than ``FREQUENT`` texts
   (passages and boilerplate) form the frequent class and come last in the order.
2. *Single tokens.* Prefixes of rare tokens are indexed token by token. Texts that
   meet at their first common token, and whose sizes and places still allow the
   similarity, are pairs to verify.
3. *Token combinations.* Where a prefix reaches the frequent class, it is extended
   to all frequent tokens of the text, and three in a row are indexed together: sets
   this similar cannot differ between every three. Sets of up to eight tokens are
   indexed whole and with each token left out. Texts that meet form families.
4. *Verification* first compares parity sketches, about one bit for each token: sets that
   differ in d tokens differ in d bits at most, so no similar pair is lost. It then counts
   the common tokens of the pairs that are left, and of families in blocks.

Shingles are 64-bit hashes. Equal sets within a batch are linked at once and go on
as one, so copies in their thousands send a few records.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.arrays import RollingHash, U, deal, gather, lower_ascii, mix, pieces, slices, text_bytes, words
from revlens.llm.beside import block_count, partitions, texts_beside_notes
from revlens.llm.components import connected_components
from revlens.sources.staging import materialize

WORDS = 5
FREQUENT = 64
#: At most so many tokens form the frequent class; they are sent to all tasks (8 bytes each).
MOST_FREQUENT = 1 << 18
FAMILY_BLOCK = 1024
_ENTRIES = {"token": "u8", "doc": "i8", "n": "i4", "place": "i4", "before": "u4", "combined": "u1"}
_SIZES = {"size_doc": "i8", "size_n": "i8", "size_known": "i1"}
_LINKS = {"a": "i8", "b": "i8"}


def similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """100 * intersection >= 80 * union, in whole numbers."""
    return 100 * common >= 80 * (a + b - common)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of every distinct shingle, by document, then hash.

    Words are split at ASCII white space and A-Z lower-cased. A text with fewer than five words
    has all of them as its one shingle.
    """
    start, end, doc = words(data, offsets)
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, U)
    word = RollingHash(lower_ascii(data)).of(start, end)
    count = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    token, length = word.copy(), np.minimum(count, WORDS)[doc]
    for i in range(1, WORDS):
        more = np.flatnonzero((length > i) & (np.arange(len(word)) + i < len(word)))
        token[more] = mix(token[more] * U(0x9E3779B97F4A7C15) + word[more + i])
    keep = np.arange(len(word)) - first[doc] <= np.maximum(count[doc] - WORDS, 0)
    doc, token = doc[keep], token[keep]
    order = np.lexsort((token, doc))
    doc, token = doc[order], token[order]
    new = np.r_[True, (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])]
    return doc[new], token[new]


def _batch_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, whether they are known, set sizes, and the sets of one batch of documents."""
    column = batch.column("doc_id")
    ids, known = column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64), np.asarray(column.is_valid())
    data, offsets = text_bytes(batch.column("text"))
    found = [(d + i, t) for i, j in slices(offsets) for d, t in [shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])]]
    doc = np.concatenate([d for d, _ in found]) if found else np.zeros(0, np.int64)
    token = np.concatenate([t for _, t in found]) if found else np.zeros(0, U)
    return ids, known, np.bincount(doc, minlength=len(ids)), doc, token


def _first_of_equal(ids: np.ndarray, known: np.ndarray, n: np.ndarray, doc: np.ndarray, token: np.ndarray) -> np.ndarray:
    """For each row, the row of the smallest id in the batch with the same set (itself if none, -1 if empty or unnamed)."""
    total = np.r_[U(0), np.cumsum(mix(token), dtype=U)]
    first = np.cumsum(n) - n
    name = mix(total[first + n] - total[first] + n.astype(U))
    rows = np.flatnonzero(known & (n > 0))
    order = rows[np.lexsort((ids[rows], name[rows]))]
    opens = np.r_[np.ones(min(1, len(order)), bool), name[order][1:] != name[order][:-1]]
    head = np.full(len(ids), -1, np.int64)
    if len(order):
        head[order] = order[opens][np.cumsum(opens) - 1]
    return head


def _sketches(ids: np.ndarray, n: np.ndarray, doc: np.ndarray, token: np.ndarray) -> list[bytes]:
    """For each set: id, size, and for every bit whether an odd number of tokens fall on it."""
    bits = np.where(n > 0, 1 << np.ceil(np.log2(np.maximum(n, 64))).astype(np.int64), 0)
    first = np.cumsum(bits) - bits
    odd = np.bincount(first[doc] + (mix(token) & (bits[doc] - 1).astype(U)).astype(np.int64), minlength=int(bits.sum())) & 1
    packed = np.packbits(odd.astype(np.uint8)).tobytes()
    head = np.stack([ids, n], 1).astype("<i8")
    return [head[i].tobytes() + packed[first[i] // 8:(first[i] + bits[i]) // 8] for i in np.flatnonzero(n > 0)]


def may_be_similar(a: bytes, b: bytes) -> bool:
    """Whether two sketches allow the similarity: the sets differ in a ninth of their sizes' sum at most."""
    n = int(np.frombuffer(a, "<i8", 1, 8)[0] + np.frombuffer(b, "<i8", 1, 8)[0])
    x, y = np.frombuffer(a, np.uint8, offset=16), np.frombuffer(b, np.uint8, offset=16)
    while len(x) != len(y):  # a sketch folds to half its length
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return 9 * int(np.bitwise_count(x ^ y).sum()) <= n


def _entries(ids, n, doc, token, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """Index entries of the sets: prefixes of rare tokens, and combinations where a prefix reaches frequent ones."""
    if not len(doc):
        return {k: np.zeros(0, t) for k, t in _ENTRIES.items()}
    common = np.isin(token, frequent)
    order = np.lexsort((token, common, doc))
    doc, token, common = doc[order], token[order], common[order]
    first = np.cumsum(n) - n
    place = np.arange(len(doc)) - first[doc]
    prefix = place <= n[doc] - (8 * n[doc] + 9) // 10  # n - ceil(0.8 n), the most tokens that may miss
    before = np.r_[U(0), token[:-1]]
    before[place == 0] = 0
    parts = []

    def add(keep, names, combined):
        parts.append({"token": names, "doc": ids[doc[keep]], "n": n[doc[keep]], "place": place[keep],
                      "before": before[keep] & U(0xFFFFFFFF), "combined": np.full(len(names), combined)})

    keep = np.flatnonzero(prefix & ~common)
    add(keep, token[keep], 0)
    reaches = np.zeros(len(n), bool)
    reaches[doc[prefix & common]] = True
    if reaches.any():
        three = np.flatnonzero(common[:-2] & (doc[2:] == doc[:-2]) & reaches[doc[:-2]] & (n[doc[:-2]] > 5))
        add(three, mix(mix(token[three] * U(3) + token[three + 1]) * U(5) + token[three + 2]), 1)
        small = np.flatnonzero(reaches[doc] & (n[doc] <= 8))
        total = np.zeros(len(n), U)
        np.add.at(total, doc[small], mix(token[small]))
        add(small, mix(total[doc[small]] - mix(token[small]) + U(1)), 1)
        whole = small[place[small] == 0]
        add(whole, mix(total[doc[whole]] + U(1)), 1)
    return {k: np.concatenate([p[k] for p in parts]).astype(t) for k, t in _ENTRIES.items()}


def _candidates(e: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Pairs to verify and family ties among the entries of one part."""
    order = np.lexsort((e["doc"], e["token"], e["combined"]))
    e = {k: v[order] for k, v in e.items()}
    change = np.flatnonzero(np.r_[True, (e["token"][1:] != e["token"][:-1]) | (e["combined"][1:] != e["combined"][:-1])]) if len(order) else order
    size = np.diff(np.append(change, len(order)))
    head = np.repeat(change, size)
    tied = (e["combined"] == 1) & (e["doc"] != e["doc"][head])
    ties = {"a": e["doc"][head][tied], "b": e["doc"][tied]}
    # Each entry meets those that follow it in its bucket, one step further each time.
    left = np.flatnonzero((np.repeat(size, size) > 1) & (e["combined"] == 0))
    end, found, step = np.repeat(change + size, size), [], 1
    while len(left := left[left + step < end[left]]):
        right = left + step
        a, b = e["n"][left].astype(np.int64), e["n"][right].astype(np.int64)
        rest = np.minimum(a - e["place"][left], b - e["place"][right])  # the common tokens still possible
        fits = (e["doc"][left] != e["doc"][right]) & similar(np.minimum(rest, np.minimum(a, b)), a, b)
        fits &= (e["before"][left] != e["before"][right]) | (e["before"][left] == 0)  # else they met one token earlier
        found.append(np.stack([e["doc"][left[fits]], e["doc"][right[fits]]], 1))
        step += 1
    pairs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.int64)
    return {"a": pairs[:, 0], "b": pairs[:, 1]}, ties


def _spanning(doc: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each document of a group to the first of its component; ``linked`` is a symmetric matrix."""
    left, a, b = np.ones(len(doc), bool), [], []
    for i in range(len(doc)):
        if not left[i]:
            continue
        inside = np.zeros(len(doc), bool)
        edge = inside.copy()
        edge[i] = True
        while edge.any():
            inside |= edge
            edge = linked[edge].any(0) & ~inside
        left &= ~inside
        b.append(doc[inside])
        a.append(np.full(inside.sum(), doc[i]))
    return np.concatenate(a), np.concatenate(b)


def _verified(role: np.ndarray, doc: np.ndarray, n: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within one group: members (1) against hubs (0), or the two blocks of a family (2, 3) against each other."""
    owner = np.repeat(np.arange(len(doc)), n)
    if role[0] < 2:
        a, b = [], []
        first = np.cumsum(n) - n
        for hub in np.flatnonzero(role == 0):
            own = tokens[first[hub]:first[hub] + n[hub]]
            at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
            hit = (role == 1) & similar(np.bincount(owner[own[at] == tokens], minlength=len(doc)), n, n[hub])
            a.append(np.full(hit.sum(), doc[hub]))
            b.append(doc[hit])
        return (np.concatenate(a), np.concatenate(b)) if a else (doc[:0], doc[:0])
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    common = np.zeros((len(doc), len(doc)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        inside = (column >= low) & (column < low + 4096)
        holds = np.zeros((len(doc), 4096), np.float32)
        holds[owner[inside], column[inside] - low] = 1
        common += holds @ holds.T
    return _spanning(doc, similar(common.astype(np.int64), n[:, None], n[None]))


def _packed(names) -> str:
    return ", ".join(f"{n} binary" for n in names)


def _rows(rows: Iterator[dict], names: list[str], key: str = "part") -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(key, pa.int32()), *((n, pa.binary()) for n in names)])
    rows = [{key: r.pop("part")} | r for r in rows]
    for i in range(0, len(rows), 500):
        yield pa.RecordBatch.from_pylist(rows[i:i + 500], schema)


def _unpacked(table: DataFrame, dtypes: dict[str, str], schema: str) -> DataFrame:
    """Packed rows to plain ones."""
    names = list(dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 100):
                some = gather(iter([batch.slice(i, 100)]), dtypes)
                yield pa.RecordBatch.from_arrays([pa.array(some[k]) for k in names], names)

    return table.where(f"{names[0]} is not null").select(*names).mapInArrow(run, schema)


def similar_links(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set sizes (``doc_id``, ``n_shingles``) of all rows, and links (``a``, ``b``) that join all similar ones.

    Every two similar documents are connected by the links, directly or over others that are
    similar in turn; links between all members of a large group are not written out.
    """
    spark = docs.sparkSession
    parts, blocks = partitions(spark), block_count(spark)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, known, n, doc, token = _batch_sets(batch)
            own = _first_of_equal(ids, known, n, doc, token) == np.arange(len(ids))
            token, times = np.unique(token[own[doc]], return_counts=True)
            yield from _rows(deal((token % U(parts)).astype(np.int64), {"token": token, "times": times.astype("i4")}), ["token", "times"])

    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = gather(batches, {"token": "u8", "times": "i4"})
        order = np.argsort(found["token"])
        token, times = found["token"][order], found["times"][order]
        if len(token):
            opens = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
            total = np.add.reduceat(times, opens)
            keep = total > FREQUENT
            yield pa.RecordBatch.from_arrays([pa.array(token[opens][keep].view(np.int64)), pa.array(total[keep].astype(np.int64))], ["token", "times"])

    counts = docs.mapInArrow(count, f"part int, {_packed(['token', 'times'])}").repartition(parts, "part")
    counts = materialize(counts.mapInArrow(most, "token bigint, times bigint"), "frequent-shingles")
    frequent = np.array([r["token"] for r in counts.orderBy(F.desc("times"), "token").limit(MOST_FREQUENT).collect()], np.int64).view(U)
    frequent = spark.sparkContext.broadcast(np.sort(frequent))
    names = [*_ENTRIES, *_SIZES, *_LINKS, "sketch"]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(pieces(batches)):
            ids, known, n, doc, token = _batch_sets(batch)
            head = _first_of_equal(ids, known, n, doc, token)
            own = head == np.arange(len(ids))
            copy = (head >= 0) & ~own
            kept = np.where(own, n, 0)
            doc, token = doc[own[doc]], token[own[doc]]
            entries = _entries(ids, kept, doc, token, frequent.value)
            yield from _rows([{"part": (k + i) % parts, "sketch": x} for i, x in enumerate(_sketches(ids, kept, doc, token))], names)
            yield from _rows(deal((entries["token"] % U(parts)).astype(np.int64), entries), names)
            spread = np.arange(len(ids)) // 64 % parts
            yield from _rows(deal(spread, {"size_doc": ids, "size_n": n.astype("i8"), "size_known": known.astype("i1")}), names)
            yield from _rows(deal(spread[copy], {"a": ids[head[copy]], "b": ids[copy]}), names)

    kinds = ["pair_a", "pair_b", "tie_a", "tie_b"]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        columns = [*_SIZES, *_LINKS, *kinds, "sketch"]
        yield from _rows([{"part": 0, "sketch": x} for b in batches for x in b.column("sketch").to_pylist() if x], columns)
        for dtypes in (_SIZES, _LINKS):
            found = gather(iter(batches), dtypes)
            yield from _rows(deal(np.zeros(len(found[next(iter(dtypes))]), np.int64), found), columns)
        pairs, ties = _candidates(gather(iter(batches), _ENTRIES))
        for kind, found in (("pair", pairs), ("tie", ties)):
            yield from _rows(deal(np.arange(len(found["a"])) // 4096, {f"{kind}_{k}": v for k, v in found.items()}), columns)

    found = materialize(docs.mapInArrow(index, f"part int, {_packed(names)}").repartition(parts, "part").mapInArrow(
        meet, f"part int, {_packed([*_SIZES, *_LINKS, *kinds, 'sketch'])}"), "shingle-candidates")
    sizes = _unpacked(found, _SIZES, "size_doc bigint, size_n bigint, size_known tinyint").select(
        F.when(F.col("size_known") == 1, F.col("size_doc")).alias("doc_id"), F.col("size_n").alias("n_shingles"))
    copies = _unpacked(found, _LINKS, "a bigint, b bigint")
    pairs = _unpacked(found, {"pair_a": "i8", "pair_b": "i8"}, "a bigint, b bigint").distinct()
    ties = _unpacked(found, {"tie_a": "i8", "tie_b": "i8"}, "a bigint, b bigint").distinct()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = [int.from_bytes(x[:8], "little", signed=True) for x in batch.column("sketch").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), batch.column("sketch")], ["doc", "sketch"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist())
            yield batch.select(["a", "b"]).filter(pa.array([may_be_similar(x, y) for x, y in both], pa.bool_()))

    sketches = materialize(found.where("sketch is not null").select("sketch").mapInArrow(name, "doc bigint, sketch binary"), "shingle-sketches")
    pairs = materialize(pairs, "shingle-pairs").join(sketches.select(F.col("doc").alias("a"), F.col("sketch").alias("sketch_a")), "a").join(
        sketches.select(F.col("doc").alias("b"), F.col("sketch").alias("sketch_b")), "b")
    pairs = materialize(pairs.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a bigint, b bigint").distinct(), "shingle-pairs")

    # Who has to be compared in which group, and in what role.
    key = F.xxhash64(F.lit("hub"), "a", F.pmod(F.xxhash64("b"), F.lit(64)))  # a hub's partners are dealt over 64 groups
    pairs = pairs.withColumn("group", key)
    hubs = pairs.select(F.col("a").alias("doc"), "group", F.lit(0).alias("role")).distinct()
    members = pairs.select(F.col("b").alias("doc"), "group", F.lit(1).alias("role"))
    tied = connected_components(ties)
    tied = materialize(tied.unionByName(tied.select(F.col("component").alias("node"), "component").distinct()), "families")
    wide = tied.groupBy("component").agg(F.ceil(F.count("*") / F.lit(FAMILY_BLOCK)).cast("int").alias("width"))
    tied = tied.join(materialize(wide, "family-sizes"), "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("width")).cast("int"))
    tied = tied.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    families = tied.select(F.col("node").alias("doc"), F.xxhash64(F.lit("family"), "component", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                           F.lit(2).alias("role"))
    tasks = hubs.unionByName(members).unionByName(families)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, group, role = (batch.column(k).to_numpy() for k in ("doc", "group", "role"))
            yield from _rows(deal(np.mod(doc, blocks), {"doc": doc, "group": group, "role": role.astype("u1")}), ["doc", "group", "role"], "block")

    notes = materialize(tasks.mapInArrow(pack, "block int, doc binary, group binary, role binary"), "shingle-tasks")

    def send(notes: dict[str, np.ndarray], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        wanted = batch.filter(pa.array(np.isin(batch.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), notes["doc"])
                                       & np.asarray(batch.column("doc_id").is_valid())))
        ids, _, n, doc, token = _batch_sets(wanted)
        first = np.cumsum(n) - n
        low, high = np.searchsorted(notes["doc"], ids, "left"), np.searchsorted(notes["doc"], ids, "right")
        rows: list[dict] = []
        for i in range(len(ids)):
            own = token[first[i]:first[i] + n[i]].tobytes()
            for k in range(low[i], high[i]) if n[i] else ():
                rows.append({"group": int(notes["group"][k]), "role": int(notes["role"][k]), "doc": int(ids[i]), "tokens": own})
            if len(rows) > 1000 or i == len(ids) - 1:
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("group", pa.int64()), ("role", pa.int32()), ("doc", pa.int64()), ("tokens", pa.binary())]))
                rows = []

    sets = texts_beside_notes(docs, notes, {"doc": "i8", "group": "i8", "role": "u1"}, send, "group bigint, role int, doc bigint, tokens binary", carry=False)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting = None, []

        def links() -> pa.RecordBatch:
            waiting.sort(key=lambda r: r[1])
            role, doc = np.array([r[0] for r in waiting]), np.array([r[1] for r in waiting])
            n = np.array([len(r[2]) // 8 for r in waiting])
            a, b = _verified(role, doc, n, np.frombuffer(b"".join(r[2] for r in waiting), U))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            for g, *row in zip(*(batch.column(k).to_pylist() for k in ("group", "role", "doc", "tokens"))):
                if g != group and waiting:
                    yield links()
                    waiting = []
                group = g
                waiting.append(row)
        if waiting:
            yield links()

    linked = materialize(sets.repartition(parts, "group").sortWithinPartitions("group").mapInArrow(verify, "a bigint, b bigint"), "similar-links")
    return sizes, linked.unionByName(copies)


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents by similarity: ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over similar documents, itself included. A null
    or blank text has no shingles and is similar to nothing. A null ``doc_id`` gets a null component.
    Rows that share a ``doc_id`` are one node with the links of each. Only ``doc_id`` and ``text`` are read.
    """
    sizes, links = similar_links(docs)
    groups = connected_components(links)
    return sizes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def similar_documents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and group of near-duplicates of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
