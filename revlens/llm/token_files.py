"""Token-id files: fixed blocks of ids, split into byte planes, each compressed on its own.

The ids of all documents follow one another in ascending ``doc_id`` order, with an
end id after each. A chunk is a block of ``BLOCK_IDS`` ids (the last of a part may be
shorter). Its ids are 32-bit numbers; their first bytes are stored together, then
their second bytes and so on, so the high planes, nearly all zero, vanish under
Zstandard. Chunks are the rows of a Parquet table, which keeps the files atomic,
splittable and readable on any store:

    part, chunk   order of the chunks
    first_id      ids before this chunk within the part
    n_ids         ids in this chunk
    planes        the compressed planes, low byte first
    doc_ids, doc_ends   the chunk index: documents that end here, and where

A document may run over many chunks; nothing holds more than one of them.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from revlens.llm.beside import partitions
from revlens.llm.bpe import read_file
from revlens.sources.staging import scratch_folder, shuffle_files_dropped

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16
#: Distinct words whose ids a Python worker remembers before it starts afresh.
KNOWN_WORDS = 800_000
_CHUNKS = ("part int, chunk int, first_id bigint, n_ids int, planes array<binary>, doc_ids array<bigint>, doc_ends array<int>")
#: Letters whose lower case and composition are one character of the same kind; a word of these is one piece.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_encoders: dict[int, WordEncoder] = {}


class WordEncoder:
    """A tokenizer that drops white space, applied word by word with a memory for words seen before.

    The tokenizer never looks across white space, so a text's ids are those of its words in turn.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.letter = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
                       for c in map(chr, [*range(97, 123), *range(0xDF, 0x100)]) if c != "÷"}
        self.mark = {c: self._ids(c) for c in ".,"} | {"": b""}

    @classmethod
    def cached(cls, definition: bytes) -> WordEncoder:
        """One instance for each Python worker."""
        if hash(definition) not in _encoders:
            _encoders[hash(definition)] = cls(definition)
        return _encoders[hash(definition)]

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return self._ids(word)
        # A plain word needs no normalizer or splitter, only the model: a fifth of the time.
        piece = "".join(map(self.letter.__getitem__, plain[1].lower()))
        return np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes() + self.mark[plain[2]]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit numbers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, but not to the tokenizer
            return self._ids(text)
        words = text.split()
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join(map(known.__getitem__, words))


def write_token_files(docs: DataFrame, path: str, definition: bytes, end_id: int = END_ID) -> None:
    """Encode all texts and write them to the new folder ``path`` in ascending ``doc_id`` order.

    A null text gives the end id alone. A null ``doc_id`` comes first. Rows with equal ``doc_id``
    follow one another in the order of their text. Only ``doc_id`` and ``text`` are read.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = WordEncoder.cached(shared.value), zstandard.ZstdCompressor(level=3)
        part, chunk, first = TaskContext.get().partitionId(), 0, 0
        waiting, doc_ids, doc_ends = bytearray(), [], []

        def chunks(last: bool) -> Iterator[dict]:
            nonlocal chunk, first, doc_ids, doc_ends
            at = 0
            while len(waiting) // 4 - at >= BLOCK_IDS or last and len(waiting) // 4 > at:
                ids = np.frombuffer(bytes(waiting[4 * at:4 * (at + BLOCK_IDS)]), np.uint8).reshape(-1, 4)
                n = sum(e <= at + len(ids) for e in doc_ends)
                yield {"part": part, "chunk": chunk, "first_id": first, "n_ids": len(ids),
                       "planes": [pack.compress(ids[:, k].tobytes()) for k in range(4)],
                       "doc_ids": doc_ids[:n], "doc_ends": [e - at for e in doc_ends[:n]]}
                doc_ids, doc_ends = doc_ids[n:], doc_ends[n:]
                at, chunk, first = at + len(ids), chunk + 1, first + len(ids)
            del waiting[:4 * at]
            doc_ends = [e - at for e in doc_ends]

        schema = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int32()),
                            ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int32()))])
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                waiting += encoder.encode(text.as_py() or "") + end
                doc_ids.append(doc)
                doc_ends.append(len(waiting) // 4)
                if len(waiting) >= 64 * BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist(list(chunks(False)), schema)
        if waiting:
            yield pa.RecordBatch.from_pylist(list(chunks(True)), schema)

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange(partitions(spark), "doc_id").sortWithinPartitions("doc_id", "text")
    with shuffle_files_dropped(spark):
        ordered.mapInArrow(run, _CHUNKS).write.option("compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``.

    Counts include the end id; the checksum is over all ids as little-endian 32-bit numbers.
    """
    chunks = spark.read.schema(_CHUNKS).parquet(path)
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row for each file part
    before = totals.select("part", F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)),
                                              F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        part, checksum, begun = None, 0, 0
        for batch in batches:
            found = []
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                if row["part"] != part:
                    part, checksum, begun = row["part"], 0, 0
                planes = [np.frombuffer(unpack.decompress(p, max_output_size=4 * BLOCK_IDS), np.uint8) for p in row["planes"]]
                data, at = memoryview(np.stack(planes, axis=1).tobytes()), 0
                for doc, end in zip(row["doc_ids"], row["doc_ends"]):
                    checksum = zlib.crc32(data[4 * at:4 * end], checksum)
                    stop = row["first_id"] + end
                    found.append((part, doc, begun, stop - begun, checksum))
                    at, begun, checksum = end, stop, 0
                checksum = zlib.crc32(data[4 * at:], checksum)
            if found:
                types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    whole = chunks.repartition(partitions(spark), "part").sortWithinPartitions("part", "chunk")
    found = whole.mapInArrow(run, "part int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_files_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to token files below the shared folder and list what the files hold."""
    definition = read_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    path = scratch_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, definition)
    return read_token_files(spark, path)
