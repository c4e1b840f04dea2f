"""Byte-level BPE over whole texts, as a tree reduction, and back.

Encoding is a reduction over the text: halves are encoded on their own, and two
neighbours are joined by encoding a window around their border again. The
window grows until tokens outside it cannot change. That is certain where a
token that ends in a printable ASCII character is followed by one that starts
with a space or line break: no alternative of the split pattern has white space
after anything else, so a piece always ends there, and pieces are encoded
separately. A text may thus be cut anywhere, however long it is, and the ids
are those of encoding it in one go.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.arrays import pieces, sliced

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 4096
_loaded: dict[int, Bpe] = {}


class Bpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.token = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            self.token[rank] = token
        self.leaf_chars = max(1, leaf_chars)

    @classmethod
    def cached(cls, ranks: bytes) -> Bpe:
        """One instance for each Python worker."""
        if hash(ranks) not in _loaded:
            _loaded[hash(ranks)] = cls(ranks)
        return _loaded[hash(ranks)]

    def _settled(self, before: int, after: int) -> bool:
        return 0x21 <= self.token[before][-1] <= 0x7E and self.token[after][0] in (0x20, 0x0A)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The ids of two neighbouring texts put together."""
        if not left or not right:
            return left or right
        a = b = 8
        while a < len(left) and not self._settled(left[-a - 1], left[-a]):
            a += a if a > 64 else 1
        while b < len(right) and not self._settled(right[b - 1], right[b]):
            b += b if b > 64 else 1
        a, b = min(a, len(left)), min(b, len(right))
        window = self.decode(left[-a:] + right[:b]).decode()
        return left[:-a] + self.encoding.encode_ordinary(window) + right[b:]

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.encoding.encode_ordinary(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.token.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def read_file(path: str) -> bytes:
    """A tokenizer file, read where the job is started; tasks get its content, not its path."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, decode: bool = False) -> DataFrame:
    """Add ``ids`` (array<int>), the token ids of ``text``; a null text counts as empty.

    With ``decode``, the ids are decoded in the same pass, and their bytes added as ``decoded``.
    No special tokens are read or added. Other columns and repeated rows pass through; columns
    with the new names are replaced.
    """
    docs = docs.drop("ids", *["decoded"] * decode)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe.cached(shared.value)
        for part in pieces(batches):
            ids, decoded = [], []
            for text in part.column("text"):
                found = bpe.encode(text.as_py() or "")
                ids.append(np.array(found, np.int32))
                if decode:
                    decoded.append(bpe.decode(found))
            offsets = np.r_[0, np.cumsum([len(x) for x in ids])].astype(np.int32)
            flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
            out = _with_column(part, "ids", pa.ListArray.from_arrays(pa.array(offsets), flat))
            yield _with_column(out, "decoded", pa.array(decoded, pa.binary())) if decode else out

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), *[T.StructField("decoded", T.BinaryType())] * decode]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (binary), the bytes that ``ids`` stand for; null ids stand for none."""
    tokens = tokens.drop("decoded")
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = Bpe.cached(shared.value)
        for batch in batches:
            column = batch.column("ids")
            for part in sliced(batch, 4 * np.diff(column.offsets.to_numpy())):
                decoded = [bpe.decode(ids or []) for ids in part.column("ids").to_pylist()]
                yield _with_column(part, "decoded", pa.array(decoded, pa.binary()))

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))


def byte_bpe_report(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    ranks = read_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, ranks, decode=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
