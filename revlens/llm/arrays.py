"""Numpy building blocks for text inside Spark tasks: bytes, words and hashes of a whole batch at once.

Texts are handled as one flat byte array with document offsets, so no Python
loop runs per word. Hashes are functions of content alone: every task gives
the same string the same number, and equal strings meet in one partition
without any shared dictionary. They have 64 bits; two different strings among
n collide with a chance of about n*n/2**65.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers: dict[str, np.ndarray] = {}
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
SLICE_BYTES = 1 << 20
BATCH_BYTES = 6 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n+1 offsets; a null text is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[offs[0]:offs[-1]], offs - offs[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs [i, j) of whole documents of about ``limit`` bytes; a longer document comes alone."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1))
        yield i, j
        i = j


def sliced(batch: pa.RecordBatch, sizes: np.ndarray, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of about ``limit`` bytes each, by the rows' ``sizes``."""
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that working arrays stay small beside long texts."""
    for batch in batches:
        yield from sliced(batch, pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = x ^ (x >> U(33))
    x = x * U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> U(33))
    x = x * U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> U(33))


def _power(kind: str, n: int) -> np.ndarray:
    have = _powers.get(kind)
    if have is None or len(have) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        have = np.full(max(n, SLICE_BYTES + 1024), base, U)
        have[0] = 1
        have = np.cumprod(have, dtype=U)
        if n <= 4 * SLICE_BYTES:  # tables for one very long text are not kept
            _powers[kind] = have
    return have[:n]


class RollingHash:
    """Hashes of any substrings of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, U)
        np.cumsum((data.astype(U) + U(1)) * _power("up", len(data)), out=self.sums[1:])
        self.down = _power("down", len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(U))

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, by start."""
        n = len(self.sums) - length  # one more than the last start, as a slice end
        if n <= 0:
            return np.zeros(0, U)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document of every word ``[^\\x20\\x09-\\x0D]+``."""
    inside = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    start[cuts] = inside[cuts]
    end[cuts - 1] = inside[cuts - 1]
    s, e = np.flatnonzero(start), np.flatnonzero(end) + 1
    return s, e, np.searchsorted(offsets, s, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def byte_planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes, ...: equal high bytes compress to almost nothing."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_byte_planes(data: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()


def deal(part: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[dict]:
    """Split equally long columns by ``part`` into one packed row for each part that occurs."""
    if not len(part):
        return
    order = np.argsort(part, kind="stable")
    part = part[order]
    columns = {k: v[order] for k, v in columns.items()}
    edges = np.append(np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield {"part": int(part[a])} | {k: byte_planes(v[a:b]) for k, v in columns.items()}


def gather(batches: Iterator[pa.RecordBatch], dtypes: dict[str, str]) -> dict[str, np.ndarray]:
    """Unpack and join the packed rows of one partition."""
    found: dict[str, list[np.ndarray]] = {k: [] for k in dtypes}
    for batch in batches:
        for name, dtype in dtypes.items():
            found[name] += [from_byte_planes(x, dtype) for x in batch.column(name).to_pylist() if x]
    return {k: np.concatenate(found[k]) if found[k] else np.zeros(0, dtypes[k]) for k in dtypes}
