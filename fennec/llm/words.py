"""Words and word windows of whole Arrow text columns, hashed with numpy.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``.  All texts of
a slice are handled together: a polynomial hash over the bytes gives every word
a 64-bit hash, and the same rolling hash over word hashes gives every window of
consecutive words one.  Hashes depend on the content alone, so tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text forms a slice of its own.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.RandomState(7).randint(1, 2**63 - 1, 256).astype(np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[str, np.ndarray] = {}


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _segment_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each segment ``values[start:end]``."""
    up, down = _power(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte segment; segments are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        out[i:j] = _segment_hashes(_BYTE_VALUES[data[first:ends[j - 1]]], starts[i:j] - first, ends[i:j] - first)
        i = j
    return out


@dataclass
class Words:
    """Words of a slice of texts, in order; texts end with a newline in ``data``."""

    data: np.ndarray        # bytes of all texts
    text_start: np.ndarray  # first byte of each text, and the end of the last
    start: np.ndarray       # first byte of each word
    end: np.ndarray
    hash: np.ndarray
    count: np.ndarray       # words per text

    @property
    def text(self) -> np.ndarray:
        """Index of the text that each word is in."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``size`` words inside one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        last = np.repeat(np.cumsum(self.count), self.count)
        first = np.flatnonzero(np.arange(n) + size <= last[:n])
        hashes = np.zeros(n, np.uint64)
        for k in range(size):
            hashes = hashes * np.uint64(_BASE) + self.hash[k:k + n]
        return first, mix(hashes[first])


def scan_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of ``texts`` (null: no words); ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    text_start = np.concatenate([[0], np.cumsum(lengths + 1)]).astype(np.int64)
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), b"\n")
    data = np.frombuffer(whole[0].as_buffer(), np.uint8) if len(texts) else np.empty(0, np.uint8)
    data = np.append(data, np.uint8(10))
    if lower:
        data = _LOWER[data]
    space = _IS_SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if len(space) and not space[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    count = np.diff(np.searchsorted(start, text_start))
    return Words(data, text_start, start, end, segment_hashes(data, start, end), count)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``SLICE_BYTES``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
