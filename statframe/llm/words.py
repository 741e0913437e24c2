"""Words of whole texts as NumPy arrays, for operators that run inside Arrow batches.

A word is a run of bytes other than the six ASCII white-space characters, so
the split is the same for every language.  A batch is cut into slices of about 512 kB
before any array is made, so arrays stay in the processor cache
and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of a run of documents; ``first[d]:first[d + 1]`` are document d's words."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def texts(self, lo: int, hi: int) -> list[str]:
        """Words lo to hi as strings."""
        data = self.data
        return [bytes(data[a:b]).decode() for a, b in zip(self.start[lo:hi], self.end[lo:hi], strict=True)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        out = np.full(max(n, 1 << 16), base & _MASK, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each run values[start:end], equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    back = powers(pow(_BASE, -1, 1 << 64), len(values) + 1)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, letters: bool = False) -> Words:
    """Words of each text.

    ``lower`` hashes A-Z as a-z (other letters stay as they are); ``letters``
    also splits at ASCII characters other than letters and digits.
    """
    data, offsets = text_bytes(texts)
    space = (data == 32) | ((data - np.uint8(9)) < 5)
    if letters:
        space = (data < 128) & (((data | 32) - np.uint8(97)) >= 26) & ((data - np.uint8(48)) >= 10)
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] |= ~space[inner]
    ends[inner - 1] |= ~space[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes = data + ((data - np.uint8(65)) < 26) * np.uint8(32) if lower else data
    return Words(data, start, end, np.searchsorted(start, offsets), span_hashes(codes.astype(np.uint64), start, end))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and where each begins; a null text has none."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs whose texts hold about ``limit`` bytes (a longer text stands alone)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, lo = np.cumsum(sizes), 0
        while lo < len(sizes):
            hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + limit, "right")))
            yield batch.slice(lo, hi - lo)
            lo = hi
