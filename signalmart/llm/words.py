"""Word splitting and hashing over Arrow text columns, vectorised with numpy.

Spark hands Python tasks Arrow batches. The helpers here turn such a batch into
flat arrays (word bounds, one 64-bit hash per word, rolling hashes over runs of
words), a megabyte of text at a time, so memory follows the slice and the
longest single text, never the partition. The arrays take some thirty times the
memory of their text, and a worker keeps what it once took.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SEGMENT_BYTES = 1 << 18
SLICE_TEXTS = 1024

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Bytes that end a word: space and the controls from tab to carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: The same and every other ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


@dataclass
class Words:
    """The words of several texts: word ``i`` of text ``d`` is at ``first[d] + i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES, max_texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for slices of whole texts; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    a = 0
    while a < len(texts):
        b = min(max(a + 1, int(np.searchsorted(offsets, offsets[a] + max_bytes, "right")) - 1), a + max_texts, len(texts))
        yield a, b, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        a = b


def split(
    data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE, joints: np.ndarray | None = None
) -> Words:
    """Split texts into words at the bytes set in ``breaks``, and before the positions set in ``joints``; hash each word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    before, after = inside[:-2].copy(), inside[2:].copy()
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    if joints is not None:
        before[joints] = False
        after[np.flatnonzero(joints) - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Words(data, starts, ends, _hash(data, starts, ends), np.searchsorted(starts, offsets))


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, a + SEGMENT_BYTES, "right")))
        sums, inverse = prefix_sums(_BYTE_VALUES[data[a : ends[j - 1]]])
        out[i:j] = between(sums, inverse, starts[i:j] - a, ends[i:j] - a)
        i = j
    return out


def prefix_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``between`` hashes any run of ``values`` in constant time."""
    power, inverse = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return sums, inverse


def between(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the run [start, end), the same wherever the run stands."""
    return mix((sums[end] - sums[start]) * inverse[start])


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` words from each position on; positions with fewer words left are missing."""
    if len(hashes) < k:
        return np.zeros(0, np.uint64)
    sums, inverse = prefix_sums(hashes)
    return mix((sums[k:] - sums[:-k]) * inverse[: len(sums) - k])


def flat_ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, start + length), one range after the other."""
    total = int(length.sum())
    skip = np.repeat(start - (np.cumsum(length) - length), length)
    return np.arange(total) + skip
