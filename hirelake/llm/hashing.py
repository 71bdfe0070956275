"""Hashes of byte spans over whole Arrow batches, in a few passes of numpy.

A polynomial hash modulo 2**64 with an odd base is kept as running sums, so the
hash of any span is one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
BLANKS = b" \t\n\x0b\x0c\r"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (splitmix64's finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the n + 1 offsets of its rows; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    content = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return content, (offsets - offsets[0] if len(texts) else np.zeros(1, np.int64))


class SpanHash:
    """Hashes of any spans of ``content``; equal bytes give equal hashes wherever they stand."""

    def __init__(self, content: np.ndarray):
        n = len(content)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((content.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=self.sums[1:])
        self.scale = _powers(_UNBASE, n + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.scale[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by start."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:-length]) * self.scale[:len(self.scale) - length])


def word_spans(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-blank bytes, which never cross rows, and the first word of every row (n + 1)."""
    is_word = ~np.isin(content, np.frombuffer(BLANKS, np.uint8))
    first = np.zeros(len(content) + 1, bool)
    first[offsets] = True
    before = np.concatenate([[False], is_word[:-1]]) if len(content) else is_word
    after = np.concatenate([is_word[1:], [False]]) if len(content) else is_word
    starts = np.flatnonzero(is_word & (~before | first[:-1]))
    ends = np.flatnonzero(is_word & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``words`` words in text order for all rows, and the
    n + 1 offsets of the rows.  A shorter text with words gives one hash of all of them."""
    content, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(content, offsets)
    hashed = SpanHash(content)(starts, ends)
    counts = np.diff(rows)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(out[-1]) + np.repeat(rows[:-1] - out[:-1], made)
    left = np.repeat(rows[1:], made)
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        inside = at + k < left
        word = hashed[np.minimum(at + k, max(len(hashed) - 1, 0))] if len(hashed) else hashed
        total = mix(total * np.uint64(31) + np.where(inside, word, np.uint64(k + 1)))
    return total, out


def pieces(column: pa.Array | pa.ChunkedArray, size: int = 2_000_000) -> Iterator[slice]:
    """Slices of a string column that hold about ``size`` bytes each, one row at least."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths), 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield slice(start, stop)
        start = stop
