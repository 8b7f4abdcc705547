"""Words and word windows of many documents at once, as NumPy arrays.

An Arrow column already holds its texts end to end in one buffer. :class:`TextBlock` finds the
words in such a buffer and hashes them with array operations, so a task spends no Python time
per word. A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).

Hashes are 64-bit polynomials of the bytes, mixed so that every bit depends on every byte; two
different words or windows share one with a chance of about 1 in 10**19 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

# Bytes of text handled together. Arrays take some 60 bytes for each; a longer single document
# makes a block of its own.
BLOCK_BYTES = 1 << 20

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair of starts and ends."""
    sums = np.zeros(len(values) + 1, np.uint64)
    terms = values.astype(np.uint64)
    terms += np.uint64(1)
    terms *= _power(_BASE, len(values))
    np.cumsum(terms, out=sums[1:])
    found = sums[ends] - sums[starts]
    found *= _power(_INVERSE, len(values) + 1)[starts]
    found += (ends - starts).astype(np.uint64)
    return mix(found)


class TextBlock:
    """Documents laid end to end: ``data`` their bytes, ``bounds`` where each begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds
        self.n_docs = len(bounds) - 1

    def lowered(self) -> TextBlock:
        """The same documents with A-Z in lower case."""
        return TextBlock(LOWER[self.data], self.bounds)

    @cached_property
    def _spans(self) -> tuple[np.ndarray, np.ndarray]:
        white = np.ones(len(self.data) + 2, bool)
        white[1:-1] = WHITE[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        inside = ~white[1:-1]
        starts = np.flatnonzero(inside & (white[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (white[2:] | edge[1:])) + 1
        return starts, ends

    @property
    def starts(self) -> np.ndarray:
        """First byte of each word."""
        return self._spans[0]

    @property
    def ends(self) -> np.ndarray:
        """Byte after each word."""
        return self._spans[1]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Number of words before each document, and of all words."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_docs), np.diff(self.word_bounds))

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)

    def per_doc(self, flags: np.ndarray, bounds: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``flags`` (one per word, or per whatever ``bounds`` counts) in each document."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.word_bounds if bounds is None else bounds])


def windows(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one document."""
    n = len(block.starts) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.arange(n)
    first = first[block.doc_of_word[:n] == block.doc_of_word[size - 1 :]]
    return first, span_hashes(block.word_hashes, first, first + size)


def covered(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window of ``size`` words that begins in ``first``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + size, -1)
    return np.cumsum(steps[:-1]) > 0


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[slice, TextBlock]]:
    """The texts of an Arrow column in blocks of about ``limit`` bytes; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield slice(first, last), TextBlock(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last
