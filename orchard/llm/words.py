"""Vectorised words: 64-bit hashes of every word of a batch of texts, without a Python object per word.

A word is a run of bytes other than space and the ASCII controls 9 to 13, with A-Z lower-cased. Its
hash is a polynomial over its UTF-8 bytes modulo 2^64, taken from running sums over the whole batch,
so equal words have equal hashes in every task. Two different words collide with odds near 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text whose running sums are held at once; a single longer text is taken whole.
BLOCK_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    return x ^ (x >> np.uint64(31))


def _byte_codes(lower: bool) -> np.ndarray:
    values = np.arange(1, 257, dtype=np.uint64)
    if lower:
        values[65:91] = values[97:123]
    return mix(values * np.uint64(_BASE))


_CODES = {lower: _byte_codes(lower) for lower in (True, False)}
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        _powers[base] = have
    return have[:n]


class Words:
    """The words of consecutive texts: ``hashes``, and ``offsets`` with the first word of each text.

    ``data``, ``starts`` and ``ends`` give each word's bytes.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = True):
        self.data = data
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        before = np.empty(len(data), bool)
        before[:1] = False
        before[1:] = inside[:-1]
        self.starts = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.empty(len(data), bool)
        after[-1:] = False
        after[:-1] = inside[1:]
        self.ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[lower][data] * _power_table(_BASE, len(data)), out=sums[1:])
        raw = (sums[self.ends] - sums[self.starts]) * _power_table(_INVERSE, len(data) + 1)[self.starts]
        self.hashes = mix(raw)
        self.sums = sums
        self.offsets = np.searchsorted(self.starts, bounds)


def text_blocks(texts: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, Words]]:
    """(first text, end text, Words) over blocks of consecutive texts; null counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        lo, hi = offsets[first], offsets[end]
        yield first, end, Words(data[lo:hi], offsets[first : end + 1] - lo, lower)
        first = end


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): each text's runs of ``size`` words; a shorter text's whole sequence is one run."""
    h, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate(([0], np.cumsum(runs)))
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    value = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((h, np.zeros(size, np.uint64)))
    for k in range(size):
        value = value * np.uint64(_BASE) + np.where(starts + k < last, padded[starts + k], np.uint64(k + 1))
    return mix(value), out_offsets


def prefix_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(words, hashes): the words of at least ``size`` bytes, and hashes of their first ``size`` bytes."""
    which = np.flatnonzero(words.ends - words.starts >= size)
    starts = words.starts[which]
    raw = (words.sums[starts + size] - words.sums[starts]) * _power_table(_INVERSE, len(words.data) + 1)[starts]
    return which, mix(raw ^ np.uint64(size))


def span_hashes(words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each of ``starts`` to each of ``ends``; a whole word has the hash it has in ``words.hashes``."""
    return mix((words.sums[ends] - words.sums[starts]) * _power_table(_INVERSE, len(words.data) + 1)[starts])
