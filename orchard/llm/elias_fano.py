"""Elias-Fano coding of rising whole numbers: about 2 + log2(range / count) bits each, with direct access.

A number's low bits are stored as they are. Its high part is written in unary in one bit vector: the
one of number i stands at place high + i. ``select`` finds that place from samples, one for every
``SAMPLE`` numbers, and a count of bits from there on, so no table of offsets is needed.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 512
_HEAD = struct.Struct("<QQB")
_WORDS_AT_ONCE = 64


def encode(values: np.ndarray) -> bytes:
    """``values`` must not fall; they are taken as unsigned 64-bit numbers."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0)
    low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
    places = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros((int(places[-1]) // 64 + 1) * 64, np.uint8)
    high[places] = 1
    low = np.empty((n, low_bits), np.uint8)
    for bit in range(low_bits):
        low[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
    return b"".join((_HEAD.pack(n, len(high) // 64, low_bits), places[::SAMPLE].astype("<u4").tobytes(),
                     np.packbits(high, bitorder="little").tobytes(), np.packbits(low, bitorder="little").tobytes()))


class EliasFano:
    """The numbers that ``encode`` wrote, read in place."""

    def __init__(self, data: bytes | memoryview):
        self.n, words, self.low_bits = _HEAD.unpack_from(data)
        at = _HEAD.size
        samples = -(-self.n // SAMPLE)
        self._samples = np.frombuffer(data, "<u4", samples, at)
        self._high = np.frombuffer(data, np.uint8, words * 8, at + samples * 4)
        self._low = np.frombuffer(data, np.uint8, -(-self.n * self.low_bits // 8), at + samples * 4 + words * 8)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """Place of the i-th one (from 0) in the bit vector."""
        place, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = place // 8
        left += int(np.unpackbits(self._high[byte : byte + 1], bitorder="little")[: place % 8].sum())
        while True:
            block = self._high[byte : byte + 8 * _WORDS_AT_ONCE]
            ones = np.cumsum(np.bitwise_count(block), dtype=np.int64)
            if left < ones[-1]:
                k = int(np.searchsorted(ones, left, "right"))
                left -= int(ones[k - 1]) if k else 0
                return (byte + k) * 8 + int(np.flatnonzero(np.unpackbits(block[k : k + 1], bitorder="little"))[left])
            left -= int(ones[-1])
            byte += len(block)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        first = i * self.low_bits
        bits = int.from_bytes(self._low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little") >> first % 8
        return (self.select(i) - i) << self.low_bits | bits & ((1 << self.low_bits) - 1)

    def to_numpy(self) -> np.ndarray:
        """All numbers, unsigned."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))
        values = (places - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        low = np.unpackbits(self._low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        for bit in range(self.low_bits):
            values |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return values
