"""Elias-Fano coding of a non-decreasing sequence, with direct access to its elements."""

from __future__ import annotations

import struct

import numpy as np

HEADER = "<QBI"
BLOCK_BYTES = 64
ONES_PER_BYTE = np.array([bin(b).count("1") for b in range(256)], np.uint8)


def encode(values: np.ndarray) -> bytes:
    """About ``2 + log2(largest / count)`` bits for each value of a non-decreasing, non-negative array."""
    values = np.asarray(values, np.int64)
    count = len(values)
    low_bits = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
    lows = (values[:, None] >> np.arange(low_bits)) & 1
    high = np.zeros((int(values[-1] >> low_bits) if count else 0) + count + 1, np.uint8)
    high[(values >> low_bits) + np.arange(count)] = 1
    high_bytes = np.packbits(high, bitorder="little").tobytes()
    return (struct.pack(HEADER, count, low_bits, len(high_bytes)) + high_bytes
            + np.packbits(lows.astype(np.uint8).ravel(), bitorder="little").tobytes())


class EliasFano:
    """Read access to an encoded sequence that starts at ``position`` of ``data``.

    Besides the code itself it keeps one 32-bit count for every block of high
    bits, which leads to any element without decoding those before it.
    """

    def __init__(self, data: bytes, position: int = 0):
        self.count, self.low_bits, size = struct.unpack_from(HEADER, data, position)
        position += struct.calcsize(HEADER)
        self.high = np.frombuffer(data, np.uint8, size, position)
        low_size = -(-self.count * self.low_bits // 8)
        self.low = np.frombuffer(data, np.uint8, low_size, position + size)
        self.end = position + size + low_size
        ones = np.add.reduceat(ONES_PER_BYTE[self.high], np.arange(0, size, BLOCK_BYTES), dtype=np.uint32)
        self.before = np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Elements ``start`` to ``stop`` (excluded), read from the blocks that hold their high bits."""
        if stop <= start:
            return np.zeros(0, np.int64)
        first, last = np.searchsorted(self.before, [start, stop - 1], "right") - 1
        bits = np.unpackbits(self.high[first * BLOCK_BYTES:(last + 1) * BLOCK_BYTES], bitorder="little")
        seen = int(self.before[first])
        highs = np.flatnonzero(bits)[start - seen:stop - seen] + first * BLOCK_BYTES * 8 - np.arange(start, stop)
        at, end = start * self.low_bits, stop * self.low_bits
        lows = np.unpackbits(self.low[at // 8:-(-end // 8)], bitorder="little")[at % 8:at % 8 + end - at]
        weights = np.int64(1) << np.arange(self.low_bits, dtype=np.int64)
        return (highs << self.low_bits) + lows.reshape(stop - start, self.low_bits) @ weights
