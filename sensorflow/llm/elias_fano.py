"""Elias-Fano coding of non-decreasing numbers: about 2 + log2(range / count) bits each."""

from __future__ import annotations

import numpy as np

#: Every so many numbers, the place of one among the high bits is kept.
SAMPLE = 512


class EliasFano:
    """Numbers stored as packed low bits and a bit vector in which the i-th one,
    at place p, says that the i-th number's high part is p - i."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.count, self.low_bits = count, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.samples = np.frombuffer(samples, "<u4")

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """values: non-negative and non-decreasing."""
        values = np.asarray(values, np.int64)
        n = len(values)
        bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = ((values[:, None] >> np.arange(bits)) & 1).astype(np.uint8)
        ones = (values >> bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, bits, np.packbits(low).tobytes(), np.packbits(high).tobytes(), ones[::SAMPLE].astype("<u4").tobytes())

    def parts(self) -> tuple[bytes, bytes, bytes]:
        return self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()

    def select(self, i: int) -> int:
        """The i-th number, from the few bytes that hold it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte : byte + 256])[skip:])
            if left < len(ones):
                high = byte * 8 + skip + int(ones[left]) - i
                break
            left, byte, skip = left - len(ones), byte + 256, 0
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits + 7) // 8])[first % 8 :][: self.low_bits]
        return (high << self.low_bits) + sum(1 << int(k) for k in np.flatnonzero(bits))

    def values(self) -> np.ndarray:
        """All numbers."""
        high = np.flatnonzero(np.unpackbits(self.high))[: self.count] - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.low_bits).reshape(self.count, self.low_bits)
        return (high << self.low_bits) + (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
