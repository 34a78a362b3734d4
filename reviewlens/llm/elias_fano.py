"""Elias-Fano coding of ascending numbers, with select.

``n`` numbers up to ``u`` take about ``n * (2 + log2(u / n))`` bits: the low bits
are stored as they are, the high bits as gaps in unary. The place of every
256th mark is kept too, so one number is found without decoding the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """``values``: non-negative integers in ascending order; equal ones are allowed."""
        values = np.asarray(values, np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, b"", b"", b"")
        low_bits = max(0, int(values[-1] // count).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        marks = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(marks[-1]) + 1, np.uint8)
        high[marks] = 1
        return cls(count, low_bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), marks[::SAMPLE_EVERY].astype("<u4").tobytes())

    def decode(self) -> np.ndarray:
        """All numbers."""
        marks = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.count * self.low_bits)
        low = low.reshape(self.count, self.low_bits).astype(np.int64) @ (np.int64(1) << np.arange(self.low_bits))
        return ((marks - np.arange(self.count)) << self.low_bits) + low

    def select(self, index: int) -> int:
        """The number at ``index``, from one stretch of the high bits and its own low bits."""
        if not 0 <= index < self.count:
            raise IndexError(index)
        samples = np.frombuffer(self.samples, "<u4")
        block = index // SAMPLE_EVERY
        first = int(samples[block]) // 8
        last = int(samples[block + 1]) // 8 + 1 if block + 1 < len(samples) else len(self.high)
        bits = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)[first:last], bitorder="little"))
        bits = bits[bits + 8 * first >= samples[block]]
        high = int(bits[index % SAMPLE_EVERY]) + 8 * first - index
        start = index * self.low_bits
        raw = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8], "little") >> start % 8
        return (high << self.low_bits) | (raw & ((1 << self.low_bits) - 1))
