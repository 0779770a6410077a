"""Elias-Fano encoding of a non-decreasing sequence, using about 2 + log2(max_value / count) bits per value."""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# The select index samples the position of every Nth set bit, which costs 1/8 bit per value.
SELECT_STEP = 256

_HEADER = struct.Struct("<IIB")


@dataclass(frozen=True)
class EliasFano:
    """An Elias-Fano encoded sequence.

    Value ``i`` stores its ``low_width`` low bits in ``lows`` and sets bit ``i + (value >> low_width)`` of ``highs``.
    Bit order within each byte is little-endian. There must be fewer than 2**30 values.
    """

    count: int
    low_width: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        set_positions = (values >> np.uint64(low_width)).astype(np.int64) + np.arange(
            count
        )
        high_bits = np.zeros((max_value >> low_width) + count, np.uint8)
        high_bits[set_positions] = 1
        lows, highs = (
            np.packbits(bits, bitorder="little")
            for bits in (low_bits[:, :low_width], high_bits)
        )
        return cls(
            count, low_width, lows, highs, set_positions[::SELECT_STEP].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the slice ``[start:stop]``, reading only the bits between the nearest samples."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.empty(0, np.uint64)
        first_bit = int(self.samples[start // SELECT_STEP])
        next_sample = -(-stop // SELECT_STEP)
        end_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        set_positions = first_bit + np.flatnonzero(
            _unpack_bits(self.highs, first_bit, end_bit)
        )
        high = set_positions[start % SELECT_STEP :][: stop - start] - np.arange(
            start, stop
        )

        width = self.low_width
        low_bits = _unpack_bits(self.lows, start * width, stop * width).reshape(
            stop - start, width
        )
        low = low_bits @ (np.uint64(1) << np.arange(width, dtype=np.uint64))
        return high.astype(np.uint64) << np.uint64(width) | low

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.highs), self.low_width)
        return (
            header + self.lows.tobytes() + self.highs.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, high_bytes, low_width = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read(-(-count * low_width // 8)), np.uint8)
        highs = np.frombuffer(stream.read(high_bytes), np.uint8)
        return cls(
            count,
            low_width,
            lows,
            highs,
            np.frombuffer(stream.read(4 * -(-count // SELECT_STEP)), "<u4"),
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
