"""Elias-Fano coding of an ascending sequence, as in Vigna, "Quasi-succinct Indices" (2013)."""

from typing import NamedTuple

import numpy as np

from depositcast.llm.kernels.bits import (
    MAX_FIELD_BITS,
    bitmap,
    find_set_bits,
    pack_fields,
    unpack_fields,
)

SAMPLE_INTERVAL = 128


class EliasFano(NamedTuple):
    """A sorted sequence of `size` integers up to `u`, in at most `2.25 + log2(u / size)` bits each, rounded up.

    The lowest `low_width` bits of each value are bit-packed in `low_bits`. The high part of value
    `i` is encoded by setting bit `high + i` of `high_bits`. `samples` holds the position of every
    128th set bit, so a lookup does not have to scan the bitmap from the start.
    """

    size: int
    low_width: int
    low_bits: bytes
    high_bits: bytes
    samples: bytes

    @classmethod
    def encode(cls, sorted_values: np.ndarray) -> "EliasFano":
        size = len(sorted_values)
        mean_gap = int(sorted_values.max(initial=0)) // max(size, 1)
        low_width = min(max(mean_gap.bit_length() - 1, 0), MAX_FIELD_BITS)
        set_bits = (sorted_values >> low_width) + np.arange(size)
        samples = set_bits[::SAMPLE_INTERVAL].astype("<u4").tobytes()
        return cls(
            size,
            low_width,
            pack_fields(sorted_values, low_width),
            bitmap(set_bits),
            samples,
        )

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """Decode `count` values starting at index `first`, scanning only between the enclosing samples."""
        if not 0 <= first < first + count <= self.size:
            raise IndexError(
                f"{count} numbers from {first} on are not among {self.size}"
            )
        samples = np.frombuffer(self.samples, "<u4")
        start_sample, offset = divmod(first, SAMPLE_INTERVAL)
        end_sample = (first + count - 1) // SAMPLE_INTERVAL + 1
        start_byte = int(samples[start_sample]) // 8
        end_byte = (
            int(samples[end_sample]) // 8 + 1 if end_sample < len(samples) else None
        )

        set_bits = find_set_bits(self.high_bits[start_byte:end_byte]) + 8 * start_byte
        indices = np.arange(first, first + count)
        high_parts = (
            set_bits[set_bits >= samples[start_sample]][offset : offset + count]
            - indices
        )
        return (high_parts << self.low_width) | unpack_fields(
            self.low_bits, self.low_width, indices
        )
