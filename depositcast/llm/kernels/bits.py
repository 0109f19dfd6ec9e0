"""Hash mixing, bit packing and bitmap utilities."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# A field of this width fits in a single 8-byte read at any bit offset.
MAX_FIELD_BITS = 56


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 mixer, which is bijective and so collision-free."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def read_uint64_at(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Read unaligned little-endian uint64 values. Offsets must not fall in the last 7 bytes of `data`."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[byte_offsets]


def pack_fields(values: np.ndarray, width: int) -> bytes:
    """Bit-pack the lowest `width` bits of each value into a contiguous buffer."""
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :width]
    return np.packbits(bits.ravel(), bitorder="little").tobytes()


def unpack_fields(packed: bytes, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at `indices` from a buffer written by `pack_fields`."""
    bit_offsets = indices * width
    words = read_uint64_at(np.frombuffer(packed + bytes(8), np.uint8), bit_offsets >> 3)
    return (words.view(np.int64) >> (bit_offsets & 7)) & ((1 << width) - 1)


def bitmap(positions: np.ndarray) -> bytes:
    """Build the shortest bitmap with exactly the bits at `positions` set."""
    bits = np.zeros(positions.max(initial=-1) + 1, bool)
    bits[positions] = True
    return np.packbits(bits, bitorder="little").tobytes()


def find_set_bits(bits: bytes) -> np.ndarray:
    """Return the positions of the set bits in a bitmap."""
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
    )
