"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from depositcast.llm.kernels.bits import GOLDEN_GAMMA, read_uint64_at, mix64
from depositcast.llm.kernels.ragged import Ragged, concat_ranges, gather_slices

WHITE_SPACE = " \t\n\x0b\x0c\r"

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_translation_table(separators: str, fold_case: bool = True) -> bytes:
    """Build a byte translation table that maps ASCII `separators` to spaces and optionally lowercases A-Z."""
    uppercase = string.ascii_uppercase if fold_case else ""
    source = separators + uppercase
    target = " " * len(separators) + uppercase.lower()
    return bytes.maketrans(source.encode(), target.encode())


WHITESPACE_SPLIT_TABLE = build_translation_table(WHITE_SPACE)
ALPHANUMERIC_TABLE = build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class Words(NamedTuple):
    """Tokenized texts. Word `i` is `data[starts[i]:ends[i]]`, and text `t` starts at word `offsets[t]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize texts using a table from `build_translation_table`. Non-ASCII characters are
        never treated as separators."""
        raw = Ragged.from_bytes(texts)
        data = np.frombuffer(
            raw.values.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        is_continuation = np.zeros_like(in_word)
        is_continuation[1:] = in_word[1:] & in_word[:-1]
        is_continuation[raw.offsets] = False
        starts = np.flatnonzero(in_word ^ is_continuation)
        ends = np.flatnonzero(in_word[:-1] ^ is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, raw.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> Ragged:
        """Return the hash of each word, with one row per text."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self._lane(self.starts, lengths) + lengths.view(np.uint64) * GOLDEN_GAMMA
        )

        long_idx = np.flatnonzero(lengths > 8)
        n_extra_lanes = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_extra_lanes)
        lane_offsets = 8 * concat_ranges(1, n_extra_lanes)
        lanes = self._lane(
            self.starts[word_idx] + lane_offsets, lengths[word_idx] - lane_offsets
        )
        lane_hashes = mix64(lanes ^ mix64(lane_offsets.view(np.uint64)))
        hashes[long_idx] = mix64(
            hashes[long_idx] + Ragged.from_lengths(lane_hashes, n_extra_lanes).sums()
        )
        return Ragged(hashes, self.offsets)

    def beginnings(self, size: int) -> "Words":
        """Return each word's prefix of up to `size` bytes."""
        return self._replace(ends=np.minimum(self.ends, self.starts + size))

    def endings(self, size: int) -> "Words":
        """Return each word's suffix of up to `size` bytes."""
        return self._replace(starts=np.maximum(self.starts, self.ends - size))

    def _lane(self, starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return (
            read_uint64_at(self.data, starts)
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )


def shingles(word_hashes: Ragged, width: int, keep_short: bool = False) -> Ragged:
    """Return the hash of every `width`-word shingle in text order, with one row per text.

    With `keep_short`, a non-empty text with fewer than `width` words yields a single shingle of all
    its words. Its hash is the same as if `width` were equal to the text's word count.
    """
    word_counts = word_hashes.lengths
    padding = width - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
    )
    window_hashes = padded[padding:].copy()
    for offset in reversed(range(padding)):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += padded[offset : offset + len(window_hashes)]
    min_shingles = np.minimum(word_counts, int(keep_short))
    starts = word_hashes.offsets[:-1] + padding * np.arange(len(word_counts))
    return gather_slices(
        mix64(window_hashes), starts, np.maximum(word_counts - padding, min_shingles)
    )
