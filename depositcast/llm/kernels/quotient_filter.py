"""A counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from depositcast.llm.kernels.bits import (
    bitmap,
    find_set_bits,
    pack_fields,
    unpack_fields,
)
from depositcast.llm.kernels.ragged import Ragged, concat_ranges


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints that is built and read in bulk.

    The high bits of a fingerprint (the quotient) select its home slot, and only the remainder is
    stored. Remainders with the same quotient form a sorted run that starts at the first free slot
    at or after the home slot. The `occupieds` bitmap marks quotients that have a run, and
    `run_ends` marks the last slot of each run. Counts greater than one are encoded as digits after
    the remainder, in slots marked by the `counters` bitmap.
    """

    fingerprint_bits: int
    remainder_bits: int
    occupieds: bytes
    run_ends: bytes
    counters: bytes
    slots: bytes

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        """Build a filter from distinct fingerprints in ascending order and their counts."""
        remainder_bits = max(fingerprint_bits - len(fingerprints).bit_length(), 1)
        n_digits = np.where(counts > 1, -(-np.frexp(counts)[1] // remainder_bits), 0)
        entry_idx = np.repeat(np.arange(len(counts)), n_digits + 1)
        digit_idx = concat_ranges(-1, n_digits + 1)
        is_digit = digit_idx >= 0
        slot_values = fingerprints[entry_idx]
        quotients = slot_values >> remainder_bits
        slot_values[is_digit] = counts[entry_idx[is_digit]] >> (
            remainder_bits * digit_idx[is_digit]
        )

        ranks = np.arange(len(entry_idx))
        positions = np.maximum.accumulate(quotients - ranks) + ranks
        slots = np.zeros(positions.max(initial=-1) + 1, np.int64)
        slots[positions] = slot_values
        run_ends = positions[np.diff(quotients, append=-1) != 0]
        bitmaps = map(bitmap, (quotients, run_ends, positions[is_digit]))
        return cls(
            fingerprint_bits,
            remainder_bits,
            *bitmaps,
            pack_fields(slots, remainder_bits)
        )

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters, summing the counts of equal fingerprints. The merge is lossless: a larger
        filter has longer quotients and shorter remainders, but still encodes the full fingerprint.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # A stable sort detects the presorted runs and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        merged_counts = np.add.reduceat(counts[order], group_starts)
        return cls.build(
            fingerprints[group_starts], merged_counts, filters[0].fingerprint_bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order and their counts."""
        remainder_bits = self.remainder_bits
        quotients = find_set_bits(self.occupieds)
        ends = find_set_bits(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        positions = concat_ranges(starts, ends - starts)
        slot_values = unpack_fields(self.slots, remainder_bits, positions)
        is_digit = np.isin(positions, find_set_bits(self.counters))

        fingerprints = (
            np.repeat(quotients, ends - starts) << remainder_bits
        ) | slot_values
        n_digits = np.diff(np.flatnonzero(~is_digit), append=len(positions)) - 1
        counts = Ragged.from_lengths(
            slot_values[is_digit] << (remainder_bits * concat_ranges(0, n_digits)),
            n_digits,
        )
        return fingerprints[~is_digit], np.maximum(counts.sums(), 1)
