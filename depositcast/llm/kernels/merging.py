"""Vectorized byte-pair encoding (BPE) of pre-tokens stored in flat arrays."""

import json
import re

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from depositcast.llm.kernels.encoding import ID_TYPE, is_literal
from depositcast.llm.kernels.ragged import Ragged, concat_ranges

_NO_MERGE = np.iinfo(np.int32).max
# Byte-level pre-tokenizers map every byte to a code point below this value. Code points from here
# up are used as placeholders for special tokens.
_FIRST_PLACEHOLDER = 0x200
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def require_byte_level_bpe(definition: dict) -> None:
    """Raise `ValueError` unless `VectorizedBpeMerger` can reproduce this tokenizer's token ids."""
    model = definition["model"]
    if not (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and '"ByteLevel"' in json.dumps(definition["pre_tokenizer"])
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(map(is_literal, definition["added_tokens"]))
    ):
        raise ValueError("array merging needs a plain byte-level BPE tokenizer")


class VectorizedBpeMerger:
    """The merge rules of a byte-level BPE tokenizer.

    The library only normalises and splits, so that letters and spaces are those of its own Unicode
    tables. Every merge happens in `merge`.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        model = config["model"]
        special_tokens = config["added_tokens"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""

        # Lookup tables from code point to initial token id, inside a pre-token and at its end.
        self._inner = np.array(
            [0] * _FIRST_PLACEHOLDER + [token["id"] for token in special_tokens],
            np.int64,
        )
        self._final = self._inner.copy()
        for byte in ByteLevel.alphabet():
            self._inner[ord(byte)] = vocabulary[byte]
            self._final[ord(byte)] = vocabulary[byte + suffix]
        self._stand_ins = {
            t["content"]: chr(n)
            for n, t in enumerate(special_tokens, _FIRST_PLACEHOLDER)
        }
        longest_first = sorted(self._stand_ins, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        pair_keys = [
            vocabulary[left] << 32 | vocabulary[right] for left, right in rules
        ]
        order = np.argsort(pair_keys)
        self._pairs = np.append(
            np.array(pair_keys, np.int64)[order], np.iinfo(np.int64).max
        )
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in rules], np.int64
        )
        # If no merge can create a lower-ranked pair, all occurrences of a pair can be merged in one step.
        rank_by_token = {left + right: rank for rank, (left, right) in enumerate(rules)}
        self._ranks_rise = all(
            rank_by_token.get(part, -1) < rank
            for rank, rule in enumerate(rules)
            for part in rule
        )

    def encode(self, texts: list[str]) -> Ragged:
        """Return the token ids of each text after applying all merges."""
        pre_tokens, text_offsets = [], [0]
        for text in texts:
            pre_tokens += self._pre_tokens(text)
            text_offsets.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        symbols = Ragged.from_lengths(
            self._inner[code_points], list(map(len, pre_tokens))
        )
        last_indices = symbols.offsets[1:] - 1
        symbols.values[last_indices] = self._final[code_points[last_indices]]
        merged = self.merge(symbols)
        return Ragged(merged.values.astype(ID_TYPE), merged.offsets[text_offsets])

    def merge(self, sequences: Ragged) -> Ragged:
        """Repeatedly merge the lowest-ranked pair in each sequence until no merge rule applies."""
        symbols = sequences.values.copy()
        lengths = sequences.lengths
        keep_mask = np.ones(len(symbols), bool)
        # Track the positions of the active symbols and the rank of the pair starting at each one.
        positions = np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        ranks = np.where(is_last, _NO_MERGE, self._rank(symbols, np.roll(symbols, -1)))

        while len(positions):
            starts = np.cumsum(lengths) - lengths
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_active = target_ranks != _NO_MERGE
            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & is_active)
            )
            row_indices = np.searchsorted(starts, pair_starts, side="right") - 1
            if not self._ranks_rise:
                row_indices, leftmost = np.unique(row_indices, return_index=True)
                pair_starts = pair_starts[leftmost]

            left_pos = positions[pair_starts]
            right_pos = positions[pair_starts + 1]
            symbols[left_pos], is_last[left_pos] = (
                self._merged[ranks[pair_starts]],
                is_last[right_pos],
            )
            keep_mask[right_pos] = is_active[pair_starts + 1] = False
            ranks[pair_starts] = _NO_MERGE
            lengths = (lengths - np.bincount(row_indices, minlength=len(lengths)))[
                min_ranks != _NO_MERGE
            ]
            positions = positions[is_active]
            ranks = ranks[is_active]

            changed = np.searchsorted(positions, left_pos)
            changed = np.concatenate([changed - 1, changed])
            changed = changed[~is_last[positions[changed]]]
            ranks[changed] = self._rank(
                symbols[positions[changed]], symbols[positions[changed + 1]]
            )

        kept_positions = np.flatnonzero(keep_mask)
        return Ragged(
            symbols[kept_positions], np.searchsorted(kept_positions, sequences.offsets)
        )

    def _rank(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids << 32 | right_ids
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _pre_tokens(self, text: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                pre_tokens.append(self._stand_ins[part])
            else:
                normalised = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pre_tokens += [
                    piece
                    for piece, _ in self._pre_tokenizer.pre_tokenize_str(normalised)
                ]
        return pre_tokens


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the leftmost."""
    run_starts = np.flatnonzero(np.diff(pair_starts, prepend=-2) != 1)
    return pair_starts[
        concat_ranges(0, np.diff(run_starts, append=len(pair_starts))) % 2 == 0
    ]
