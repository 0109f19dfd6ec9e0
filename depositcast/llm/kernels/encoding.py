"""Batch tokenization with a word-level cache, so each distinct word is encoded once.

Common pre-tokenizers never let a token span the start of a word. For those, texts are split into
chunks at word boundaries. Most chunks in a corpus repeat, so only cache misses are encoded.
"""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from depositcast.llm.kernels.batches import split_by_text_size
from depositcast.llm.kernels.ragged import Ragged

ID_TYPE = np.dtype("<u4")

# Large slices contain many repeated chunks, which Arrow deduplicates before they reach Python.
ENCODING_SLICE_BYTES = 2 * 2**20
MAX_KNOWN_CHARACTERS = 6 * 2**20
_CHUNKS_PER_BATCH = 20_000
_WORDS_PER_LINE = 200

_BYTE_LEVEL_SPACE = "Ġ"
# The split pattern of word-level BPE vocabularies that drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = dict(
    type="Split", pattern={"Regex": _WORD_PATTERN}, behavior="Removed", invert=True
)
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


_WHITESPACE_MASK = _build_byte_mask(rb"[ \n]")
_LETTER_MASK = _build_byte_mask(rb"[A-Za-z]")
_PUNCTUATION_MASK = _build_byte_mask(rb"[.,]")
# UTF-8 leading bytes that can be neither whitespace nor the "<" that opens a special token.
_VISIBLE_MASK = _build_byte_mask(rb"[!-;=-~\xc3-\xe0\xe4-\xf4]")


class _WordMarks(NamedTuple):
    """Word boundary tokens: those with an end-of-word suffix if `close`, else those with a leading space."""

    ids: np.ndarray
    close: bool

    @classmethod
    def of(cls, model: dict) -> "_WordMarks":
        suffix = model.get("end_of_word_suffix")
        boundary_ids = [
            token_id
            for token, token_id in model["vocab"].items()
            if (
                token.endswith(suffix)
                if suffix
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
        ]
        return cls(np.array(boundary_ids, ID_TYPE), bool(suffix))

    def split(self, ids: np.ndarray) -> Ragged:
        """Split the token ids of concatenated words into one row per word."""
        boundaries = np.flatnonzero(np.isin(ids, self.ids))
        return Ragged(
            ids,
            (
                np.append(0, boundaries + 1)
                if self.close
                else np.append(boundaries, len(ids))
            ),
        )


class Encoder:
    """Tokenizes texts with `encode_chunks`, caching up to `MAX_KNOWN_CHARACTERS` characters of chunks."""

    def __init__(self, definition: str, encode_chunks: Callable[[list[str]], Ragged]):
        config = json.loads(definition)
        self._word_marks = (
            _WordMarks.of(config["model"]) if supports_word_chunking(config) else None
        )
        self._encode_chunks = encode_chunks
        self._known: dict[str, int] = {}
        self._known_ids = Ragged.from_lengths(np.empty(0, ID_TYPE), [])
        self._known_characters = 0

    @classmethod
    def of_library(cls, definition: str) -> "Encoder":
        """Create an encoder backed by `tokenizers` that does not add special tokens, truncate or pad."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(chunks: list[str]) -> Ragged:
            ids = [
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    chunks, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
            return Ragged.from_lengths(flat_ids, list(map(len, ids)))

        return cls(definition, encode_chunks)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Return the token ids of each text, appending `end_id` if given."""
        text_bytes = Ragged.from_bytes(texts)
        boundaries = (
            _find_chunk_boundaries(text_bytes)
            if self._word_marks
            else np.unique(text_bytes.offsets)
        )
        ids = self._look_up(Ragged(text_bytes.values, boundaries).to_bytes())
        offsets = ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        if end_id is None:
            return Ragged(ids.values, offsets)
        return Ragged(
            np.insert(ids.values, offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )

    def _look_up(self, chunks: pa.Array) -> Ragged:
        dict_encoded = chunks.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        cache_rows = np.fromiter(
            map(self._known.get, distinct, repeat(-1)), np.int64, len(distinct)
        )
        misses = distinct[cache_rows < 0]
        cache_rows[cache_rows < 0] = new_rows = len(self._known) + np.arange(
            len(misses)
        )
        miss_batches = np.split(
            misses, range(_CHUNKS_PER_BATCH, len(misses), _CHUNKS_PER_BATCH)
        )
        self._known_ids = Ragged.concat(
            [self._known_ids, *map(self._encode_new, miss_batches)]
        )
        self._known.update(zip(misses, new_rows.tolist()))
        self._known_characters += sum(map(len, misses))
        ids = self._known_ids.take(cache_rows).take(dict_encoded.indices.to_numpy())

        while self._known_characters > MAX_KNOWN_CHARACTERS:
            # Evict the newer half of the cache, since frequent words tend to be seen early.
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_ids = self._known_ids.take(np.arange(len(self._known)))
            self._known_characters = sum(map(len, self._known))
        return ids

    def _encode_new(self, chunks: np.ndarray) -> Ragged:
        """Encode uncached chunks, concatenating plain words into lines to amortise call overhead.

        A call costs about as much as encoding a word. The resulting ids are split at boundary
        tokens, of which each word has at least one. In the rare case that a word has more, fall back
        to encoding every chunk separately.
        """
        if self._word_marks:
            matches = pc.match_substring_regex(
                pa.array(chunks, pa.string()), r"^ \pL+$"
            )
            is_word = matches.to_numpy(zero_copy_only=False)
            lines = list(map("".join, batched(chunks[is_word], _WORDS_PER_LINE)))
            word_ids = self._word_marks.split(self._encode_chunks(lines).values)
            if len(word_ids.lengths) == is_word.sum():
                combined_ids = Ragged.concat(
                    [self._encode_chunks(chunks[~is_word].tolist()), word_ids]
                )
                return combined_ids.take(np.argsort(np.argsort(is_word, kind="stable")))
        return self._encode_chunks(chunks.tolist())


def get_cached_encoder(
    broadcast_value: dict, encoder_factory: Callable[[str], Encoder]
) -> Encoder:
    """Get or create the encoder for a broadcast tokenizer. It is stored in the Python worker's local
    copy of the broadcast value, so later tasks on that worker start with a warm cache.
    """
    if "encoder" not in broadcast_value:
        broadcast_value["encoder"] = encoder_factory(broadcast_value["definition"])
    return broadcast_value["encoder"]


def encode_slices(
    batches: Iterable[pa.RecordBatch], broadcast_value: dict, end_id: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Tokenize a task's rows with `tokenizers`, yielding the `doc_id` column and token ids per slice."""
    for batch in split_by_text_size(batches, ENCODING_SLICE_BYTES):
        encoder = get_cached_encoder(broadcast_value, Encoder.of_library)
        yield batch["doc_id"], encoder.encode(batch["text"], end_id)


def supports_word_chunking(definition: dict) -> bool:
    """Return whether splitting texts with `_find_chunk_boundaries` is known to preserve their token ids."""
    normalizers = _get_component_steps(definition["normalizer"], "normalizers")
    match _get_component_steps(definition["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_chunkable = not normalizers
        case [split, {"type": "ByteLevel", "add_prefix_space": False}] if (
            split == _WORD_SPLIT
        ):
            is_chunkable = all(step in _LOCAL_NORMALIZERS for step in normalizers)
        case _:
            is_chunkable = False
    is_chunkable &= definition["model"]["type"] == "BPE"
    return is_chunkable and all(
        is_literal(token) and re.fullmatch(r"<[^\s.,]*", token["content"])
        for token in definition["added_tokens"]
    )


def is_literal(added_token: dict) -> bool:
    """Return whether a special token matches its exact string regardless of the surrounding text."""
    return not any(
        added_token[option]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _find_chunk_boundaries(texts: Ragged) -> np.ndarray:
    """Return the byte offsets of text boundaries, whitespace before a word, and "." or "," after a letter."""
    data = texts.values.tobytes()
    is_space, is_visible, is_letter, is_punctuation = (
        np.frombuffer(data.translate(mask), bool)
        for mask in (_WHITESPACE_MASK, _VISIBLE_MASK, _LETTER_MASK, _PUNCTUATION_MASK)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    # Never split at the last byte of a text, because the lookahead byte belongs to the next text.
    is_boundary[texts.offsets - 1] = False
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
