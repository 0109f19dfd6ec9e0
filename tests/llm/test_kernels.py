import json
from collections import Counter
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depositcast.llm.kernels import encoding
from depositcast.llm.kernels.batches import group_batches_by_key, split_by_text_size
from depositcast.llm.kernels.elias_fano import EliasFano
from depositcast.llm.kernels.encoding import Encoder, supports_word_chunking
from depositcast.llm.kernels.merging import VectorizedBpeMerger, require_byte_level_bpe
from depositcast.llm.kernels.quotient_filter import QuotientFilter
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.kernels.similarity import label_components, match_jaccard_pairs
from depositcast.llm.kernels.words import WHITESPACE_SPLIT_TABLE, Words, shingles
from depositcast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from depositcast.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import generate_text

hypothesis_settings = settings(deadline=None, max_examples=150)

FRAGMENTS = [*" \n\t\r.,'<aAbZ1é́  　\x85\x00中🙂İΣ", "'s", "the", "aaaaaaaaa"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "\n\n"]
edge_case_text = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
text_batches = st.lists(edge_case_text | st.text(max_size=20), min_size=1, max_size=6)


def as_lists(rows: Ragged) -> list[list[int]]:
    return rows.to_lists().to_pylist()


def read_tokenizer_definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


def reference_encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@cache
def encoders(name: str) -> tuple[Tokenizer, Encoder, Encoder]:
    definition = read_tokenizer_definition(name)
    vectorized_encoder = Encoder(definition, VectorizedBpeMerger(definition).encode)
    return (
        Tokenizer.from_str(definition),
        Encoder.of_library(definition),
        vectorized_encoder,
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=400)
@given(texts=text_batches)
@example(texts=["\n\n", ".", "an İa that splits in two"])
def test_chunked_and_vectorized_encoders_match_reference_tokenizer(name, texts):
    tokenizer, chunked_encoder, vectorized_encoder = encoders(name)
    expected = reference_encode(tokenizer, texts)
    assert as_lists(vectorized_encoder.encode(pa.array(texts))) == expected
    assert as_lists(chunked_encoder.encode(pa.array(texts), 2)) == [
        [*ids, 2] for ids in expected
    ]


def test_encoder_is_correct_after_chunk_cache_eviction(monkeypatch):
    monkeypatch.setattr(encoding, "MAX_KNOWN_CHARACTERS", 600)
    tokenizer, encoder, _ = encoders(BYTE_TOKENIZER)
    for seed in range(5):
        texts = [generate_text(seed, 300), "x" * 700]
        assert as_lists(encoder.encode(pa.array(texts))) == reference_encode(
            tokenizer, texts
        )


def test_word_chunking_is_disabled_for_context_dependent_tokenizer():
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    assert supports_word_chunking(definition) and supports_word_chunking(
        json.loads(read_tokenizer_definition(WORD_TOKENIZER))
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    modified_json = json.dumps(definition)
    texts = ["One, two.\nThree", "", "four"]
    assert not supports_word_chunking(definition)
    expected = reference_encode(Tokenizer.from_str(modified_json), texts)
    assert (
        as_lists(Encoder.of_library(modified_json).encode(pa.array(texts))) == expected
    )


def test_merge_creating_lower_rank_pair_is_applied_sequentially():
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    definition["model"]["merges"] = [["ab", "a"], ["a", "b"]]
    modified_json = json.dumps(definition)
    texts = ["abab", "ababab abaab"]
    expected = reference_encode(Tokenizer.from_str(modified_json), texts)
    assert as_lists(VectorizedBpeMerger(modified_json).encode(texts)) == expected


def test_vectorized_merging_requires_byte_level_bpe():
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    with pytest.raises(ValueError, match="byte-level BPE"):
        require_byte_level_bpe({**definition, "pre_tokenizer": {"type": "Whitespace"}})


@hypothesis_settings
@given(text_batches, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    column = pa.array(["left out", *texts])[1:]
    shingle_hashes = as_lists(
        shingles(
            Words.of(column, WHITESPACE_SPLIT_TABLE).hashes(), width, keep_short=True
        )
    )
    pairs = set()
    for text, hashes in zip(texts, shingle_hashes, strict=True):
        words = text.encode().lower().split()
        count = max(len(words) - width + 1, bool(words))
        pairs |= set(
            zip(
                (tuple(words[i : i + width]) for i in range(count)), hashes, strict=True
            )
        )
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@hypothesis_settings
@given(st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=9))
def test_jaccard_matching_is_exact_at_threshold(sets):
    flat = np.array([element for members in sets for element in members], np.uint64)
    adjacency = match_jaccard_pairs(
        Ragged.from_lengths(flat, list(map(len, sets))), Fraction(3, 5)
    )
    for i, j in zip(*np.nonzero(~np.eye(len(sets), dtype=bool))):
        assert adjacency[i, j] == (
            5 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j])
        )
    closure = np.linalg.matrix_power(
        adjacency | np.eye(len(sets), dtype=bool), len(sets)
    )
    assert label_components(adjacency).tolist() == closure.argmax(axis=1).tolist()


@hypothesis_settings
@given(st.integers(1, 700), st.sampled_from([1, 2, 900, 2**40]), st.data())
def test_elias_fano_select_returns_any_slice(size, max_gap, data):
    values = np.random.default_rng(size).integers(max_gap, size=size).cumsum()
    start = data.draw(st.integers(0, size - 1))
    count = data.draw(st.integers(1, size - start))
    selected = EliasFano.encode(values).select(start, count)
    assert selected.tolist() == values[start : start + count].tolist()


def test_elias_fano_uses_about_log_gap_plus_two_bits_per_value():
    encoded = EliasFano.encode(
        np.random.default_rng(0).integers(2000, size=50_000).cumsum()
    )
    assert (
        8 * len(encoded.low_bits + encoded.high_bits + encoded.samples) / encoded.size
        < np.log2(1000) + 2.3
    )
    with pytest.raises(IndexError):
        encoded.select(encoded.size)


@hypothesis_settings
@given(st.sampled_from([1, 3, 9, 56]), st.data())
def test_quotient_filter_merge_preserves_fingerprints_and_counts(bits, data):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 10**11])
    )
    parts = data.draw(st.lists(multiset, min_size=1, max_size=4))
    columns = [
        np.array(sorted(part.items()), np.int64).reshape(-1, 2).T for part in parts
    ]
    merged = QuotientFilter.merge(
        [QuotientFilter.build(*pair, bits) for pair in columns]
    )
    assert list(zip(*merged.entries())) == sorted(
        sum(map(Counter, parts), Counter()).items()
    )


def test_batches_split_by_text_size_and_groups_span_batches():
    batch = pa.record_batch(
        {"text": ["aaa", "", "bb", "c" * 9, "d"], "key": [1, 2, 2, 2, 5]}
    )
    assert [len(part) for part in split_by_text_size([batch, batch[:0]], 5)] == [
        3,
        1,
        1,
    ]
    groups = group_batches_by_key([batch[:2], batch[2:3], batch[:0], batch[3:]], "key")
    assert [group["key"].to_pylist() for group in groups] == [[1], [2, 2, 2], [5]]
