from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from depositcast.llm.packing import (
    PackingSettings,
    Piece,
    pack_documents,
    plan_sequences,
)
from depositcast.llm.queries import WORD_TOKENIZER
from depositcast.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
)

TIERS = (16, 64, 256)
ROWS = [
    (n, generate_text(n, (n * 7) % 23 if n % 3 else n % 150)) for n in range(900)
] + EDGE_CASE_DOCUMENTS


@settings(deadline=None)
@given(st.lists(st.integers(1, 700), max_size=40))
def test_plan_packs_each_token_once_and_pads_only_last_sequence(lengths):
    plan = list(plan_sequences(lengths, TIERS))
    pieces = [piece for _, sequence_pieces in plan for piece in sequence_pieces]
    packed_positions = sorted(
        (p.document, p.start + i) for p in pieces for i in range(p.length)
    )
    assert packed_positions == [
        (doc_index, i)
        for doc_index, length in enumerate(lengths)
        for i in range(length)
    ]
    padding = [
        tier - sum(piece.length for piece in sequence_pieces)
        for tier, sequence_pieces in plan
    ]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_fills_gaps_with_whole_shorter_tier_documents_before_splitting():
    assert list(plan_sequences([200, 50, 12, 10], TIERS)) == [
        (256, [Piece(200, 0, 0), Piece(50, 1, 0), Piece(6, 3, 0)]),
        (16, [Piece(12, 2, 0), Piece(4, 3, 6)]),
    ]


@pytest.mark.parametrize(
    "wrong", [{"tiers": ()}, {"tiers": (64, 64)}, {"device_tokens": 100}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        PackingSettings(**wrong)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("packing") / "corpus")
    small_settings = PackingSettings(
        TIERS, devices=2, device_tokens=512, pool_tokens=5000
    )
    return pack_documents(
        make_documents_df(spark, ROWS),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        2,
        small_settings,
    )


def test_stored_sequences_contain_every_token_exactly_once(corpus):
    pieces = corpus.pieces().toArrow().to_pylist()
    stored_tokens = Counter(
        (piece["doc_id"], piece["doc_tokens"], position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece["ids"], "<u4").tolist(), piece["start"]
        )
    )
    encoded = zip(ROWS, reference_token_ids(WORD_TOKENIZER, [text for _, text in ROWS]))
    assert stored_tokens == Counter(
        (doc_id, len(ids) + 1, position, token)
        for (doc_id, _), ids in encoded
        for position, token in enumerate([*ids, 2])
    )


def test_sequences_are_contiguous_with_minimal_padding(corpus):
    sequences = corpus.sequences().collect()
    for sequence in sequences:
        lengths = np.array([piece.length for piece in sequence.pieces])
        assert [piece.offset for piece in sequence.pieces] == (
            lengths.cumsum() - lengths
        ).tolist()
        assert (
            lengths.sum()
            == sequence.n_tokens
            == len(sequence.ids) // 4
            <= sequence.tier
        )
        assert sequence.attention_cost == (lengths**2).sum()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert len({sequence.tier for sequence in sequences}) > 1
    assert sum(s.n_tokens for s in sequences) > 0.995 * sum(s.tier for s in sequences)


def test_schedule_balances_devices_and_orders_steps_by_attention_cost(corpus):
    costs_df = corpus.sequences().select("sequence_id", "attention_cost")
    schedule = corpus.schedule().join(costs_df, "sequence_id").toPandas()
    assert len(schedule) == costs_df.count()
    for tier, tier_rows in schedule.groupby("tier"):
        step_costs = tier_rows.groupby("step")["attention_cost"]
        assert (
            step_costs.min().to_numpy()[:-1] >= step_costs.max().to_numpy()[1:]
        ).all()
        for _, step_rows in tier_rows[
            tier_rows["step"] < tier_rows["step"].max()
        ].groupby("step"):
            device_costs = step_rows.groupby("device")["attention_cost"]
            assert device_costs.size().tolist() == [512 // tier] * 2
            assert np.ptp(device_costs.sum()) <= np.ptp(step_rows["attention_cost"])
