import hashlib
import random
from collections import Counter, defaultdict

import pytest

from depositcast.llm.exact_dedup import (
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from depositcast.operators import skew
from depositcast.runtime import materialize
from depositcast.schemas import LONG, build_struct
from depositcast.sources.small import create_literal_df
from tests.comparing import sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

ROWS = [
    *[(n, generate_text(n % 70, 12)) for n in range(100)],
    *[(n, "a third of" + " " * (n % 3) + "the rows") for n in range(100, 160)],
    (200, "tie ab"),
    (None, "ti eab"),
    (199, "tiea b"),
    (201, "tie ab"),
    (202, "TIE AB"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_duplicate_groups(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = b"".join((text or "").encode().split())
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            member[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(normalized).digest(),
        )
        for normalized, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )


def actual_duplicate_groups(spark, **options) -> Counter:
    return Counter(
        sorted_rows(
            find_exact_duplicates(make_documents_df(spark, ROWS), **options).drop(
                "text_hash"
            )
        )
    )


def test_duplicate_groups_match_reference(spark):
    assert actual_duplicate_groups(spark) == reference_duplicate_groups(ROWS)


@pytest.mark.usefixtures("spread_out")
def test_fingerprint_collisions_and_shuffle_joins_do_not_affect_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert actual_duplicate_groups(
        spark, fingerprint_bits=4
    ) == reference_duplicate_groups(ROWS)


def test_multi_level_merge_tree_returns_exact_counts(spark):
    rng = random.Random(0)
    fingerprints = (
        rng.choices([rng.getrandbits(40) for _ in range(900)], k=1000) + [7] * 500
    )
    df = create_literal_df(
        spark, [(value,) for value in fingerprints], build_struct(fingerprint=LONG)
    )
    duplicates_df = find_duplicate_fingerprints(
        materialize(df.repartition(7)), bits=40, fan_in=2
    )
    assert sorted_rows(duplicates_df) == sorted(
        item for item in Counter(fingerprints).items() if item[1] > 1
    )
