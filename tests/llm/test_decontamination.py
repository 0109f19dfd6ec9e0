import re
from collections import Counter, defaultdict

import pytest

from depositcast.llm import bloom
from depositcast.llm.decontamination import ContaminationRule, find_contamination
from depositcast.operators import skew
from depositcast.schemas import LONG, STRING, build_struct
from depositcast.sources.small import create_literal_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text

QUESTION_WORDS = [f"q{i}" for i in range(30)]
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(["other", "start", *QUESTION_WORDS[:14]])),
    (3, "Short Item"),
    (4, "lonely"),
    (5, "la di " * 10),
    (6, generate_text(9006, 20_000)[-300:]),
    (None, "an item without id É"),
    (7, None),
    (8, " ... "),
]
ROWS = [
    (1, "Before: " + ", ".join(QUESTION_WORDS).upper() + "!"),
    (2, " ".join(QUESTION_WORDS[:12])),
    (3, " ".join(QUESTION_WORDS[17:])),
    (4, " ".join([*QUESTION_WORDS[5:18], *["filler"] * 247])),
    (5, " ".join([*QUESTION_WORDS[5:18], *["filler"] * 248])),
    (6, " ".join([*QUESTION_WORDS[:8], "changed", *QUESTION_WORDS[9:20]])),
    (7, "item short short_item and LONELY lonelyhood"),
    (7, "item short short_item and LONELY lonelyhood"),
    (8, "di la " * 30),
    (None, "an item without id É"),
    (11, "an item without id é"),
    *[(100 + n, generate_text(n, 60)) for n in range(40)],
    *EDGE_CASE_DOCUMENTS,
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_overlap(rows, items) -> Counter:
    ngram_index, results = defaultdict(set), Counter()
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[start : start + 13])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_items |= item_ids
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(matched_items)),
            is_contaminated,
        ] += 1
    return results


def search(spark, rows, items, rule=ContaminationRule()) -> list:
    benchmark_df = create_literal_df(
        spark, items, build_struct(item_id=LONG, text=STRING)
    )
    return find_contamination(
        make_documents_df(spark, rows), benchmark_df, rule
    ).collect()


def summarize_overlap(results: list) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated)
        for r in results
    )


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []], ids=["odd items", "no items"])
def test_overlap_matches_brute_force_reference(spark, items):
    assert summarize_overlap(search(spark, ROWS, items)) == reference_overlap(
        ROWS, items
    )


def test_overlap_is_unchanged_when_benchmark_exceeds_bloom_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    assert summarize_overlap(search(spark, ROWS, BENCHMARK_ITEMS)) == reference_overlap(
        ROWS, BENCHMARK_ITEMS
    )


def test_lower_containment_extends_prefix_and_tolerates_any_single_word_edit(spark):
    ngram = QUESTION_WORDS[:13]
    rows = [
        (n, " ".join(["intro", *ngram[:n], "changed", *ngram[n + 1 :]]))
        for n in range(13)
    ]
    rows.append((13, " ".join(ngram).replace("q3", "x").replace("q9", "y")))
    results = search(
        spark, rows, [(1, " ".join(ngram))], ContaminationRule(containment=0.7)
    )
    spans = {row.doc_id: list(map(tuple, row.occurrences)) for row in results}
    assert spans == {**dict.fromkeys(range(13), [(1, 14)]), 13: []}
