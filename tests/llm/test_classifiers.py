import random
import re
from collections import Counter

import numpy as np
import pytest

from depositcast.llm.fitting import sample_by_label
from depositcast.llm.quality import QualitySettings, fit_quality, grade_documents
from depositcast.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from depositcast.schemas import LONG, build_struct
from depositcast.sources.small import create_literal_df
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
)

# Synthetic toxic words, used only in tests.
TOXIC_WORDS = ["zorgling", "blarvish", "quönkle"]
EDGE_CASE_LABELS = [
    (None, 1),
    (9001, 0),
    (9002, None),
    (9004, 0),
    (9004, 0),
    (9005, 0),
    (123_456, 1),
]


def add_toxic_words(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, rng.randint(1, 2)):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def generate_noisy_text(seed: int, grade: int) -> str:
    """Generate text corrupted with symbols. Lower grades (of 1, 2, 4 and 5) get more noise."""
    rng = random.Random(seed)
    noise_rate = {1: 0.9, 2: 0.45, 4: 0.15, 5: 0}[grade]
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_text(seed, 200).split()
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_text(n, 80) if n % 5 else add_toxic_words(generate_text(n, 80), n))
        for n in range(500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(500)] + EDGE_CASE_LABELS
    labels_df = create_literal_df(
        spark, label_rows, build_struct(doc_id=LONG, toxic=LONG)
    )
    return fit_toxicity(make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS), labels_df)


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity):
    texts = [
        "İ 🙂 pé ba. Ce “QUÖNKLE” di! Fo gu.\nHa zorgling je\nKi lo.",
        f"{generate_text(7000, 30_000)}. Ba blarvish ce. Di fo.",
        generate_text(7001, 30_000),
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), toxicity)
    rows = sorted(scored_df.collect())
    assert [
        [texts[row.doc_id][s.start : s.end] for s in row.offending] for row in rows
    ] == [
        ["Ce “QUÖNKLE” di", "Ha zorgling je"],
        ["Ba blarvish ce"],
        [],
    ]
    assert [row.score >= 0.7 for row in rows] == [True, True, False]
    non_toxic_proba = np.prod([1 - sentence.score for sentence in rows[0].offending])
    assert 1 - rows[0].score == pytest.approx(
        non_toxic_proba / (1 + np.exp(toxicity.leak))
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_edge_case_documents_get_low_toxicity_scores(spark, toxicity):
    rows = score_toxicity(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, partitions=8), toxicity
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
    assert all(0 < row.score < 0.1 and not row.offending for row in rows)


@pytest.mark.usefixtures("spread_out")
def test_drops_toxic_rows_in_single_pass_without_join(spark, toxicity):
    toxic_rows = [
        (doc_id, add_toxic_words(generate_text(8000, 80), 8000))
        for doc_id in (8000, 9004, None)
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS + toxic_rows)
    filtered_df = drop_toxic(docs_df, toxicity, toxic_from=0.7)
    assert filtered_df.schema == docs_df.schema
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert re.findall("EvalPython|Exchange|Join", get_executed_plan(filtered_df)) == [
        "EvalPython"
    ]


def test_empty_labels_yield_low_toxicity_and_constant_grades(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    labels_df = create_literal_df(
        spark, [], build_struct(doc_id=LONG, toxic=LONG, grade=LONG)
    )
    assert max(
        sorted_rows(score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)), "score")
    ) < (0.01,)
    graded_df = grade_documents(docs_df, fit_quality(docs_df, labels_df), least_grade=1)
    assert set(sorted_rows(graded_df, "expected_grade", "tail_probability")) == {(0, 0)}


def test_ordinal_regression_predicts_grades_of_held_out_documents(spark):
    grades = [(n, (1, 2, 4, 5)[n % 4]) for n in range(800)]
    docs_df = make_documents_df(
        spark,
        [(n, generate_noisy_text(n, grade)) for n, grade in grades]
        + EDGE_CASE_DOCUMENTS,
    )
    rating_rows = [*grades[:600], (None, 1), (9001, 1), (9002, None), (3, 1)]
    ratings_df = create_literal_df(
        spark, rating_rows, build_struct(doc_id=LONG, grade=LONG)
    )
    model = fit_quality(docs_df, ratings_df, QualitySettings(documents_per_grade=120))
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )

    graded_pdf = grade_documents(docs_df, model, least_grade=4).toPandas()
    assert len(graded_pdf) == 800 + len(EDGE_CASE_DOCUMENTS)
    assert graded_pdf["expected_grade"].between(1, 5).all()
    assert (
        graded_pdf.sort_values("expected_grade")["tail_probability"].diff().min()
        > -1e-9
    )
    holdout_pdf = graded_pdf[graded_pdf["doc_id"].between(600, 799)].sort_values(
        "doc_id"
    )
    true_grades = np.array([grade for _, grade in grades[600:]])
    assert (holdout_pdf["likeliest_grade"] == true_grades).mean() > 0.9
    assert (holdout_pdf["selected"] == (true_grades >= 4)).mean() > 0.97


def test_stratified_sample_is_capped_weighted_and_order_independent(spark):
    rows = [(n, f"text {n}") for n in range(300)]
    label_rows = [(n, int(n < 30)) for n in range(300)]

    def draw_sample(step: int) -> list[tuple]:
        labels_df = create_literal_df(
            spark, label_rows[::step], build_struct(doc_id=LONG, label=LONG)
        )
        sample_df = sample_by_label(
            make_documents_df(spark, rows[::step]), labels_df, per_class=45, seed=1
        )
        return sorted_rows(sample_df, "label", "weight", "text")

    sample = draw_sample(1)
    assert [row[:2] for row in sample] == [(0, 6.0)] * 45 + [(1, 1.0)] * 30
    assert sample == draw_sample(-1)
