"""Score document quality with ordinal regression on graded ratings.

This is the cumulative-link model of McCullagh, "Regression Models for Ordinal Data" (1980). A
single weight vector over hashed text features gives each document a latent score, and ordered
thresholds divide the score range into grades:

    P(grade >= k) = sigmoid(score - threshold[k])

Because all grades share the weights, the cumulative probabilities never cross, and rare grades
benefit from the training data of common ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, FloatType

from depositcast.llm.documents import DOC_KEY_SCHEMA, select_texts
from depositcast.llm.fitting import sample_by_label, minimise_with_adam, sigmoid
from depositcast.llm.kernels.batches import split_by_text_size
from depositcast.llm.kernels.bits import mix64
from depositcast.llm.kernels.ragged import Ragged
from depositcast.llm.kernels.words import (
    WHITE_SPACE,
    Words,
    build_translation_table,
    shingles,
)
from depositcast.schemas import DOUBLE, INT, LONG, build_struct

GRADES_SCHEMA = build_struct(
    DOC_KEY_SCHEMA, expected_grade=DOUBLE, likeliest_grade=LONG, tail_probability=DOUBLE
)

MAX_HASH_BITS = 22
_CASE_SENSITIVE_TABLE = build_translation_table(WHITE_SPACE, fold_case=False)
_MIN_THRESHOLD_GAP = 1e-3
_VECTORS_SCHEMA = build_struct(
    text_hash=LONG,
    label=LONG,
    weight=DOUBLE,
    slots=ArrayType(INT),
    values=ArrayType(FloatType()),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training configuration for the quality model.

    Training samples at most `documents_per_grade` documents of each grade. The model has
    `2 ** hash_bits` weights, and `shrinkage` is their L2 penalty per sampled document.
    """

    documents_per_grade: int = 2_000
    hash_bits: int = 16
    shrinkage: float = 1e-4
    steps: int = 120
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be 1 to {MAX_HASH_BITS}")


class QualityModel(NamedTuple):
    """A fitted model: ascending grades, thresholds for all but the lowest, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Return the probability of each grade for each latent score."""
        bounds = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return -np.diff(sigmoid(scores[:, None] - bounds), axis=1)


def fit_quality(
    docs: DataFrame, ratings: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit the model on `ratings`, which has a `doc_id` and an integer `grade` (higher is better).

    Sampling and feature hashing run in Spark; only the sparse vectors are collected to the driver.
    Rows with a null ID or grade are dropped, and an ID with several grades uses the highest. If only
    one grade occurs, the model always predicts it; with no ratings, it always predicts 0.
    """
    labels_df = ratings.select("doc_id", col("grade").alias("label"))
    sample_df = sample_by_label(
        docs, labels_df, settings.documents_per_grade, settings.seed
    )

    def vectorise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            rows, slots, values = _extract_hashed_features(
                batch["text"], 2**settings.hash_bits
            )
            order, row_lengths = np.argsort(rows, kind="stable"), np.bincount(rows)
            feature_columns = [
                Ragged.from_lengths(flat[order], row_lengths).to_lists()
                for flat in (slots, values)
            ]
            yield pa.record_batch(
                batch.select(_VECTORS_SCHEMA.names[:3]).columns + feature_columns,
                _VECTORS_SCHEMA.names,
            )

    vectors = sample_df.mapInArrow(vectorise_partition, _VECTORS_SCHEMA).toArrow()
    vectors = vectors.sort_by([("text_hash", "ascending"), ("label", "ascending")])
    return _fit_cumulative_link(vectors, settings)


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    least_grade: int,
    selection_threshold: float = 0.5,
) -> DataFrame:
    """Predict a quality grade for each row.

    Returns `doc_id`, `text_hash`, `expected_grade`, `likeliest_grade`, `tail_probability` (the
    probability of `least_grade` or higher) and `selected` (whether that probability is at least
    `selection_threshold`).

    Runs in a single pass with no shuffle, and predictions depend only on the text. A null or empty
    text is scored as having no words, and long texts are not truncated. Ties for the most likely
    grade resolve to the lowest. Null IDs and duplicate rows each produce an output row, extra
    columns are ignored, and empty input produces an empty result.
    """

    def grade_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            rows, slots, values = _extract_hashed_features(
                batch["text"], len(model.weights)
            )
            grade_probs = model.probabilities(
                np.bincount(rows, model.weights[slots] * values)
            )
            predictions = [
                (grade_probs * model.grades).sum(axis=1),
                model.grades[grade_probs.argmax(axis=1)],
                grade_probs[:, model.grades >= least_grade].sum(axis=1).clip(0, 1),
            ]
            yield pa.record_batch(
                batch.select(DOC_KEY_SCHEMA.names).columns + predictions,
                GRADES_SCHEMA.names,
            )

    graded_df = select_texts(docs).mapInArrow(grade_partition, GRADES_SCHEMA)
    return graded_df.withColumn(
        "selected", col("tail_probability") >= selection_threshold
    )


def _extract_hashed_features(
    texts: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in sparse COO format: row indices, hash slots and values.

    The feature groups are words, word suffixes (which capture case and stray symbols), and binned
    values of the word count, distinct-word ratio and distinct-trigram ratio. Each group is
    L2-normalised so that long and short texts are on the same scale.
    """
    words = Words.of(texts, _CASE_SENSITIVE_TABLE)
    word_hashes = words.hashes()
    trigrams = shingles(word_hashes, 3, keep_short=True)
    feature_groups = [word_hashes.distinct(), words.endings(2).hashes().distinct()]
    text_stats = (
        np.log2(words.counts + 1),
        8 * np.sqrt(feature_groups[0][0].lengths / np.maximum(words.counts, 1)),
        8 * trigrams.distinct()[0].lengths / np.maximum(trigrams.lengths, 1),
    )
    ones = np.ones(len(texts), np.int64)
    for stat_index, stat in enumerate(text_stats):
        feature_hashes = mix64(stat.astype(np.uint64) * len(text_stats) + stat_index)
        feature_groups.append((Ragged.from_lengths(feature_hashes, ones), ones))

    rows, slots, values = [], [], []
    for feature_hashes, counts in feature_groups:
        rows.append(feature_hashes.owners())
        slots.append((feature_hashes.values & (n_slots - 1)).astype(np.int32))
        frequencies = counts / Ragged(counts, feature_hashes.offsets).sums()[rows[-1]]
        values.append(np.sqrt(frequencies, dtype=np.float32))
    return np.concatenate(rows), np.concatenate(slots), np.concatenate(values)


def _fit_cumulative_link(vectors: pa.Table, settings: QualitySettings) -> QualityModel:
    """Fit the cumulative-link model by maximising the L2-penalised likelihood.

    Thresholds are parameterised as the lowest threshold followed by successive gaps. A lower bound
    on the gaps keeps the thresholds ordered.
    """
    n_slots = 2**settings.hash_bits
    grades, ranks = np.unique(vectors["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        only_grade = grades if len(grades) else np.array([0])
        return QualityModel(only_grade, np.empty(0), np.zeros(n_slots))
    slots = Ragged.from_lists(vectors["slots"].combine_chunks())
    values = Ragged.from_lists(vectors["values"].combine_chunks()).values
    slot_indices = slots.values.astype(np.intp)
    sample_weights = vectors["weight"].to_numpy() / vectors["weight"].to_numpy().sum()

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:n_slots]
        bounds = np.concatenate([[-np.inf], np.cumsum(params[n_slots:]), [np.inf]])
        scores = Ragged(weights[slot_indices] * values, slots.offsets).sums()
        p_at_least = sigmoid(scores - bounds[ranks])
        p_above = sigmoid(scores - bounds[ranks + 1])
        # log P(grade) = log(p_at_least) + log(1 - p_above) + log(1 - exp(-threshold gap))
        grad_gap = 1 / np.expm1(np.diff(bounds))[ranks]
        grad_lower = np.bincount(ranks, sample_weights * (1 - p_at_least + grad_gap))[
            1:
        ]
        grad_upper = np.bincount(ranks, sample_weights * (-p_above - grad_gap))[:-1]
        grad_scores = np.repeat(
            sample_weights * (p_at_least + p_above - 1), slots.lengths
        )
        grad_weights = (
            np.bincount(slot_indices, grad_scores * values, n_slots)
            + settings.shrinkage * weights
        )
        return np.concatenate(
            [grad_weights, np.cumsum((grad_lower + grad_upper)[::-1])[::-1]]
        )

    grade_cdf = np.cumsum(np.bincount(ranks, sample_weights))[:-1]
    initial_params = np.concatenate(
        [np.zeros(n_slots), np.diff(np.log(grade_cdf / (1 - grade_cdf)), prepend=0)]
    )
    min_params = np.where(
        np.arange(len(initial_params)) > n_slots, _MIN_THRESHOLD_GAP, -np.inf
    )
    fitted_params = minimise_with_adam(
        compute_gradient, initial_params, settings.steps, rate=0.3, floor=min_params
    )
    return QualityModel(
        grades, np.cumsum(fitted_params[n_slots:]), fitted_params[:n_slots]
    )
