"""Permutation importance: the drop in a forest's ROC AUC when one feature is permuted."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, when
from pyspark.sql.types import ArrayType

from depositcast.functions.numbers import seeded_hash
from depositcast.functions.scores import is_argmax_positive
from depositcast.operators.forest_scoring import (
    cross_join_models,
    estimate_scoring_partitions,
    with_proba,
)
from depositcast.operators.metrics import (
    compute_metrics_from_counts,
    count_labels_by_score,
)
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.schemas import DOUBLE, LONG, build_struct
from depositcast.spec import SEED

NUM_PERMUTATIONS = 8


def compute_permutation_importance(
    matrix: DataFrame,
    trees: DataFrame,
    model: str,
    inputs: Sequence[str] = MODEL_INPUTS,
    shuffles: int = NUM_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact baseline AUC and, per feature, its mean drop over `shuffles` permutations.

    Users are randomly ordered once. Each permutation then circularly shifts the feature by a few
    rows, so every user gets the value of another user chosen uniformly at random. Only rows whose
    value changes are rescored. The result is empty unless both labels are present.
    """
    shuffle_key = seeded_hash("user_id", "shuffle", seed)
    shuffled = matrix.repartition(
        estimate_scoring_partitions(matrix), shuffle_key
    ).sortWithinPartitions(shuffle_key)
    permuted = shuffled.select(*inputs, "label").mapInArrow(
        partial(_generate_permuted_rows, inputs=tuple(inputs), shuffles=shuffles),
        build_struct(
            **dict.fromkeys(inputs, DOUBLE),
            label=LONG,
            first=LONG,
            weights=ArrayType(LONG)
        ),
    )

    scored = with_proba(cross_join_models(permuted, [model]), trees, inputs)
    trial_scores = scored.select(
        "model",
        "proba",
        "label",
        "first",
        posexplode("weights").alias("offset", "weight"),
    ).withColumn("trial", (col("first") + col("offset")).cast("int"))
    trial_keys = ["model", "trial"]
    label_counts = count_labels_by_score(trial_scores, trial_keys, col("weight"))
    metrics = compute_metrics_from_counts(
        label_counts, trial_keys, is_argmax_positive()
    )

    unpermuted_auc = when(col("trial") == len(inputs), col("roc_acu"))
    baseline_auc = F.max(unpermuted_auc).over(Window.partitionBy("model"))
    return metrics.select(
        get(lit(list(inputs)), "trial").alias("input_name"),
        baseline_auc.alias("baseline_auc"),
        (baseline_auc - col("roc_acu")).alias("auc_drop"),
    ).dropna()


def _generate_permuted_rows(
    batches: Iterable[pa.RecordBatch], inputs: tuple[str, ...], shuffles: int
) -> Iterator[pa.RecordBatch]:
    """Yield each user's original row, plus one row per feature and distinct replacement value.

    Trial `i` permutes feature `i`, and the last trial is the unpermuted baseline. `weights` holds
    the number of permutations that produce the row in each trial, starting at trial `first`.
    """
    for batch in batches:
        features = np.column_stack([batch[name].to_numpy() for name in inputs])
        labels = batch["label"].to_numpy()
        unchanged_counts = np.full((len(features), len(inputs) + 1), shuffles)
        for feature_idx in range(len(inputs)):
            values, codes = np.unique(features[:, feature_idx], return_inverse=True)
            permuted_codes = np.column_stack(
                [np.roll(codes, step + 1) for step in range(shuffles)]
            )
            is_changed = permuted_codes != codes[:, None]
            unchanged_counts[:, feature_idx] -= is_changed.sum(axis=1)
            pair_keys = (
                np.nonzero(is_changed)[0] * len(values) + permuted_codes[is_changed]
            )
            unique_keys, pair_counts = np.unique(pair_keys, return_counts=True)
            row_idx, value_idx = np.divmod(unique_keys, len(values))
            permuted_rows = features[row_idx]
            permuted_rows[:, feature_idx] = values[value_idx]
            yield _build_permuted_batch(
                permuted_rows,
                inputs,
                labels[row_idx],
                feature_idx,
                pair_counts[:, None],
            )
        yield _build_permuted_batch(features, inputs, labels, 0, unchanged_counts)


def _build_permuted_batch(
    features: np.ndarray,
    inputs: tuple[str, ...],
    labels: np.ndarray,
    first_trial: int,
    weights: np.ndarray,
) -> pa.RecordBatch:
    offsets = np.arange(len(weights) + 1) * weights.shape[1]
    return pa.record_batch(
        {
            **dict(zip(inputs, features.T)),
            "label": labels,
            "first": np.full(len(features), first_trial),
            "weights": pa.ListArray.from_arrays(offsets, weights.ravel()),
        }
    )
