"""Shared training utilities for the text classifiers: stratified sampling and an Adam optimiser."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct

from depositcast.functions.numbers import seeded_hash
from depositcast.llm.documents import select_texts
from depositcast.runtime import materialize

MAX_CLASSES = 32


def sample_by_label(
    docs: DataFrame, labels: DataFrame, per_class: int, seed: int
) -> DataFrame:
    """Sample up to `per_class` documents per label, returning `text_hash`, `text`, `label` and `weight`.

    `labels` needs a `doc_id` and an integer `label`. Ids are sampled by seeded hash, and `weight` is
    the inverse sampling rate of the class. Null ids and labels are dropped. An id with multiple
    labels takes the largest, and an id with multiple texts takes the one with the smallest hash.
    Identical texts with the same label are deduplicated.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("long")
    ).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    class_counts = doc_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(f"labels should name at most {MAX_CLASSES} classes")
    class_samples = [
        doc_labels.filter(col("label") == label)
        .orderBy(seeded_hash("doc_id", "labelled sample", seed))
        .limit(per_class)
        .withColumn("weight", lit(max(class_size / per_class, 1.0)))
        for label, class_size in class_counts
    ]
    sampled_ids = reduce(
        DataFrame.union,
        class_samples,
        doc_labels.limit(0).withColumn("weight", lit(1.0)),
    )

    sampled_docs = select_texts(docs).join(broadcast(sampled_ids), "doc_id")
    lowest_hash_text = F.min(struct("text_hash", "text")).alias("one")
    deduplicated = sampled_docs.groupBy("doc_id", "label", "weight").agg(
        lowest_hash_text
    )
    return materialize(deduplicated.select("one.*", "label", "weight").distinct())


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay and `floor` as a lower bound."""
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        params = np.maximum(
            params - rate * (1 - (step - 1) / num_steps) * direction, floor
        )
    return params


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-softplus(-logits))


def softplus(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits)
