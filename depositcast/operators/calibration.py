"""Calibrate scores against observed conversion rates. Training on rebalanced data inflates scores."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    row_number,
    when,
)

from depositcast.days import OUTCOME_WINDOW, DayLike
from depositcast.functions.scores import has_valid_proba
from depositcast.operators.metrics import CLASSES, count_labels_by_score
from depositcast.operators.ranking import with_running_max
from depositcast.runtime import materialize
from depositcast.sources.small import collect_run_keys

SCORE_BINS = 10

_BLOCK_COLUMNS = ("model", "proba", "positives", "n_cases")


def compute_reliability_bins(
    cases: DataFrame, group_cols: Sequence[str], n_bins: int = SCORE_BINS
) -> DataFrame:
    """Compute the mean score, conversion rate and Brier score per group and equal-width score bin."""
    score_bin = least(floor(col("proba") * n_bins), lit(n_bins - 1)).cast("int")
    return cases.groupBy(*group_cols, score_bin.alias("score_bin")).agg(
        count("*").alias("n_cases"),
        F.sum("label").alias("n_positive"),
        avg("proba").alias("mean_proba"),
        avg("label").alias("conversion_rate"),
        avg((col("proba") - col("label")) ** 2).alias("brier_score"),
    )


def fit_isotonic_map(cases: DataFrame) -> DataFrame:
    """Fit an isotonic regression per `model` and return the fitted value for each distinct score."""
    counts = materialize(count_labels_by_score(cases, ["model"]))
    scores = counts.select("model", "proba", _n_cases())
    return with_calibrated_score(scores, fit_isotonic_steps(counts))


def fit_isotonic_steps(counts: DataFrame) -> DataFrame:
    """Fit an isotonic step function per model from the output of `count_labels_by_score`.

    Each step starts at `proba` and has the value `calibrated`. The pool adjacent violators algorithm
    (PAVA) is independent of merge order, so it runs within each range partition first and only the
    remaining blocks are shuffled by model. Their rates are strictly increasing, so n cases leave at
    most about n^(2/3) blocks, and usually far fewer.
    """
    scores = counts.select("model", "proba", "positives", _n_cases())
    partial_blocks = _pool_adjacent_violators(
        scores.repartitionByRange("model", "proba")
    )
    is_first = row_number().over(Window.partitionBy("model").orderBy("proba")) == 1
    return _pool_adjacent_violators(partial_blocks.repartition("model")).select(
        "model",
        when(is_first, 0.0).otherwise(col("proba")).alias("proba"),
        (col("positives") / col("n_cases")).alias("calibrated"),
    )


def with_calibrated_score(
    scores: DataFrame, steps: DataFrame, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add `calibrated`, the step function's value at each score, or null if the model has no steps.

    Step values increase, so a running maximum over the union of steps and scores forward-fills them.
    `tie_break` reduces skew by spreading the rows of a very common score across tasks.
    """
    combined = scores.withColumn("is_score", lit(True)).unionByName(
        steps.withColumn("is_score", lit(False)), allowMissingColumns=True
    )
    filled = with_running_max(
        combined, ["model"], ["proba", "is_score", *tie_break], "calibrated"
    )
    return filled.filter("is_score").drop("is_score")


def calibrate(scores: DataFrame, cases: DataFrame, as_of: DayLike) -> DataFrame:
    """Add a `calibrated` probability to each valid score, fitted on weeks that ended before `as_of`.

    `calibration` records which map was used: 'own_model' if the model has cases in those weeks,
    'all_models' for the pooled fallback, or 'none' if there are no cases and the score is unchanged.
    """
    completed_cases = cases.filter(
        col("predicted_week") <= OUTCOME_WINDOW.before(as_of).first.isoformat()
    )
    counts = materialize(count_labels_by_score(completed_cases, ["model"]))
    valid_scores = scores.filter(has_valid_proba())
    models = collect_run_keys(counts, "model")
    if not models:
        return valid_scores.withColumns(
            {"calibrated": col("proba"), "calibration": lit("none")}
        )

    # Maps are keyed by `model`. The prefix stops a model name from colliding with the pooled key.
    model_key = concat(lit("model "), "model")
    pooled_key = lit("pooled")
    keyed_counts = counts.withColumn("model", explode(array(model_key, pooled_key)))
    counts_by_map = keyed_counts.groupBy("model", "proba").agg(
        *[F.sum(name).alias(name) for name in CLASSES]
    )
    has_own_map = col("scored_by").isin(models)
    keyed_scores = valid_scores.withColumn("scored_by", col("model"))
    keyed_scores = keyed_scores.withColumn(
        "model", when(has_own_map, model_key).otherwise(pooled_key)
    )
    calibrated = with_calibrated_score(
        keyed_scores, fit_isotonic_steps(counts_by_map), tie_break=["user_id"]
    )
    calibration = when(has_own_map, "own_model").otherwise("all_models")
    result = calibrated.withColumns(
        {"model": col("scored_by"), "calibration": calibration}
    )
    return result.drop("scored_by")


def _n_cases() -> Column:
    return (col("positives") + col("negatives")).alias("n_cases")


def _pool_adjacent_violators(blocks: DataFrame) -> DataFrame:
    return blocks.sortWithinPartitions("model", "proba").mapInArrow(
        _pool_partition, blocks.schema
    )


def _pool_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each model's sorted blocks until rates strictly increase. A block keeps its lowest score."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for model, blocks in groupby(rows, key=itemgetter(0)):
        pooled: list[tuple] = []
        for _, min_proba, positives, size in blocks:
            while pooled and pooled[-1][2] * size >= positives * pooled[-1][3]:
                _, min_proba, prev_positives, prev_size = pooled.pop()
                positives = positives + prev_positives
                size = size + prev_size
            pooled.append((model, min_proba, positives, size))
        yield pa.record_batch(list(map(list, zip(*pooled))), names=_BLOCK_COLUMNS)
