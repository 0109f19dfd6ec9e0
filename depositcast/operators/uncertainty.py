"""Standard errors and confidence intervals for the AUC."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, percentile, sqrt, struct

from depositcast.functions.numbers import seeded_hash
from depositcast.operators.metrics import (
    CLASSES,
    auc_from_concordance,
    net_concordant_pairs,
    count_labels_by_score,
)
from depositcast.operators.ranking import (
    RANGE_BUCKET_COL,
    with_range_bucket,
    with_running_sums,
)
from depositcast.runtime import materialize
from depositcast.schemas import DOUBLE, LONG, build_struct
from depositcast.spec import SEED

NUM_RESAMPLES = 2_000


def compute_auc_intervals(
    labelled_scores: DataFrame,
    group_cols: Sequence[str],
    num_resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the exact AUC, its standard error and a 95% confidence interval for each group with
    at least two rows of each class.

    The standard error follows DeLong et al., "Comparing the Areas under Two or More Correlated
    Receiver Operating Characteristic Curves" (1988). The interval spans the 2.5th to the 97.5th
    percentile of the AUC over bootstrap resamples, excluding resamples that are missing a class.
    """
    counts = materialize(count_labels_by_score(labelled_scores, group_cols))
    intervals = (
        _bootstrap_auc(counts, group_cols, num_resamples, seed)
        .groupBy(*group_cols)
        .agg(
            percentile("area", 0.025).alias("ci_low"),
            percentile("area", 0.975).alias("ci_high"),
        )
    )
    return _compute_auc_and_std_error(counts, group_cols).join(
        intervals, list(group_cols)
    )


def _compute_auc_and_std_error(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    positives = col("positives")
    negatives = col("negatives")
    total_positives = col("total_positives")
    total_negatives = col("total_negatives")
    cumulative_counts = with_running_sums(counts, group_cols, [desc("proba")], CLASSES)
    eligible_counts = cumulative_counts.filter(
        (total_positives >= 2) & (total_negatives >= 2)
    )
    frac_negatives_below = (
        1 - (col("running_negatives") - negatives / 2) / total_negatives
    )
    frac_positives_above = (col("running_positives") - positives / 2) / total_positives

    def variance_of_mean(placement: Column, count: Column) -> Column:
        n, total = F.sum(count), F.sum(count * placement)
        sum_of_squares = F.sum(count * placement * placement) - total * total / n
        return greatest(sum_of_squares, lit(0.0)) / (n - 1) / n

    variance = variance_of_mean(frac_negatives_below, positives) + variance_of_mean(
        frac_positives_above, negatives
    )
    return eligible_counts.groupBy(*group_cols).agg(
        (F.sum(positives * frac_negatives_below) / F.sum(positives)).alias("roc_acu"),
        sqrt(variance).alias("std_error"),
    )


def _bootstrap_auc(
    counts: DataFrame, group_cols: Sequence[str], num_resamples: int, seed: int
) -> DataFrame:
    """Compute the AUC (`area`) for each group and resample using the Poisson bootstrap.

    Each observation is drawn Poisson(1) times, so n observations with the same score and class are
    drawn Poisson(n) times and tasks need no coordination. The draws depend only on the seed, the
    group and the score. Each range bucket of scores is resampled locally.
    """
    bucket_keys = [RANGE_BUCKET_COL, *group_cols]

    def resample_bucket(bucket: pa.Table) -> pa.Table:
        positives, negatives = np.zeros((2, num_resamples), np.int64)
        net_concordant = np.zeros(num_resamples)
        sorted_counts = bucket.sort_by("proba").select(["ticket", *CLASSES]).to_pydict()
        for row_seed, *class_counts in zip(*sorted_counts.values()):
            rng = np.random.default_rng(row_seed % 2**64)
            new_positives, new_negatives = (
                rng.poisson(count, num_resamples) for count in class_counts
            )
            net_concordant += (
                1.0 * new_positives * negatives - 1.0 * new_negatives * positives
            )
            positives += new_positives
            negatives += new_negatives
        column_names = [*bucket_keys, "resample", *CLASSES, "balance"]
        key_arrays = bucket.select(bucket_keys).take([0] * num_resamples).columns
        return pa.table(
            [
                *key_arrays,
                np.arange(num_resamples),
                positives,
                negatives,
                net_concordant,
            ],
            column_names,
        )

    seeded = counts.withColumn(
        "ticket", seeded_hash(struct(*group_cols, "proba"), "bootstrap", seed)
    )
    bucketed = with_range_bucket(seeded, group_cols, ["proba"])
    sums_schema = build_struct(
        resample=LONG, positives=LONG, negatives=LONG, balance=DOUBLE
    )
    resampled = bucketed.groupBy(bucket_keys).applyInArrow(
        resample_bucket, build_struct(bucketed.select(bucket_keys).schema, sums_schema)
    )
    cross_bucket_pairs = net_concordant_pairs(
        Window.partitionBy(*group_cols, "resample").orderBy(RANGE_BUCKET_COL)
    )
    auc = auc_from_concordance(F.sum("balance"), F.sum("positives"), F.sum("negatives"))
    combined = resampled.withColumn("balance", col("balance") + cross_bucket_pairs)
    return combined.groupBy(*group_cols, "resample").agg(auc.alias("area"))
