"""Exact classification metrics for any number of groups of any size.

Input rows have a `proba` and a binary `label`. Metrics are built on `count_labels_by_score`,
which aggregates the input to one row per distinct score before any sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.window import WindowSpec

from depositcast.functions.numbers import divide_or_zero
from depositcast.functions.scores import decision_quality, meets_threshold
from depositcast.operators.ranking import (
    RANGE_BUCKET_COL,
    with_range_bucket,
    with_row_number,
    with_running_sums,
)
from depositcast.schemas import CONFUSION, METRICS
from depositcast.spec import DECISION_THRESHOLD

CLASSES = ("positives", "negatives")

# Use decimals because pair counts overflow 64-bit integers at about six billion rows.
_PAIR_COUNT_TYPE = "decimal(18,0)"


def count_labels_by_score(
    labelled_scores: DataFrame, by: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct `proba`, optionally weighted."""
    weight = lit(1) if weight is None else weight
    return labelled_scores.groupBy(*by, "proba").agg(
        F.sum(weight * col("label")).alias("positives"),
        F.sum(weight * (1 - col("label"))).alias("negatives"),
    )


def compute_classification_metrics(
    labelled_scores: DataFrame,
    by: Sequence[str],
    is_predicted_positive: Column,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Compute F1, precision, recall, ROC AUC and the confusion matrix for each non-empty group.

    The group maximum of each column in `greatest` precedes the metrics in the output.
    `is_predicted_positive` is a predicate on `proba`. AUC is null for groups with only one class.
    """
    counts = count_labels_by_score(labelled_scores, [*by, *greatest])
    return compute_metrics_from_counts(counts, by, is_predicted_positive, greatest)


def compute_metrics_from_counts(
    counts: DataFrame,
    by: Sequence[str],
    is_predicted_positive: Column,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Compute classification metrics from the output of `count_labels_by_score`.

    AUC is derived from the `balance` column: concordant pairs minus discordant pairs. This is
    computed within each score range bucket and then between buckets, so no window has to process
    all of a group's scores in one task.
    """
    positives = col("positives")
    negatives = col("negatives")
    max_aggs = [F.max(name).alias(name) for name in greatest]
    sum_aggs = [F.sum(name).alias(name) for name in (*CLASSES, "tp", "fp", "balance")]

    bucketed = with_range_bucket(counts, by, ["proba"]).withColumns(
        {
            "tp": when(is_predicted_positive, positives).otherwise(0),
            "fp": when(is_predicted_positive, negatives).otherwise(0),
            "balance": net_concordant_pairs(
                Window.partitionBy(RANGE_BUCKET_COL, *by).orderBy("proba")
            ),
        }
    )
    bucket_totals = bucketed.groupBy(RANGE_BUCKET_COL, *by).agg(*max_aggs, *sum_aggs)
    cross_bucket_concordance = net_concordant_pairs(
        Window.partitionBy(*by).orderBy(RANGE_BUCKET_COL)
    )
    group_totals = (
        bucket_totals.withColumn("balance", col("balance") + cross_bucket_concordance)
        .groupBy(*by)
        .agg(*max_aggs, *sum_aggs)
        .withColumns({"tn": negatives - col("fp"), "fn": positives - col("tp")})
    )
    metrics = group_totals.withColumns(
        {
            **decision_quality(col("tp"), col("fp"), col("fn")),
            "roc_acu": auc_from_concordance(col("balance"), positives, negatives),
        }
    )
    return metrics.select(*by, *greatest, *METRICS.names, *CONFUSION.names)


def net_concordant_pairs(ascending_window: WindowSpec) -> Column:
    """Return concordant minus discordant pairs between a row and earlier rows; ties cancel out."""
    positives, negatives = (col(name).cast(_PAIR_COUNT_TYPE) for name in CLASSES)
    cumulative_positives, cumulative_negatives = (
        F.sum(name).over(ascending_window).cast(_PAIR_COUNT_TYPE) for name in CLASSES
    )
    return positives * cumulative_negatives - negatives * cumulative_positives


def auc_from_concordance(
    net_concordant: Column, positives: Column, negatives: Column
) -> Column:
    """Return ROC AUC: the fraction of concordant positive-negative pairs, counting ties as half."""
    total_pairs = positives.cast(_PAIR_COUNT_TYPE) * negatives.cast(_PAIR_COUNT_TYPE)
    return try_divide(
        (total_pairs + net_concordant).cast("double"), 2 * total_pairs.cast("double")
    )


def compute_threshold_curve(labelled_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC and precision-recall curve points, one per group and distinct score."""
    tp = col("running_positives")
    fp = col("running_negatives")
    metric_cols = decision_quality(tp, fp, col("total_positives") - tp)
    return _compute_cumulative_counts(labelled_scores, by).select(
        *by,
        col("proba").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        *[value.alias(name) for name, value in metric_cols.items()],
        divide_or_zero(fp, "total_negatives").alias("false_positive_rate"),
    )


def find_best_thresholds(labelled_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's highest threshold that maximises F1, and F1 at the default threshold."""
    curve_point = struct(
        "f1_score",
        "threshold",
        "precision",
        "recall",
        (col("tp") + col("fp")).alias("n_selected"),
    )
    threshold_meeting_default = when(
        meets_threshold(DECISION_THRESHOLD, "threshold"), col("threshold")
    )
    best_points = (
        compute_threshold_curve(labelled_scores, by)
        .groupBy(*by)
        .agg(
            F.max(curve_point).alias("best"),
            zeroifnull(min_by("f1_score", threshold_meeting_default)).alias(
                "default_f1_score"
            ),
        )
    )
    fields = ("threshold", "f1_score", "precision", "recall", "n_selected")
    return best_points.select(
        *by, *[f"best.{name}" for name in fields], "default_f1_score"
    )


def compute_decile_lift(labelled_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute conversions, lift and cumulative gain per group and decile of descending score."""
    ranked = with_row_number(
        labelled_scores.select(*by, "proba", "user_id", "label"),
        by,
        [desc("proba"), "user_id"],
    )
    decile = expr("1 + 10 * (position - 1) div group_size").cast("int").alias("decile")
    deciles = ranked.groupBy(*by, decile).agg(
        count("*").alias("n_cases"), F.sum("label").alias("n_positive")
    )
    group_window = Window.partitionBy(*by)
    total_positives = F.sum("n_positive").over(group_window)
    overall_rate = total_positives / F.sum("n_cases").over(group_window)
    cumulative_positives = F.sum("n_positive").over(group_window.orderBy("decile"))
    return deciles.withColumns(
        {
            "lift": try_divide(col("n_positive") / col("n_cases"), overall_rate),
            "cumulative_gain": try_divide(cumulative_positives, total_positives),
        }
    )


def _compute_cumulative_counts(
    labelled_scores: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count labels by score and add running sums in descending score order."""
    return with_running_sums(
        count_labels_by_score(labelled_scores, by), by, [desc("proba")], CLASSES
    )
