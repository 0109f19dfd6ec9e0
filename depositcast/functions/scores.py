"""Decision thresholds for the `proba` column, and classification metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from depositcast.functions.numbers import divide_or_zero
from depositcast.spec import DECISION_THRESHOLD


def has_valid_proba() -> Column:
    """Check that `proba` is in [0, 1]. Null and NaN do not pass."""
    return col("proba").between(0.0, 1.0)


def meets_threshold(
    threshold: float = DECISION_THRESHOLD, proba: str = "proba"
) -> Column:
    """Classify served scores: a probability at or above the threshold predicts a conversion."""
    return col(proba) >= threshold


def is_argmax_positive() -> Column:
    """Classify holdout users by the most likely class; exactly 0.5 predicts no conversion."""
    return col("proba") > 0.5


def decision_quality(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return F1, precision and recall for the positive class; each is 0 on a zero denominator."""
    return {
        "f1_score": divide_or_zero(2 * tp, 2 * tp + fp + fn),
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
    }
