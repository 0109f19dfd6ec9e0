"""Feature and score drift metrics."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from depositcast import spec
from depositcast.functions.scores import has_valid_proba, meets_threshold
from depositcast.operators.lookups import get_latest_weekly_scores
from depositcast.operators.ranking import with_running_sums
from depositcast.runtime import materialize
from depositcast.schemas import BOOLEAN, STRING, build_struct
from depositcast.sources.small import create_literal_df, collect_run_keys


def compute_ks_distances(samples: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov distance of `value` per group, with samples
    split by `is_later`. Groups missing either sample are omitted."""
    counts = samples.groupBy(group_col, "value").agg(
        count_if(~col("is_later")).alias("earlier"), count_if("is_later").alias("later")
    )
    cumulative = with_running_sums(counts, [group_col], ["value"], ["earlier", "later"])
    cdf_diff = try_divide("running_earlier", "total_earlier") - try_divide(
        "running_later", "total_later"
    )
    return (
        cumulative.groupBy(group_col)
        .agg(F.max(F.abs(cdf_diff)).alias("ks_distance"))
        .dropna()
    )


def compute_population_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compare training and scoring data per feature: mean, standard deviation and KS distance."""
    features = list(spec.FEATURES)
    is_later = col("is_later")
    combined = training.select(*features, lit(False).alias("is_later")).union(
        scoring.select(*features, lit(True))
    )
    samples = materialize(combined).unpivot("is_later", features, "feature", "value")
    training_value = when(~is_later, col("value"))
    scoring_value = when(is_later, col("value"))
    moments = samples.groupBy("feature").agg(
        avg(training_value).alias("train_mean"),
        stddev_pop(training_value).alias("train_std"),
        avg(scoring_value).alias("score_mean"),
        stddev_pop(scoring_value).alias("score_std"),
    )
    return moments.join(compute_ks_distances(samples, "feature"), "feature")


def compute_week_over_week_drift(batches: DataFrame) -> DataFrame:
    """Compare each scored week after the first with the previous one: the number of users who
    entered, left or crossed the threshold, and the KS distance between the score distributions.
    """
    weeks = collect_run_keys(batches.filter(has_valid_proba()), "predicted_week")
    # A week's scores are used in two comparisons: once as the later week and once as the earlier.
    comparison_rows = [
        (week, later, earlier, week == later)
        for earlier, later in pairwise(weeks)
        for week in (earlier, later)
    ]
    schema = build_struct(
        week=STRING, predicted_week=STRING, previous_week=STRING, is_later=BOOLEAN
    )
    scores = get_latest_weekly_scores(batches).select(
        "user_id", col("predicted_week").alias("week"), col("proba").alias("value")
    )
    comparisons = broadcast(
        create_literal_df(batches.sparkSession, comparison_rows, schema)
    )
    samples = materialize(scores).join(comparisons, "week")

    user_scores = samples.groupBy("predicted_week", "previous_week", "user_id").agg(
        F.max(when(~col("is_later"), col("value"))).alias("before"),
        F.max(when(col("is_later"), col("value"))).alias("after"),
    )
    score_change = col("after") - col("before")
    was_selected = meets_threshold(proba="before")
    is_selected = meets_threshold(proba="after")
    transitions = user_scores.groupBy("predicted_week", "previous_week").agg(
        count(score_change).alias("n_both"),
        count_if(col("before").isNull()).alias("n_entered"),
        count_if(col("after").isNull()).alias("n_left"),
        count_if(~was_selected & is_selected).alias("n_up"),
        count_if(was_selected & ~is_selected).alias("n_down"),
        avg(F.abs(score_change)).alias("mean_abs_change"),
    )
    return transitions.join(
        compute_ks_distances(samples, "predicted_week"), "predicted_week"
    )
