"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from depositcast.days import OUTCOME_WINDOW, SCORING_WINDOW
from depositcast.functions.tracking import (
    has_conversion,
    count_hits,
    get_session_user_id,
)
from depositcast.operators.metrics import auc_from_concordance, net_concordant_pairs
from depositcast.operators.sessions import filter_active_sessions
from depositcast.runtime import materialize

# 2^14 registers give a standard error of 0.8% at 16 kB per sketch.
_HLL_PRECISION = 14

# The relative rank error of a quantile sketch is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def estimate_rolling_user_counts(sessions_df: DataFrame) -> DataFrame:
    """Estimate distinct users in the scoring window, and distinct users and converters in the
    outcome window, for every run date that the session log covers.

    Sessions are aggregated into two HyperLogLog sketches per day, which are merged per window.
    """
    # Hash the ids because the sketch would otherwise ignore the empty-string id.
    user_id = when(count_hits() > 0, get_session_user_id())
    visits_df = sessions_df.select(
        "session_date",
        when(user_id.isNotNull(), xxhash64(user_id)).alias("user"),
        has_conversion().alias("converted"),
    )
    converter_hash = when(col("converted"), col("user"))
    daily_sketches_df = materialize(
        visits_df.groupBy("session_date").agg(
            hll_sketch_agg("user", _HLL_PRECISION).alias("users"),
            hll_sketch_agg(converter_hash, _HLL_PRECISION).alias("converters"),
        )
    )

    day_offsets = sequence(lit(SCORING_WINDOW.to_days), lit(SCORING_WINDOW.from_days))
    in_outcome_window = col("age").between(
        OUTCOME_WINDOW.to_days, OUTCOME_WINDOW.from_days
    )
    estimates_df = (
        daily_sketches_df.withColumn("age", explode(day_offsets))
        .groupBy(date_add("session_date", "age").alias("as_of"))
        .agg(
            _estimate_distinct_count(col("users")).alias("users_60d"),
            _estimate_distinct_count(when(in_outcome_window, col("users"))).alias(
                "users_7d"
            ),
            _estimate_distinct_count(when(in_outcome_window, col("converters"))).alias(
                "converters_7d"
            ),
        )
    )
    date_spine_df = daily_sketches_df.agg(
        sequence(F.min("session_date") + 1, F.max("session_date") + 1).alias("span")
    )
    return (
        date_spine_df.select(explode("span").alias("as_of"))
        .join(estimates_df, "as_of", "left")
        .fillna(0)
    )


def find_heavy_hitters(sessions_df: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every user with at least `share` of identified hits, and none below `share / 2`.

    Each task builds a Misra-Gries summary, so only a few thousand counters per task are shuffled
    rather than every user. `n_hits` undercounts by at most `share / 4` of `total_hits`.
    """
    counters = math.ceil(4 / share)
    hit_counts_df = filter_active_sessions(sessions_df).select(
        "user_id", count_hits().alias("n_hits")
    )
    summaries_df = hit_counts_df.mapInArrow(
        partial(_build_misra_gries_summary, counters=counters),
        hit_counts_df.schema.toNullable(),
    )
    merged_df = materialize(
        summaries_df.groupBy("user_id").agg(F.sum("n_hits").alias("n_hits"))
    )
    estimates_df = merged_df.withColumn(
        "total_hits", merged_df.agg(F.sum("n_hits")).scalar()
    )
    is_candidate = col("n_hits") >= (share - 1 / counters) * col("total_hits")
    return estimates_df.filter(col("user_id").isNotNull() & is_candidate)


def estimate_score_percentiles(
    scores_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the approximate 1st to 99th score percentiles for each group."""
    percentiles = percentile_approx(
        "proba", _fraction_array(1, 99, 100), _PERCENTILE_ACCURACY
    )
    percentiles_df = scores_df.groupBy(*group_cols).agg(
        percentiles.alias("cutoffs"), count("*").alias("n_scores")
    )
    cutoffs_df = percentiles_df.select(
        *group_cols, "n_scores", posexplode("cutoffs").alias("position", "cutoff")
    )
    return cutoffs_df.select(
        *group_cols, (col("position") + 1).alias("pct"), "cutoff", "n_scores"
    )


def estimate_auc(
    predictions_df: DataFrame, group_cols: Sequence[str], num_quantiles: int = 2_000
) -> DataFrame:
    """Estimate the AUC per group from `num_quantiles` evenly spaced quantiles of each class.

    Quantiles adapt to the score density, so for any distribution the error is at most about
    1 / `num_quantiles` plus twice the sketch's rank error. Raw scores are not sorted or shuffled.
    """
    midpoints = _fraction_array(1, 2 * num_quantiles, 2 * num_quantiles, step=2)
    class_stats_df = predictions_df.groupBy(*group_cols, "label").agg(
        count("*").alias("size"),
        percentile_approx("proba", midpoints, _PERCENTILE_ACCURACY).alias("quantiles"),
    )
    label = col("label")
    quantiles_df = class_stats_df.select(
        *group_cols,
        "size",
        label.alias("positives"),
        (1 - label).alias("negatives"),
        explode("quantiles").alias("proba"),
    ).withColumn(
        "balance",
        net_concordant_pairs(Window.partitionBy(*group_cols).orderBy("proba")),
    )
    auc = auc_from_concordance(F.sum("balance"), F.sum("positives"), F.sum("negatives"))
    return quantiles_df.groupBy(*group_cols).agg(
        F.max(col("size") * col("positives")).alias("n_positive"),
        F.max(col("size") * col("negatives")).alias("n_negative"),
        auc.alias("auc_estimate"),
    )


def _estimate_distinct_count(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches))


def _fraction_array(first: int, last: int, denominator: int, step: int = 1) -> Column:
    """Build a literal array of fractions from a SQL string, because thousands of separate
    literals would each need a JVM call."""
    literals = ", ".join(f"{n / denominator}D" for n in range(first, last + 1, step))
    return expr(f"array({literals})")


def _build_misra_gries_summary(
    batches: Iterable[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield hit counts for at most `counters` users, plus the residual count under a null id."""
    summary, total_hits = None, 0
    for batch in batches:
        total_hits += int(batch["n_hits"].to_numpy().sum())
        combined = pa.Table.from_batches(
            [batch] if summary is None else [summary, batch]
        )
        grouped = combined.group_by("user_id", use_threads=False).aggregate(
            [("n_hits", "sum")]
        )
        hits = grouped["n_hits_sum"].to_numpy()
        if len(hits) > counters:
            hits = hits - np.partition(hits, -counters - 1)[-counters - 1]
        user_ids = grouped["user_id"].combine_chunks()
        summary = pa.record_batch([user_ids, hits], schema=batch.schema).filter(
            hits > 0
        )
    if summary is not None:
        hits = summary["n_hits"].to_pylist()
        user_ids = [*summary["user_id"].to_pylist(), None]
        yield pa.record_batch(
            {
                "user_id": pa.array(user_ids, pa.string()),
                "n_hits": [*hits, total_hits - sum(hits)],
            }
        )
