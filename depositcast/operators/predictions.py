"""Upsert scores into the predictions table and query it."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    equal_null,
    greatest,
    lit,
    max_by,
    struct,
    when,
)

from depositcast.days import DayLike, parse_day
from depositcast.functions.dates import parse_strict_date
from depositcast.functions.numbers import nan_to_null
from depositcast.functions.scores import has_valid_proba
from depositcast.operators.ranking import with_row_number
from depositcast.operators.registry import join_model_as_of
from depositcast.runtime import materialize
from depositcast.schemas import PREDICTIONS, LATEST_BATCH_IDS


def with_batch_ids(predictions: DataFrame) -> DataFrame:
    """Select the prediction and batch ID columns, filling missing batch ID columns with null."""
    missing_cols = [
        name for name in LATEST_BATCH_IDS.names if name not in predictions.columns
    ]
    padded = predictions.select(
        "*", *[lit(None).cast("long").alias(name) for name in missing_cols]
    )
    return padded.select(*PREDICTIONS.names, *LATEST_BATCH_IDS.names)


def normalise_predictions(predictions: DataFrame) -> DataFrame:
    """Apply `with_batch_ids` and replace NaN probabilities with null."""
    return with_batch_ids(predictions).withColumn("proba", nan_to_null("proba"))


def upsert_scores(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new scores, at most one per user, into the existing predictions.

    Each column is merged independently. The new value overwrites the old one, even if its week is
    older, unless it is null or NaN or its batch is not later than one already merged for that user.
    `outcome` records whether the user was 'inserted', 'updated' or 'kept'.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        normalised = normalise_predictions(df)
        return normalised.select("user_id", struct(*normalised.columns[1:]).alias(name))

    old, new = col("old"), col("new")

    def is_newer_batch(batch_id_col: str) -> Column:
        return new.isNotNull() & coalesce(
            new[batch_id_col] > old[batch_id_col], lit(True)
        )

    def merge_column(name: str, should_update: Column) -> Column:
        return coalesce(when(should_update, new[name]), old[name]).alias(name)

    should_update_row = is_newer_batch("last_batch_id")
    should_update_proba = is_newer_batch("proba_batch_id") & new["proba"].isNotNull()
    outcome = when(old.isNull(), "inserted").when(
        should_update_row | should_update_proba, "updated"
    )
    return (
        pack_as_struct(existing, "old")
        .join(pack_as_struct(updates, "new"), "user_id", "full")
        .select(
            "user_id",
            merge_column("proba", should_update_proba),
            merge_column("model", should_update_row),
            merge_column("predicted_week", should_update_row),
            *[
                greatest(new[name], old[name]).alias(name)
                for name in LATEST_BATCH_IDS.names
            ],
            outcome.otherwise("kept").alias("outcome"),
        )
    )


def collapse_batches(batches: DataFrame) -> DataFrame:
    """Reduce batches to one score per user, equivalent to upserting them in `batch_id` order.

    Duplicate rows and arrival order do not affect the result.
    """
    proba = nan_to_null("proba")
    proba_batch_id = when(proba.isNotNull(), col("batch_id"))
    batch_metadata = struct(
        col("batch_id").alias("last_batch_id"), "model", "predicted_week"
    )
    latest_scores = batches.groupBy("user_id").agg(
        max_by(proba, proba_batch_id).alias("proba"),
        F.max(proba_batch_id).alias("proba_batch_id"),
        F.max(batch_metadata).alias("last"),
    )
    return latest_scores.select("user_id", "proba", "last.*", "proba_batch_id")


def select_top_users(
    predictions: DataFrame, week: DayLike, fraction: float = 0.1
) -> DataFrame:
    """Return the top `fraction` (rounded up) of users scored for a week, with `audience_rank`."""
    candidates = predictions.filter(
        (col("predicted_week") == parse_day(week).isoformat()) & has_valid_proba()
    )
    ranked = with_row_number(candidates, ["predicted_week"], [desc("proba"), "user_id"])
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    top_users = ranked.filter(
        (col("position") - 1) * denominator < col("group_size") * numerator
    )
    return top_users.select(
        "user_id", col("position").alias("audience_rank"), "proba", "model"
    )


def compute_score_freshness(
    predictions: DataFrame, registry: DataFrame, as_of: DayLike
) -> DataFrame:
    """Report the count and age of served scores per week and model, and whether that model
    matches the registry entry for the week."""
    score_counts = predictions.groupBy("predicted_week", "model").agg(
        count("*").alias("n_users"),
        count_if(nan_to_null("proba").isNull()).alias("n_without_proba"),
    )
    age_days = datediff(lit(parse_day(as_of)), parse_strict_date(col("predicted_week")))
    freshness = materialize(score_counts.withColumn("age_days", age_days))
    joined = join_model_as_of(freshness, registry, "predicted_week", "expected_model")
    return joined.withColumn("is_expected", equal_null("model", "expected_model"))
