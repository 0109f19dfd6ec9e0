"""Resolve the inputs and outputs of job invocations without running them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, date_sub, format_string, when

from depositcast.days import (
    DEFAULT_LAG_DAYS,
    OUTCOME_WINDOW,
    SCORING_WINDOW,
    TRAINING_WINDOW,
)
from depositcast.functions.dates import shard_bounds, parse_strict_date
from depositcast.operators.registry import join_model_as_of
from depositcast.spec import MODEL_NAME_FORMAT


def resolve_calls(triggers: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each trigger's `status` and, if 'ok', its as-of date, shard ranges, week and model."""
    job = col("job")
    date_arg = col("date_arg")
    as_of = col("as_of")
    lag_days = coalesce(
        *[when(job == name, days) for name, days in DEFAULT_LAG_DAYS.items()]
    )
    default_date = date_sub(col("fired_at").cast("date"), lag_days)
    resolved_date = when(date_arg.isNull(), default_date).otherwise(
        parse_strict_date(date_arg)
    )
    with_as_of = triggers.withColumn("as_of", when(lag_days.isNotNull(), resolved_date))

    is_train = job == "train"
    is_score = job == "score"
    is_evaluate = job == "evaluate"
    as_of_str = as_of.cast("string")
    calls = join_model_as_of(
        with_as_of.withColumn("scored_week", when(is_score, as_of_str)),
        registry,
        "scored_week",
        "newest",
    )

    status = (
        when(lag_days.isNull(), "unknown_job")
        .when(as_of.isNull(), "bad_date")
        .otherwise("ok")
    )
    training_from, training_to = shard_bounds(as_of, TRAINING_WINDOW)
    scoring_from, scoring_to = shard_bounds(as_of, SCORING_WINDOW)
    outcome_from, outcome_to = shard_bounds(as_of, OUTCOME_WINDOW)
    evaluated_week = date_sub(as_of, OUTCOME_WINDOW.from_days).cast("string")
    trained_model = when(as_of.isNotNull(), format_string(MODEL_NAME_FORMAT, as_of_str))
    return calls.select(
        "trigger_id",
        status.alias("status"),
        "as_of",
        when(is_train, training_from)
        .when(is_score, scoring_from)
        .alias("feature_from"),
        when(is_train, training_to).when(is_score, scoring_to).alias("feature_to"),
        when(is_train | is_evaluate, outcome_from).alias("label_from"),
        when(is_train | is_evaluate, outcome_to).alias("label_to"),
        when(is_evaluate, evaluated_week)
        .otherwise(col("scored_week"))
        .alias("predicted_week"),
        when(is_train, trained_model).otherwise(col("newest")).alias("model"),
    )
