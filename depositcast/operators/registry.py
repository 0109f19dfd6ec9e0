"""Model registry lookups and reporting.

A date resolves to the model with the latest `training_date` strictly before it, compared as
strings, with ties broken by the greatest name. A model therefore never scores its training date.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, lit, struct, when, zeroifnull

from depositcast.days import DayLike, parse_day
from depositcast.functions.numbers import nan_to_null
from depositcast.operators.ranking import with_running_max
from depositcast.schemas import METRICS
from depositcast.spec import MODEL_NAME_FORMAT

REPORT_DECIMALS = 4


def format_model_name(training_date: DayLike) -> str:
    """Return the model name for a training date."""
    return MODEL_NAME_FORMAT % parse_day(training_date).isoformat()


def is_trained_before(day: DayLike) -> Column:
    """Return whether a registry row's `training_date` is strictly before `day`."""
    return col("training_date") < parse_day(day).isoformat()


def resolve_models_for_dates(
    registry_df: DataFrame, days: Iterable[DayLike]
) -> dict[date, str]:
    """Map each run date to its model name, omitting dates with no earlier model."""
    dates = [parse_day(day) for day in days]
    agg_exprs = [
        F.max(when(is_trained_before(day), _registry_entry_struct()))[
            "file_name_in_bucket"
        ]
        for day in dates
    ]
    model_names = registry_df.agg(*agg_exprs).first() if dates else ()
    return {day: model for day, model in zip(dates, model_names) if model is not None}


def resolve_model_for_date(registry_df: DataFrame, day: DayLike) -> str | None:
    """Return the model name for a run date, or None if there is no earlier model."""
    return resolve_models_for_dates(registry_df, [day]).get(parse_day(day))


def join_model_as_of(
    df: DataFrame, registry_df: DataFrame, date_col: str, output_col: str
) -> DataFrame:
    """As-of join the registry on the date string `date_col`, adding the model as `output_col`.

    The distinct dates and the registry entries are unioned into one timeline, where a running
    maximum finds the latest entry before each date.
    """
    dates_df = df.select(
        col(date_col).alias("moment"), lit(False).alias("is_entry")
    ).distinct()
    entries_df = registry_df.groupBy(col("training_date").alias("moment")).agg(
        lit(True).alias("is_entry"), F.max(_registry_entry_struct()).alias("entry")
    )
    timeline_df = dates_df.unionByName(entries_df, allowMissingColumns=True)
    lookup_df = (
        with_running_max(timeline_df, [], ["moment", "is_entry"], "entry")
        .filter(~col("is_entry"))
        .select(
            col("moment").alias(date_col),
            col("entry.file_name_in_bucket").alias(output_col),
        )
    )
    return df.join(lookup_df, date_col, "left").select(*df.columns, output_col)


def with_rounded_metrics(runs_df: DataFrame) -> DataFrame:
    """Round the metrics to four decimals using half-even rounding, and convert NaN to null."""
    return runs_df.withColumns(
        {name: bround(nan_to_null(name), REPORT_DECIMALS) for name in METRICS.names}
    )


def compute_model_health(
    registry_df: DataFrame, evaluations_df: DataFrame
) -> DataFrame:
    """Compare each model's mean holdout metrics with its live metrics.

    Live metrics are averaged per week first, so reruns do not give a week extra weight.
    """
    avg_auc = avg(nan_to_null("roc_acu"))
    avg_f1 = avg(nan_to_null("f1_score"))
    holdout_df = (
        registry_df.distinct()
        .groupBy("file_name_in_bucket")
        .agg(
            count("*").alias("n_training_runs"),
            avg_auc.alias("holdout_auc"),
            avg_f1.alias("holdout_f1"),
        )
    )
    weekly_df = (
        evaluations_df.distinct()
        .groupBy("file_name_in_bucket", "predicted_week")
        .agg(avg_auc.alias("roc_acu"), avg_f1.alias("f1_score"))
    )
    live_df = weekly_df.groupBy("file_name_in_bucket").agg(
        count("*").alias("n_weeks"),
        avg_auc.alias("live_auc"),
        avg_f1.alias("live_f1"),
        F.min("roc_acu").alias("worst_live_auc"),
    )
    return holdout_df.join(live_df, "file_name_in_bucket", "full").select(
        "file_name_in_bucket",
        zeroifnull("n_training_runs").alias("n_training_runs"),
        zeroifnull("n_weeks").alias("n_weeks"),
        "holdout_auc",
        "holdout_f1",
        "live_auc",
        "live_f1",
        "worst_live_auc",
    )


def _registry_entry_struct() -> Column:
    return struct("training_date", "file_name_in_bucket")
