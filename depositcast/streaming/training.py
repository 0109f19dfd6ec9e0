"""Trigger monthly model training as soon as the session log covers the training window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from depositcast.days import TRAINING_WINDOW, DayRange
from depositcast.operators.learners import ForestSettings
from depositcast.plans.training import train_missing_models
from depositcast.schemas import DATE, build_struct
from depositcast.sources.inputs import read_sessions
from depositcast.sources.store import Store
from depositcast.streaming.deliveries import (
    run_available_now,
    replay_table,
    watch_folder,
)

_SESSION_DATE_SCHEMA = build_struct(session_date=DATE)


def get_due_training_dates(available_range: DayRange) -> list[date]:
    """Return the month start dates in `available_range` whose training window is fully covered."""
    month_starts = (day for day in available_range.days() if day.day == 1)
    return [
        day
        for day in month_starts
        if (day - available_range.first).days >= TRAINING_WINDOW.from_days
    ]


def train_when_due(
    log_dir: str, store: Store, settings: ForestSettings = ForestSettings()
) -> DataStreamWriter:
    """Watch a directory that receives sessions in `session_date` order and train each due month.

    The stream tracks only the min and max dates; training reads its window from the directory.
    The model registry records completed months, so a restart neither skips nor retrains any.
    """
    return _build_training_writer(
        watch_folder(store.spark, log_dir, _SESSION_DATE_SCHEMA),
        log_dir,
        store,
        settings,
    )


def replay_training(
    log_path: str, store: Store, settings: ForestSettings = ForestSettings()
) -> None:
    """Run the equivalent of `train_when_due` on a complete log. Only the session dates are
    streamed; training reads the log in place."""
    dates_df = replay_table(
        store, log_path, _SESSION_DATE_SCHEMA, order=_SESSION_DATE_SCHEMA.names
    )
    run_available_now(_build_training_writer(dates_df, log_path, store, settings))


def _build_training_writer(
    dates_df: DataFrame, log_path: str, store: Store, settings: ForestSettings
) -> DataStreamWriter:
    attempted_dates: set[date] = set()

    def train_due_models(date_range_df: DataFrame, _: int) -> None:
        min_date, max_date = date_range_df.collect()[0]
        due_dates = (
            set(get_due_training_dates(DayRange(min_date, max_date))) - attempted_dates
            if min_date
            else set()
        )
        if due_dates:
            train_missing_models(
                read_sessions(store.spark, log_path), store, due_dates, settings
            )
            attempted_dates.update(due_dates)

    return (
        dates_df.agg(F.min("session_date"), F.max("session_date"))
        .writeStream.option("checkpointLocation", store.stream_checkpoint("training"))
        .outputMode("complete")
        .foreachBatch(train_due_models)
    )
