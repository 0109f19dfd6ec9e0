"""Run the weekly cycle (evaluation, then scoring) over a range of weeks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_add, lit

from depositcast.days import DAYS_PER_WEEK, DayLike, get_weekly_dates
from depositcast.operators.predictions import upsert_scores
from depositcast.plans.evaluation import evaluate_week, evaluation_tag
from depositcast.plans.scoring import resolve_current_model, compute_scores
from depositcast.runtime import materialize
from depositcast.schemas import CONFUSION, LONG, METRICS, STRING, build_struct
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable

MERGE_LOG_SCHEMA = build_struct(
    run_date=STRING, scoring_model=STRING, n_inserted=LONG, n_updated=LONG, n_kept=LONG
)


def run_weekly_cycles(
    sessions: DataFrame, store: Store, start_date: DayLike, end_date: DayLike
) -> DataFrame:
    """Evaluate the past week and score the next, every seven days from `start_date` to `end_date`.

    Each step ends with one tagged write and is skipped if that tag exists, so rerunning after an
    interruption resumes at the first incomplete step. Returns one row per run date with its
    evaluation metrics and merge counts.
    """
    run_dates = get_weekly_dates(start_date, end_date)
    for run_date in run_dates:
        if not store.evaluations.has(evaluation_tag(run_date)):
            evaluate_week(sessions, store, run_date)
        if not store.predictions.has(_format_cycle_tag(run_date)):
            _score_and_log_merge(sessions, store, run_date)

    evaluations = store.evaluations.read_tagged(*map(evaluation_tag, run_dates)).select(
        date_add("predicted_week", DAYS_PER_WEEK).cast(STRING).alias("run_date"),
        col("file_name_in_bucket").alias("evaluated_model"),
        *METRICS.names,
        *CONFUSION.names,
    )
    return evaluations.join(
        _get_merge_log_table(store).read(shards=run_dates), "run_date", "right"
    )


def _score_and_log_merge(sessions: DataFrame, store: Store, run_date: date) -> None:
    model = resolve_current_model(store, run_date)
    scores = compute_scores(sessions, store, model)
    merged = materialize(upsert_scores(store.predictions.read_for_merge(), scores))
    merge_counts = merged.agg(
        lit(model.week).alias("run_date"),
        lit(model.name).cast(STRING).alias("scoring_model"),
        *[
            count_if(col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in ("inserted", "updated", "kept")
        ],
    )
    # Write the counts first: they cannot be recomputed once the predictions are overwritten.
    _get_merge_log_table(store).replace(merge_counts, _format_cycle_tag(run_date))
    store.predictions.replace(merged, _format_cycle_tag(run_date))


def _get_merge_log_table(store: Store) -> VersionedTable:
    return store.table("merge_log", MERGE_LOG_SCHEMA, ["run_date"])


def _format_cycle_tag(run_date: date) -> str:
    return f"cycle-{run_date}"
