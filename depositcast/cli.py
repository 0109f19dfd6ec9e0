"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from depositcast import schemas
from depositcast.days import parse_day
from depositcast.operators.learners import ForestSettings
from depositcast.plans.audience import get_audience_table, export_audience
from depositcast.plans.batches import merge_pending_batches, get_last_merged_batch_id
from depositcast.plans.cycle import run_weekly_cycles
from depositcast.plans.evaluation import evaluate_week
from depositcast.plans.ingest import import_shards, load_export
from depositcast.plans.lookup import lookup_predictions
from depositcast.plans.preprocessor import publish_preprocessor
from depositcast.plans.recovery import recover_anonymous_sessions
from depositcast.plans.scoring import (
    MissingScalingError,
    resolve_current_model,
    score_users,
    training_scaling,
)
from depositcast.plans.training import train_model
from depositcast.queries.catalogue import QUERIES
from depositcast.runtime import small_scans, create_spark_session
from depositcast.schemas import SchemaMismatchError
from depositcast.sources.export_shards import SHARD_PREFIX
from depositcast.sources.inputs import read_session_export, read_sessions, read_table
from depositcast.sources.session_log import SessionLog
from depositcast.sources.store import Store
from depositcast.spec import DECISION_THRESHOLD
from depositcast.streaming.deliveries import run_available_now, watch_folder
from depositcast.streaming.evaluation import evaluate_live
from depositcast.streaming.features import upsert_live_features, upsert_live_scores
from depositcast.streaming.predictions import (
    answer_arriving_requests,
    merge_arriving_scores,
)
from depositcast.streaming.sessions import append_new_sessions, count_hourly
from depositcast.streaming.training import train_when_due

Arguments = argparse.Namespace

_FOREST_OPTIONS = (
    "trees",
    "max_depth",
    "min_leaf_rows",
    "max_bins",
    "max_train_users",
    "tasks",
)


class NoOutputError(Exception):
    """Raised when a job produces no output, so that the scheduler marks the run as failed."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("depositcast").setLevel(logging.INFO)
    try:
        args.run(create_spark_session(f"depositcast-{args.command}"), args)
    except (NoOutputError, SchemaMismatchError, MissingScalingError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_import(spark: SparkSession, args: Arguments) -> None:
    """Import existing tables into a store, overwriting the corresponding tables."""
    store = Store(spark, args.store)
    for path, table in (
        (args.registry, store.registry),
        (args.trees, store.imported_trees),
        (args.predictions, store.predictions),
        (args.evaluations, store.evaluations),
    ):
        if path:
            table.replace(spark.read.parquet(path), "import")


def _run_publish_preprocessor(spark: SparkSession, args: Arguments) -> None:
    """Publish the standard preprocessor definition for the model inputs."""
    publish_preprocessor(Store(spark, args.store))


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load a session export into the session log, overwriting the days in the export."""
    export_df = read_session_export(spark, args.export)
    load_export(export_df, Store(spark, args.store), args.days_are_mixed)


def _run_import_shards(spark: SparkSession, args: Arguments) -> None:
    """Load a date-sharded export with camelCase columns into the session log."""
    store = Store(spark, args.store)
    import_shards(args.export, store, args.first, args.last, args.prefix)


def _run_recover(spark: SparkSession, args: Arguments) -> None:
    """Attribute anonymous sessions to users, save the log and list the recovered conversions."""
    store = Store(spark, args.store)
    if args.sessions:
        sessions = read_session_export(spark, args.sessions)
    else:
        sessions = SessionLog(store).sessions(schema=schemas.SESSIONS)
    _write_or_show(recover_anonymous_sessions(sessions, store), args.output)


def _run_train(spark: SparkSession, args: Arguments) -> None:
    """Train, store and register a model."""
    settings = ForestSettings(**{name: getattr(args, name) for name in _FOREST_OPTIONS})
    summary = train_model(*_load_sessions_and_store(spark, args), args.as_of, settings)
    _print_summary(
        summary, "no model was trained: a label has fewer than two train users"
    )


def _run_score(spark: SparkSession, args: Arguments) -> None:
    """Score the active users and merge their scores into the predictions."""
    refit = not args.keep_training_scaling
    model = score_users(*_load_sessions_and_store(spark, args), args.as_of, refit)
    if model.problem:
        raise NoOutputError(f"nobody was scored: {model.problem}")
    print(json.dumps({"predicted_week": model.week, "model": model.name}))


def _run_evaluate(spark: SparkSession, args: Arguments) -> None:
    """Evaluate last week's predictions and log the metrics."""
    metrics = evaluate_week(
        *_load_sessions_and_store(spark, args), args.as_of, args.threshold
    )
    _print_summary(
        metrics, "nobody was evaluated: no active user has a score for last week"
    )


def _run_cycle(spark: SparkSession, args: Arguments) -> None:
    """Evaluate and then score for one or more weeks, skipping completed steps."""
    end_date = args.last or args.first
    _print_summary(
        run_weekly_cycles(*_load_sessions_and_store(spark, args), args.first, end_date),
        "no week was run",
    )


def _run_lookup(spark: SparkSession, args: Arguments) -> None:
    """Look up the stored score for one user or for a table of requests."""
    store = Store(spark, args.store)
    if args.requests is None:
        _print_summary(
            lookup_predictions(store, args.user_id).drop("request_id"), "no answer"
        )
    else:
        requests = read_table(spark, args.requests, schemas.LOOKUP_REQUESTS)
        _write_or_show(lookup_predictions(store, requests), args.output)


def _run_catch_up(spark: SparkSession, args: Arguments) -> None:
    """Merge pending score batches into the predictions table."""
    store = Store(spark, args.store)
    merge_pending_batches(read_table(spark, args.batches, schemas.SCORE_BATCHES), store)
    print(json.dumps({"last_batch_id": get_last_merged_batch_id(store)}))


def _run_audience(spark: SparkSession, args: Arguments) -> None:
    """Export the users most likely to convert in a given week."""
    store = Store(spark, args.store)
    export_audience(store, args.week, args.share)
    print(
        json.dumps(
            {"location": get_audience_table(store, args.week).commits()[-1].path}
        )
    )


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    store, job = Store(spark, args.store), args.job
    read_stream = partial(watch_folder, spark, args.source)
    if job == "ingest":
        writer = append_new_sessions(read_stream(schemas.SESSIONS), store)
    elif job == "hourly":
        writer = count_hourly(read_stream(schemas.SESSION_ACTIVITY), store)
    elif job == "features":
        writer = upsert_live_features(
            read_stream(schemas.SESSION_ACTIVITY), store, args.as_of
        )
    elif job == "scores":
        model = resolve_current_model(store, args.as_of)
        if model.problem:
            raise NoOutputError(f"nobody can be scored: {model.problem}")
        scaling = training_scaling(store, model.name)
        writer = upsert_live_scores(
            read_stream(schemas.SESSION_ACTIVITY), store, model, scaling
        )
    elif job == "upsert":
        writer = merge_arriving_scores(read_stream(schemas.SCORE_BATCHES), store)
    elif job == "lookups":
        writer = answer_arriving_requests(read_stream(schemas.LOOKUP_REQUESTS), store)
    elif job == "evaluation":
        batches = read_table(spark, args.batches, schemas.SCORE_BATCHES)
        writer = evaluate_live(read_stream(schemas.SESSION_ACTIVITY), batches, store)
    else:
        writer = train_when_due(args.source, store)

    with small_scans(spark) if job == "ingest" else nullcontext():
        if args.every:
            writer.trigger(processingTime=args.every).start().awaitTermination()
        else:
            run_available_now(writer)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a folder of input tables."""
    _write_or_show(QUERIES[args.name](spark, args.data), args.output)


def _load_sessions_and_store(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, Store]:
    store = Store(spark, args.store)
    if args.sessions:
        return read_sessions(spark, args.sessions), store
    return SessionLog(store).sessions(), store


def _print_summary(summary: DataFrame, empty_message: str) -> None:
    """Collect a small summary DataFrame and print it as JSON lines, raising if it is empty."""
    rows = summary.collect()
    if not rows:
        raise NoOutputError(empty_message)
    for row in sorted(rows):
        print(json.dumps(row.asDict()))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="depositcast")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    store = _build_option_parser(
        "--store", required=True, help="root folder of the store"
    )
    sessions = _build_option_parser(
        "--sessions", help="Parquet session log (default: the store's own log)"
    )
    output = _build_option_parser(
        "--output", help="new folder for the result (default: show its first rows)"
    )

    add_option = add_command("import", _run_import, store)
    for table in ("registry", "trees", "predictions", "evaluations"):
        add_option(f"--{table}", metavar="PATH", help=f"Parquet table of the {table}")

    add_command("publish-preprocessor", _run_publish_preprocessor, store)

    add_option = add_command("ingest", _run_ingest, store)
    add_option("--export", required=True, help="Parquet files of whole days")
    add_option(
        "--days-are-mixed", action="store_true", help="shuffle by day before writing"
    )

    add_option = add_command("import-shards", _run_import_shards, store)
    add_option("--export", required=True, help="folder of the shards")
    add_option(
        "--prefix", default=SHARD_PREFIX, help="what precedes the day in a shard's name"
    )
    add_option(
        "--first",
        **_DATE_ARG_OPTIONS,
        default=date.min,
        help="first day (default: the oldest shard)",
    )
    add_option(
        "--last",
        **_DATE_ARG_OPTIONS,
        default=date.max,
        help="last day (default: the newest shard)",
    )

    add_command("recover", _run_recover, store, sessions, output)

    add_option = add_command("train", _run_train, store, sessions)
    add_option("--as-of", **_DATE_ARG_OPTIONS, help="default: today")
    for name in _FOREST_OPTIONS:
        add_option(
            f"--{name.replace('_', '-')}",
            type=int,
            default=getattr(ForestSettings, name),
        )

    add_option = add_command("score", _run_score, store, sessions)
    add_option(
        "--as-of",
        **_DATE_ARG_OPTIONS,
        help="first day of the predicted week (default: yesterday)",
    )
    add_option(
        "--keep-training-scaling",
        action="store_true",
        help="do not refit on the scored users",
    )

    add_option = add_command("evaluate", _run_evaluate, store, sessions)
    add_option(
        "--as-of",
        **_DATE_ARG_OPTIONS,
        help="day after the evaluated week (default: yesterday)",
    )
    add_option("--threshold", type=float, default=DECISION_THRESHOLD)

    add_option = add_command("cycle", _run_cycle, store, sessions)
    add_option("--first", **_DATE_ARG_OPTIONS, required=True, help="first run date")
    add_option("--last", **_DATE_ARG_OPTIONS, help="last run date (default: the first)")

    add_option = add_command("lookup", _run_lookup, store, output)
    add_option("--user-id", help="one user to look up")
    add_option(
        "--requests", help="Parquet table of requests, used in place of --user-id"
    )

    add_option = add_command("catch-up", _run_catch_up, store)
    add_option("--batches", required=True, help="Parquet table of score batches")

    add_option = add_command("audience", _run_audience, store)
    add_option("--week", **_DATE_ARG_OPTIONS, required=True, help="the predicted week")
    add_option("--share", type=float, default=0.1, help="share of the scored users")

    _add_query_command(subparsers.add_parser, output)
    _add_stream_command(subparsers.add_parser, store)
    return parser


def _add_query_command(add_parser: Callable, output: argparse.ArgumentParser) -> None:
    query_parser = add_parser(
        "query", help=_run_query.__doc__, description=_run_query.__doc__
    )
    query_parser.set_defaults(run=_run_query)
    subparsers = query_parser.add_subparsers(dest="name", required=True, metavar="NAME")
    data = _build_option_parser(
        "--data", required=True, help="folder of the input tables"
    )
    for name, query_fn in QUERIES.items():
        subparsers.add_parser(
            name, parents=[data, output], help=query_fn.__doc__.replace("%", "%%")
        )


def _add_stream_command(add_parser: Callable, store: argparse.ArgumentParser) -> None:
    stream_parser = add_parser(
        "stream", help=_run_stream.__doc__, description=_run_stream.__doc__
    )
    stream_parser.set_defaults(run=_run_stream)
    subparsers = stream_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    source = _build_option_parser(
        "--source", required=True, help="folder in which the files arrive"
    )
    every = _build_option_parser(
        "--every", help="interval such as '5 minutes' (default: catch up, then stop)"
    )
    as_of = _build_option_parser(
        "--as-of",
        **_DATE_ARG_OPTIONS,
        required=True,
        help="date of the coming scoring run",
    )
    batches = _build_option_parser(
        "--batches", required=True, help="Parquet table of score batches"
    )
    for job, extra_parents, help_text in (
        ("ingest", [], "append each distinct session to the store's log"),
        ("hourly", [], "count sessions, transfers and conversions by hour"),
        ("features", [as_of], "keep the features of the coming scoring run current"),
        ("scores", [as_of], "rescore users as their sessions arrive"),
        ("evaluation", [batches], "keep the confusion counts of score batches current"),
        ("training", [], "train each month as soon as its days have arrived"),
        ("upsert", [], "merge rows of score batches into the predictions"),
        ("lookups", [], "answer each request once"),
    ):
        subparsers.add_parser(
            job, parents=[store, source, every, *extra_parents], help=help_text
        )


def _build_option_parser(name: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for an option shared by several subcommands."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _parse_date_argument(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


_DATE_ARG_OPTIONS = {"type": _parse_date_argument, "metavar": "YYYY-MM-DD"}
