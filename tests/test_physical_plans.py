"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from depositcast.operators.features import (
    labelled_features,
    user_features,
    user_features_by_date,
)
from depositcast.operators.labels import build_last_week_labels
from depositcast.plans.lookup import lookup_predictions
from depositcast.queries import jobs, modelling, quality, scores, sessions
from depositcast.sources.inputs import InputTables, read_sessions
from depositcast.sources.store import Store
from tests.comparing import assert_tables_equal, sorted_rows


@pytest.fixture
def plan(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan as text."""

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield explain
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def log(spark, odd_tables) -> DataFrame:
    return InputTables(spark, odd_tables).sessions()


def test_features_use_one_scan_and_two_shuffles_for_any_number_of_dates(plan, log):
    weeks = ["2024-04-22", "2024-04-29", "2024-05-06"]
    for plan_text in (
        plan(user_features(log, weeks[-1])),
        plan(user_features_by_date(log, weeks)),
    ):
        assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 2)
        assert "LessThanOrEqual(session_date,2024-05-05)" in plan_text
        assert not re.search(
            "page_path|Python|lambdafunction|Window|collect_", plan_text
        )


def test_multi_date_features_shuffle_flat_columns_without_unused_counts(capsys, log):
    user_features_by_date(log, ["2024-04-29", "2024-05-06"]).explain("formatted")
    plan_text = capsys.readouterr().out
    merge_shuffle_cols, user_shuffle_cols = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", plan_text
    )
    assert merge_shuffle_cols.count("sum#") == 2
    assert "pf#" in user_shuffle_cols and not re.search(
        "n_sessions|n_hits|profile", user_shuffle_cols
    )


def test_label_join_adds_no_extra_shuffle(plan, spread_out, log):
    assert plan(labelled_features(log, "2024-05-01")).count("Exchange") == 3


def test_labels_prune_hits_schema_to_event_fields(plan, log):
    pruned_schema = "hits:array<struct<event_info:struct<event_category:string,event_action:string>>>"
    assert pruned_schema in plan(build_last_week_labels(log, "2024-05-06"))


def test_date_partitions_are_pruned_to_feature_window(spark, plan, tmp_path, log):
    log.write.partitionBy("session_date").parquet(str(tmp_path / "log"))
    features_df = user_features(
        read_sessions(spark, str(tmp_path / "log")), "2024-05-06"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 2024-03-07[^]]*<= 2024-05-05", plan(features_df)
    )
    assert_tables_equal(features_df, user_features(log, "2024-05-06"))


def test_single_user_lookup_pushes_down_filter(spark, plan, odd_tables):
    store = Store.scratch(
        spark, predictions=InputTables(spark, odd_tables).predictions()
    )
    plan_text = plan(lookup_predictions(store, "u7"))
    assert (
        "EqualTo(user_id,u7)" in plan_text
        and plan_text.count("Scan") == 1
        and "Join" not in plan_text
    )


def test_prediction_files_are_range_partitioned_by_user_id(
    spark, spread_out, odd_tables, store
):
    store.predictions.replace(InputTables(spark, odd_tables).predictions())
    by_file = (
        store.predictions.read().withColumn("file", input_file_name()).groupBy("file")
    )
    bounds = sum(
        sorted_rows(by_file.agg(F.min("user_id"), F.max("user_id")).drop("file")), ()
    )
    assert len(bounds) > 2 and list(bounds) == sorted(bounds)


@pytest.mark.parametrize(
    "query", [sessions.latest_profiles, sessions.weekly_conversion_by_segment]
)
def test_profiles_are_hash_aggregated_before_any_sort(spark, plan, odd_tables, query):
    plan_text = plan(query(spark, odd_tables))
    assert plan_text.rindex("HashAggregate") > plan_text.rindex("Sort")


@pytest.mark.parametrize(
    "query",
    [
        jobs.recover_anonymous_sessions_job,
        modelling.smote_oversample,
        quality.evaluate_score_batches,
        quality.decile_lift,
        scores.point_in_time_lookup,
        scores.prediction_freshness,
        sessions.approx_active_users,
        sessions.deposit_funnel,
        sessions.linked_user_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_no_cartesian_join_or_single_partition_window(spark, plan, odd_tables, query):
    plan_text = plan(query(spark, odd_tables))
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_text)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan_text)


def test_stratified_split_has_no_shuffle(spark, plan, odd_tables):
    assert "Exchange" not in plan(modelling.stratified_split(spark, odd_tables))
