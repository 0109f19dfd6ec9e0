import pytest
from pyspark.errors import AnalysisException

from depositcast import schemas
from depositcast.plans.ingest import summarise_daily_sessions, import_shards
from depositcast.sources.export_shards import to_export_type, read_export_shards
from depositcast.sources.inputs import read_sessions
from depositcast.sources.session_log import SessionLog
from tests.builders import DEPOSIT, hit, session, make_sessions_df, write_parquet
from tests.comparing import assert_tables_equal, sorted_rows
from tests.shuffles import get_shuffle_row_counts


def camel_case(value):
    if isinstance(value, list):
        return list(map(camel_case, value))
    if not isinstance(value, dict):
        return value
    renames = {"visit_date": "date", "custom_dimensions": "customDimensions"}
    renames |= {
        f"event_{suffix}": f"event{suffix.title()}"
        for suffix in ("info", "category", "action")
    }
    return {renames.get(key, key): camel_case(nested) for key, nested in value.items()}


def test_imports_shards_by_day_and_rejects_schema_mismatch(spark, tmp_path, store):
    late_session = session(
        "2024-01-02", "a", [hit(DEPOSIT, "home"), hit()], visit_date="20231224"
    )
    rows_by_day = {
        "01": [session("2024-01-01", None, None)],
        "02": [late_session, late_session],
    }
    rows_by_day["04"] = [session("2024-01-04", "b", [])]
    export_dir = tmp_path / "export"
    shard_schema = to_export_type(schemas.SESSIONS)
    for day, rows in rows_by_day.items():
        write_parquet(
            export_dir / f"sessions_202401{day}/0.parquet",
            camel_case(rows),
            shard_schema,
        )
    write_parquet(
        export_dir / "sessions_20240105/0.parquet", [late_session], schemas.SESSIONS
    )

    import_shards(str(export_dir), store, last="2024-01-04")
    import_shards(str(export_dir), store, "2024-01-02", "2024-01-03")
    stored_df = SessionLog(store).sessions(schema=schemas.SESSIONS)
    assert_tables_equal(
        stored_df, make_sessions_df(spark, sum(rows_by_day.values(), []))
    )
    assert [row[1:] for row in sorted_rows(summarise_daily_sessions(stored_df))] == [
        (1, 1, 0, 0, 0, 0),
        (2, 1, 1, 4, 1, 2),
        (1, 1, 1, 0, 0, 0),
    ]
    with pytest.raises(
        schemas.SchemaMismatchError, match="sessions_20240105.*hits.eventInfo is miss"
    ):
        import_shards(str(export_dir), store)
    with pytest.raises(
        schemas.SchemaMismatchError, match="custom_dimensions is missing"
    ):
        read_sessions(spark, str(export_dir / "sessions_20240102"))


def test_daily_summary_avoids_shuffling_a_row_per_user_and_section(spark):
    hits = [hit(None, str(i)) for i in range(20)]
    rows = [session("2024-01-01", f"u{i}", hits) for i in range(400)]
    summary_df = summarise_daily_sessions(make_sessions_df(spark, rows).coalesce(2))
    assert [row[1:] for row in summary_df.collect()] == [(400, 1, 400, 8000, 20, 0)]
    assert max(get_shuffle_row_counts(summary_df)) < 500


def test_daily_summary_uses_one_scan_and_two_shuffles(spark, tmp_path):
    write_parquet(
        tmp_path / "log.parquet",
        [session("2024-01-01", "a", [hit()])],
        schemas.SESSIONS,
    )
    summary_df = summarise_daily_sessions(
        read_sessions(spark, str(tmp_path / "log.parquet"))
    )
    plan = summary_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)


def test_daily_summary_handles_nulls_empty_strings_and_duplicates(spark):
    empty_string_session = session(
        "2024-01-01", "", [hit(DEPOSIT, ""), None, hit()], visit_date=""
    )
    rows = [
        empty_string_session,
        empty_string_session,
        session("2024-01-01", "", [hit(DEPOSIT, "home", action="Error")]),
        session("2024-01-02", None, None, visit_date=None, custom_dimensions=None),
        session("2024-01-03", "a", []),
        session("2024-01-03", "a", [None], visit_date=None),
        session("2024-01-04", "a", [hit(DEPOSIT)], session_date=None),
    ]
    assert [
        row[1:]
        for row in sorted_rows(summarise_daily_sessions(make_sessions_df(spark, rows)))
    ] == [
        (1, 1, 1, 1, 0, 1),
        (3, 2, 1, 7, 2, 2),
        (1, 0, 0, 0, 0, 0),
        (2, 1, 1, 1, 0, 0),
    ]
    assert summarise_daily_sessions(make_sessions_df(spark, [])).isEmpty()


@pytest.fixture
def export(tmp_path):
    """Write nine shards with a valid schema; the last is a single file, not a directory."""
    rows = camel_case([session("2024-01-01", "a", [hit()])])
    for name in [
        *[f"sessions_2024010{day}/0.parquet" for day in range(1, 9)],
        "sessions_20240109",
    ]:
        write_parquet(
            tmp_path / "export" / name, rows, to_export_type(schemas.SESSIONS)
        )
    return tmp_path / "export"


def test_shards_with_same_schema_are_validated_in_one_spark_job(spark, export):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", str(export))
    sessions_df = read_export_shards(spark, str(export))
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(str(export))) == 1
    assert sessions_df.count() == 9


def test_schema_error_names_invalid_shard_despite_incomplete_uploads(spark, export):
    field_types = {
        field.name: field.dataType for field in to_export_type(schemas.SESSIONS)
    }
    invalid_schema = schemas.build_struct(**field_types | {"date": schemas.LONG})
    for day in "57":
        write_parquet(export / f"sessions_2024010{day}/0.parquet", [], invalid_schema)
    with pytest.raises(
        schemas.SchemaMismatchError, match="sessions_20240105.*date is bigint"
    ):
        read_export_shards(spark, str(export))

    # Simulate incomplete uploads; Spark ignores files with this suffix.
    for day in "25":
        (export / f"sessions_2024010{day}/0._COPYING_").write_bytes(b"PAR")
    with pytest.raises(
        schemas.SchemaMismatchError, match="sessions_20240105.*date is bigint"
    ):
        read_export_shards(spark, str(export))
    assert read_export_shards(spark, str(export), last="2024-01-04").count() == 4


def test_rejects_empty_shard_directory(spark, export):
    (export / "sessions_20240110").mkdir()
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        read_export_shards(spark, str(export))
