"""Tests for feature logic, using session logs small enough to verify by hand."""

from itertools import product

import pytest
from pyspark.sql.functions import col

from depositcast import schemas
from depositcast.functions.profile import (
    count_holdings,
    normalize_portfolio,
    product_flags,
)
from depositcast.operators.features import (
    aggregate_daily_activity,
    labelled_features,
    labelled_features_by_date,
    user_features,
    user_features_by_date,
)
from depositcast.operators.labels import build_last_week_labels
from depositcast.sources.inputs import InputTables, read_sessions
from depositcast.sources.small import union_all
from tests.builders import DEPOSIT, TRANSFER, hit, session, make_sessions_df, table
from tests.comparing import assert_tables_equal, sorted_rows
from tests.shuffles import get_shuffle_row_counts

AS_OF = "2024-03-15"


@pytest.fixture(scope="module")
def log(spark):
    """Return sessions on both sides of every window boundary."""
    transfer_hit = hit(TRANSFER, "home")
    error_hit = hit(TRANSFER, "home", action="Error")
    deposit_hit = hit(DEPOSIT, "inversiones")
    rows = [
        session("2024-01-06", "a", [hit(DEPOSIT)], "MASIVO", "no"),
        session(
            "2024-01-07",
            "a",
            [transfer_hit, transfer_hit, error_hit],
            "MASIVO",
            "no",
            "sin tenencia",
        ),
        session(
            "2024-03-07",
            "a",
            [deposit_hit, hit()],
            "EMINENT",
            "si",
            " bonos-usd fima-ars",
        ),
        session("2024-03-08", "a", [deposit_hit], "EMINENT", "si", "bonos-usd"),
        session("2024-01-14", "b", [transfer_hit], "MASIVO", "si", "acciones-ars"),
        session("2024-01-15", "b", [hit(section="cuentas")]),
        session(
            "2024-03-14",
            "b",
            [hit(DEPOSIT, action="Error")],
            "MASIVO",
            "no",
            "sin tenencia",
        ),
        session("2024-03-15", "b", [hit(DEPOSIT)], "EMINENT", "si", "fima-usd"),
        session("2024-02-01", "c", [hit()], "MASIVO", "no", ""),
        session("2024-02-01", "c", [hit()], "EMINENT", "si", "fima-usd"),
        session("2024-03-10", "c", [], "EMINENT", "si", "cedears-usd"),
        session("2024-03-10", "d", [hit(DEPOSIT)], "OTRO", "no", "cedears-ars"),
        session("2024-03-10", None, [hit(DEPOSIT)], "MASIVO", "no"),
    ]
    return make_sessions_df(spark, rows)


def nonzero_features_by_user(features_df) -> dict[str, dict]:
    rows = [row.asDict() for row in features_df.drop("query_date").collect()]
    return {
        row.pop("user_id"): {name: value for name, value in row.items() if value}
        for row in rows
    }


def test_scoring_features(log):
    assert nonzero_features_by_user(user_features(log, AS_OF)) == {
        "a": {
            "n_porfolios": 1,
            "bonos_usd": 1,
            "inversor": 1,
            "user_type": 2,
            "pf": 2,
            "distinct_sections": 1,
            "seccion_inversiones": 1,
        },
        "b": {"user_type": 1, "distinct_sections": 1},
        "c": {"n_porfolios": 1, "user_type": 1},
        "d": {"n_porfolios": 1, "cedears_ars": 1, "user_type": 3, "pf": 1},
    }


def test_training_rows_require_activity_in_both_windows(log):
    assert nonzero_features_by_user(labelled_features(log, AS_OF)) == {
        "a": {
            "n_porfolios": 2,
            "bonos_usd": 1,
            "fima_ars": 1,
            "inversor": 1,
            "user_type": 2,
            "pf": 1,
            "transferencias": 2,
            "distinct_sections": 2,
            "seccion_inversiones": 1,
            "label": 1,
        },
        "b": {"user_type": 3, "transferencias": 1, "distinct_sections": 2},
    }


def test_labels_ignore_sessions_without_hits(log):
    assert sorted_rows(build_last_week_labels(log, AS_OF)) == [
        ("a", 1),
        ("b", 0),
        ("d", 1),
    ]


def test_uses_first_custom_dimension_entry_even_if_null(spark):
    def make_session_with_ids(*user_ids):
        entries = [{"index": 19, "value": value} for value in user_ids]
        return session("2024-03-10", None, [hit()], custom_dimensions=entries)

    sessions_df = make_sessions_df(
        spark,
        [
            make_session_with_ids("first", "second"),
            make_session_with_ids(None, "hidden"),
        ],
    )
    assert sorted_rows(user_features(sessions_df, AS_OF), "user_id") == [("first",)]


def test_portfolio_string_parsing(spark):
    cases = [
        (None, None, 0, 0),
        ("", "", 1, 0),
        ("sin tenencia", "sin_tenencia", 0, 0),
        (" sin tenencia", "sin_tenencia", 0, 0),
        ("  sin tenencia", " sin_tenencia", 2, 0),
        (" bonos-usd fima-ars", "bonos-usd fima-ars", 2, 1),
        ("bonos-usd  fima-ars", "bonos-usd  fima-ars", 3, 1),
        ("bonos-usd ", "bonos-usd ", 2, 1),
        ("bonos-usd bonos-usd", "bonos-usd bonos-usd", 2, 1),
        ("sin tenencia bonos-usd", "sin_tenencia bonos-usd", 2, 1),
        ("xbonos-usdx", "xbonos-usdx", 1, 1),
        ("BONOS-USD", "BONOS-USD", 1, 0),
    ]
    raw_df = table(spark, cases, schemas.build_struct(raw=schemas.STRING))
    normalized = normalize_portfolio(col("raw"))
    has_bonds = product_flags(normalized)["bonos_usd"]
    result_df = raw_df.select("raw", normalized, count_holdings(normalized), has_bonds)
    assert [tuple(row) for row in result_df.collect()] == cases


def test_multi_date_features_match_single_date_features(spark, odd_tables):
    sessions_df = InputTables(spark, odd_tables).sessions()
    dates = ["2024-01-02", "2024-04-30", "2024-05-01", "2024-05-17", "2025-01-01"]
    for multi_date_fn, single_date_fn, schema in (
        (user_features_by_date, user_features, schemas.USER_FEATURES),
        (labelled_features_by_date, labelled_features, schemas.TRAINING_SET),
    ):
        expected_df = union_all(
            spark, [single_date_fn(sessions_df, day) for day in dates], schema
        )
        assert_tables_equal(multi_date_fn(sessions_df, dates), expected_df)


def test_multi_date_features_handle_rare_sections_malformed_dates_nulls_and_duplicates(
    spark,
):
    sections = ["", "inversiones", *map(str, range(148))]
    visits = [
        ("2024-01-03", "a", sections),
        ("2024-02-01", "a", sections[100:]),
        ("2024-03-14", "a", sections[50:]),
        ("2024-03-14", "b", sections[2:]),
        ("2024-01-03", "gone", sections[-1:]),
        ("2024-03-05", "", [None]),
        ("2024-03-05", None, sections),
        ("2024-03-05", "idle", []),
    ]
    rows = [
        session(day, user, [hit(DEPOSIT, name) for name in visited])
        for day, user, visited in visits
    ]
    rows += [
        rows[1],
        session("2024-03-05", "idle", None),
        rows[3] | {"session_date": None},
    ]
    date_strings = [None, "", "9", "2024-03-09", "20240301", "20240302", "20240302\n"]
    profiles = [("2024-01-03", "MASIVO", None), ("2024-03-01", "EMINENT", "fima-usd")]
    rows += [
        session(day, f"u{i}", [None], segment, None, portfolio, visit_date=visit_date)
        for i, date_pair in enumerate(product(date_strings, repeat=2))
        for visit_date, (day, segment, portfolio) in zip(date_pair, profiles)
    ]
    sessions_df = make_sessions_df(spark, rows)
    dates = ["2024-03-01", "2024-03-02", "2024-03-08", AS_OF]
    expected_df = union_all(
        spark, [user_features(sessions_df, day) for day in dates], schemas.USER_FEATURES
    )
    assert_tables_equal(user_features_by_date(sessions_df, dates), expected_df)
    assert user_features_by_date(sessions_df.limit(0), dates).isEmpty()


def test_multi_date_features_avoid_shuffling_a_row_per_frequent_section_or_day(
    spark, tmp_path
):
    hits = [hit(TRANSFER, str(i)) for i in range(30)]
    days = [f"2024-03-{day:02}" for day in range(1, 15)]
    rows = [session(day, f"u{i}", hits, "MASIVO") for i in range(50) for day in days]
    make_sessions_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "log"))
    sessions_df = read_sessions(spark, str(tmp_path / "log"))
    features_df = user_features_by_date(sessions_df, ["2024-03-08", AS_OF])
    totals = sorted(
        (row.distinct_sections, row.transferencias) for row in features_df.collect()
    )
    assert totals == [(30, 210)] * 50 + [(30, 420)] * 50
    assert get_shuffle_row_counts(features_df) == [100, 100]


@pytest.mark.parametrize(("log_tasks", "user_tasks"), [(1, 2), (3, 6), (5, 8)])
def test_multi_date_features_partition_count_scales_with_input(
    log, log_tasks, user_tasks
):
    features_df = user_features_by_date(
        log.repartition(log_tasks), ["2024-03-08", AS_OF]
    )
    assert features_df.rdd.getNumPartitions() == user_tasks


def test_daily_distinct_section_count_is_exact_with_rare_sections(spark):
    sections = ["", "inversiones", *map(str, range(148))]
    rows = [
        session("2024-01-01", user, [hit(), *[hit(None, name) for name in visited]])
        for user, visited in [
            ("a", sections),
            ("a", sections[80:]),
            ("b", sections[2:]),
            ("c", []),
        ]
    ]
    activity_df = aggregate_daily_activity(make_sessions_df(spark, rows))
    assert [row[1:] for row in sorted_rows(activity_df)] == [
        ("a", 2, 222, 0, 0, 150, 1),
        ("b", 1, 149, 0, 0, 148, 0),
        ("c", 1, 1, 0, 0, 0, 0),
    ]


def test_daily_activity_avoids_shuffling_a_row_per_frequent_section(spark):
    hits = [hit(None, str(i)) for i in range(30)]
    rows = [session("2024-01-01", f"u{i}", hits) for i in range(50)]
    activity_df = aggregate_daily_activity(make_sessions_df(spark, rows))
    assert [row.distinct_sections for row in activity_df.collect()] == [30] * 50
    assert max(get_shuffle_row_counts(activity_df)) == 50


def test_features_avoid_shuffling_a_row_per_frequent_section_or_day(spark, tmp_path):
    hits = [hit(TRANSFER, str(i)) for i in range(30)]
    days = [f"2024-03-{day:02}" for day in range(1, 15)]
    rows = [session(day, f"u{i}", hits, "MASIVO") for i in range(50) for day in days]
    make_sessions_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / "log"))
    features_df = user_features(read_sessions(spark, str(tmp_path / "log")), AS_OF)
    totals = [
        (row.distinct_sections, row.transferencias) for row in features_df.collect()
    ]
    assert totals == [(30, 420)] * 50
    assert max(get_shuffle_row_counts(features_df)) == 50


@pytest.mark.parametrize("last_day", ["2024-02-02", "2024-03-14"])
def test_window_distinct_section_count_is_exact_regardless_of_last_week_frequencies(
    spark, last_day
):
    sections = ["", "inversiones", *map(str, range(148))]
    visits = [
        ("2024-02-01", "a", sections, "MASIVO"),
        (last_day, "a", sections[50:], "EMINENT"),
        (last_day, "b", sections[2:], "MASIVO"),
        ("2024-02-01", "c", ["inversiones"], "EMINENT"),
    ]
    rows = [
        session(day, user, [hit(DEPOSIT, name) for name in visited], segment)
        for day, user, visited, segment in visits
    ]
    features_df = user_features(make_sessions_df(spark, rows), AS_OF)
    columns = ("user_id", "distinct_sections", "seccion_inversiones", "pf", "user_type")
    assert sorted_rows(features_df, *columns) == [
        ("a", 150, 1, 250, 2),
        ("b", 148, 0, 148, 1),
        ("c", 1, 1, 1, 2),
    ]


def test_latest_profile_orders_malformed_dates_lexicographically(spark):
    date_strings = [
        None,
        "",
        "9",
        "00240301",
        "2024-03-09",
        "20240301",
        "20240302",
        "20240302\n",
    ]
    dates_by_user = {
        f"u{i:03}": dates for i, dates in enumerate(product(date_strings, repeat=3))
    }
    rows = [
        session("2024-03-10", user, [None], segment, visit_date=visit_date)
        for user, dates in dates_by_user.items()
        for visit_date, segment in zip(dates, ["EMINENT", "MASIVO", "MASIVO"])
    ]

    def get_expected_user_type(dates: tuple) -> int:
        eminent_key, *other_keys = [
            (visit_date is not None, visit_date or "") for visit_date in dates
        ]
        return 2 if eminent_key > max(other_keys) else 1

    features_df = user_features(make_sessions_df(spark, rows), AS_OF)
    expected = [
        (user, get_expected_user_type(dates)) for user, dates in dates_by_user.items()
    ]
    assert sorted_rows(features_df, "user_id", "user_type") == expected
