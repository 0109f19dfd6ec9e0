import pytest

from depositcast import schemas
from depositcast.operators import skew
from depositcast.plans.recovery import (
    get_attributed_sessions_table,
    recover_anonymous_sessions,
)
from tests.builders import DEPOSIT, hit, session, make_sessions_df
from tests.comparing import sorted_rows

CONVERSION_HITS = [hit(DEPOSIT)]

ROWS = [
    session("2024-04-01", None, CONVERSION_HITS, visit_id=10),
    session("2024-04-02", "zoe", CONVERSION_HITS),
    session("2024-04-03", None, CONVERSION_HITS, visit_id=11),
    session("2024-04-04", "ana", None),
    session("2024-04-04", "bea", []),
    session("2024-04-04", None, None, visit_id=12),
    session("2024-04-05", "", [hit()]),
    *[session("2024-04-06", None, CONVERSION_HITS * 2, visit_id=13)] * 2,
    session("2024-04-08", "zoe", [hit()]),
    session("2024-04-09", None, CONVERSION_HITS, visit_id=14),
    session("2024-04-09", None, CONVERSION_HITS, visit_id=15, visitor_id=2),
]


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_anonymous_sessions_are_attributed_to_last_seen_user(
    spark, store, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    sessions_df = make_sessions_df(spark, ROWS)
    report_df = recover_anonymous_sessions(sessions_df, store)
    assert sorted_rows(
        report_df, "visit_id", "user_id", "n_known_users", "pf", "adds_conversion"
    ) == [
        (10, None, 0, 1, False),
        (11, "zoe", 1, 1, False),
        (12, "bea", 3, 0, False),
        (13, "bea", 3, 2, True),
        (13, "bea", 3, 2, True),
        (14, "zoe", 3, 1, True),
        (15, None, 0, 1, False),
    ]

    stored_df = get_attributed_sessions_table(store).read()
    assert sorted_rows(stored_df, *schemas.SESSIONS.names) == sorted_rows(sessions_df)
    assert sorted_rows(stored_df.filter("is_recovered"), "visit_id") == [
        (11,),
        (12,),
        (13,),
        (13,),
        (14,),
    ]
    original_user_ids = [("",), ("ana",), ("bea",), ("zoe",), ("zoe",)]
    assert sorted_rows(stored_df.filter("visit_id = 1"), "user_id") == original_user_ids
