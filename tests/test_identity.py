import random

import pytest

from depositcast.operators.identity import find_linked_user_groups
from tests.builders import session, make_sessions_df
from tests.comparing import sorted_rows


@pytest.mark.parametrize("max_links_in_task", [0, 40, 10**6])
def test_connected_components_handle_long_chains_and_high_degree_visitors(
    spark, max_links_in_task
):
    chain_users = [f"c{i:03d}" for i in range(150)]
    random.Random(0).shuffle(chain_users)
    shared_browser_users = [f"k{i:03d}" for i in range(200)]
    edges = [
        (i + offset, user) for i, user in enumerate(chain_users) for offset in (0, 1)
    ]
    edges += [(1000, user) for user in shared_browser_users * 2]
    # Empty or null user IDs must not create links.
    edges += [(2000, "alone"), (2000, ""), (2000, None), (0, ""), (1000, None)]
    sessions_df = make_sessions_df(
        spark, [session("2024-01-01", u, None, visitor_id=v) for v, u in edges]
    )

    groups = (["alone"], chain_users, shared_browser_users)
    expected = sorted(
        (user, min(group), len(group)) for group in groups for user in group
    )
    assert (
        sorted_rows(find_linked_user_groups(sessions_df, max_links_in_task)) == expected
    )
