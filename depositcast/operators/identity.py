"""Identity resolution for user ids that share browsers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from depositcast.operators.components import MAX_EDGES_PER_TASK, connected_components
from depositcast.operators.sessions import filter_identified_sessions
from depositcast.operators.skew import salted_join
from depositcast.runtime import materialize


def find_linked_user_groups(
    sessions: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return the `group_id` and `group_size` of each non-empty user id. A group is a connected
    component of users linked by shared browsers, identified by its smallest user id."""
    identified = filter_identified_sessions(sessions).filter(col("user_id") != "")
    visitor_users = materialize(identified.select("visitor_id", "user_id").distinct())

    # Linking each browser's users to one hub user connects them all with only one edge per user.
    hubs = visitor_users.groupBy("visitor_id").agg(
        F.min("user_id").alias("hub"), count("*").alias("users")
    )
    edges = salted_join(
        visitor_users, hubs.filter(col("users") > 1), "visitor_id", "user_id"
    )
    components = connected_components(
        edges.select("user_id", "hub"), max_edges_per_task
    )

    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_users = salted_join(components, groups, "component", "node")
    all_users = visitor_users.select("user_id").distinct()
    return all_users.join(linked_users, col("user_id") == col("node"), "left").select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
