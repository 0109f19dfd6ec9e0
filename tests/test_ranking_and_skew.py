import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    repeat,
    spark_partition_id,
    struct,
)

from depositcast.operators import skew
from depositcast.operators.ranking import (
    RANGE_BUCKET_COL,
    with_range_bucket,
    with_row_number,
    with_running_max,
    with_running_sums,
)
from depositcast.operators.skew import can_broadcast, find_hot_key_hashes, salted_join
from depositcast.schemas import LONG, STRING, build_struct
from tests.builders import table
from tests.comparing import assert_tables_equal

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with one hot key on about half the rows and some null keys."""
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 5 + list("abcdefghijklmno")
    records = [
        (i, rng.choice(keys), rng.choice([None, *range(9)])) for i in range(2000)
    ]
    rng.shuffle(records)
    return table(spark, records, build_struct(id=LONG, key=STRING, value=LONG))


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_window_functions(rows, by):
    window = Window.partitionBy(*by)
    ordered_window = window.orderBy(desc("id"))
    order_by = [desc("id")]
    value_sum = F.sum("value")
    sum_cols = {
        "running_value": value_sum.over(ordered_window),
        "total_value": value_sum.over(window),
    }
    rank_cols = {
        "position": count("*").over(ordered_window),
        "group_size": count("*").over(window),
    }
    running_max_df = rows.withColumn("value", F.max("value").over(ordered_window))
    assert_tables_equal(
        with_running_sums(rows, by, order_by, ["value"]), rows.withColumns(sum_cols)
    )
    assert_tables_equal(
        with_row_number(rows, by, order_by), rows.withColumns(rank_cols)
    )
    assert_tables_equal(with_running_max(rows, by, order_by, "value"), running_max_df)


def test_large_group_is_split_into_multiple_range_buckets(rows):
    bucket_counts_df = (
        with_range_bucket(rows, ["key"], ["id"]).groupBy(RANGE_BUCKET_COL).count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < rows.count() / 4


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    right_rows = [("hot", 3), ("hot", 6), ("a", 5), (None, 0), ("unused", 1)]
    right_df = table(spark, right_rows, build_struct(key=STRING, low=LONG))
    condition = col("value") > col("low")
    expected_df = rows.join(
        right_df, (rows["key"] == right_df["key"]) & condition, how
    ).drop(right_df["key"])
    assert_tables_equal(
        salted_join(rows, right_df, "key", "id", how, condition), expected_df
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    right_df = table(spark, [("hot", 3)], build_struct(key=STRING, low=LONG))
    joined_df = salted_join(rows, right_df, "key", "id", "left").withColumn(
        "task", spark_partition_id()
    )
    assert joined_df.filter("key = 'hot'").select("task").distinct().count() >= 4


def test_only_frequent_keys_are_detected_as_hot(rows):
    assert (
        len(find_hot_key_hashes(rows, "key", 16)),
        find_hot_key_hashes(rows, "id", 16),
    ) == (2, [])


def test_can_broadcast_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5000)
    nested_col = array(struct(repeat(lit("x"), 5000).alias("text"))).alias("items")
    assert can_broadcast(spark.range(50)) and not can_broadcast(
        spark.range(1).select(nested_col)
    )
