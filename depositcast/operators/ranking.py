"""Skew-tolerant running aggregates and row numbers for groups of any size.

A plain window sorts each group in a single task. Here rows are range-partitioned into buckets by
group and sort key, a window runs within each bucket, and a small table of per-bucket aggregates
supplies the offset from preceding buckets. A skewed group simply spans more buckets.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from depositcast.runtime import materialize

RANGE_BUCKET_COL = "_slice"
_GROUP_COL = "_group"

SortOrder = Sequence[Column | str]


class Aggregator(NamedTuple):
    """An aggregate function and a null-safe function that merges two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda a, b: coalesce(a + b, a, b))
MAX = Aggregator(F.max, greatest)
MIN = Aggregator(F.min, least)


def with_range_bucket(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `_slice`, a bucket id that increases with the sort order; tied rows share a bucket.

    Spark samples the data to pick range boundaries, so materialize the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        RANGE_BUCKET_COL, spark_partition_id()
    )


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    columns: Sequence[str],
) -> DataFrame:
    """For each column `x`, add `running_x` (cumulative sum through the current row) and `total_x`
    (group sum). The sort order should have no ties."""
    return with_running_aggregates(
        df, group_cols, order_by, dict.fromkeys(columns, SUM)
    )


def with_running_max(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Replace a column with its running maximum through the current row, ignoring nulls."""
    running_df = with_running_aggregates(df, group_cols, order_by, {column: MAX})
    return running_df.withColumn(column, col(f"running_{column}")).select(df.columns)


def with_running_min(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, column: str
) -> DataFrame:
    """Replace a column with its running minimum through the current row, ignoring nulls."""
    running_df = with_running_aggregates(df, group_cols, order_by, {column: MIN})
    return running_df.withColumn(column, col(f"running_{column}")).select(df.columns)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and `group_size`."""
    counted_df = with_running_sums(
        df.withColumn("rows", lit(1)), group_cols, order_by, ["rows"]
    )
    renames = {"running_rows": "position", "total_rows": "group_size"}
    return counted_df.drop("rows").withColumnsRenamed(renames)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """For each column `x` in `aggregators`, add `running_x` (aggregate through the current row)
    and `total_x` (aggregate over the group)."""
    # A struct key makes the join null-safe. Without group columns, all rows form a single group.
    group_key = struct(*group_cols) if group_cols else lit(0)
    bucketed_df = materialize(
        with_range_bucket(df, group_cols, order_by).withColumn(_GROUP_COL, group_key)
    )
    agg_exprs = {
        name: aggregator.aggregate(name) for name, aggregator in aggregators.items()
    }

    bucket_window = Window.partitionBy(_GROUP_COL).orderBy(RANGE_BUCKET_COL)
    preceding_window = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(RANGE_BUCKET_COL, _GROUP_COL)
        .agg(*[agg_exprs[name].alias(name) for name in aggregators])
        .select(
            RANGE_BUCKET_COL,
            _GROUP_COL,
            *[
                agg_exprs[name].over(preceding_window).alias(f"carried_{name}")
                for name in aggregators
            ],
            *[
                agg_exprs[name].over(unbounded_window).alias(f"total_{name}")
                for name in aggregators
            ],
        )
    )

    running_window = (
        Window.partitionBy(RANGE_BUCKET_COL, _GROUP_COL)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = [
        aggregator.combine(
            col(f"carried_{name}"), agg_exprs[name].over(running_window)
        ).alias(f"running_{name}")
        for name, aggregator in aggregators.items()
    ]
    total_cols = [f"total_{name}" for name in aggregators]
    return bucketed_df.join(offsets_df, [RANGE_BUCKET_COL, _GROUP_COL]).select(
        *df.columns, *running_cols, *total_cols
    )
