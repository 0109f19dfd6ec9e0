"""Helpers for moving run-level values (dates, model names, settings) between the driver and Spark."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Run-level keys grow with time, not data volume: this allows one per day for over 250 years.
MAX_RUN_KEYS = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and runs no Python task."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    return spark.createDataFrame([], schema).where("false")


def union_all(
    spark: SparkSession, tables: Iterable[DataFrame], schema: StructType
) -> DataFrame:
    """Union `tables` by column name, or return an empty DataFrame with `schema` if there are none."""
    return reduce(
        DataFrame.unionByName, list(tables) or [create_empty_df(spark, schema)]
    )


def collect_run_keys(df: DataFrame, key: Column | str) -> list:
    """Collect the distinct non-null values of a date or run ID column, in ascending order.

    More than `MAX_RUN_KEYS` values indicates that the column is not a run-level key, so this
    raises `ValueError` rather than collecting them all to the driver.
    """
    values = (
        df.select(key).dropna().distinct().limit(MAX_RUN_KEYS + 1).toArrow().column(0)
    )
    if len(values) > MAX_RUN_KEYS:
        raise ValueError(
            f"{key} should name days or runs, but has over {MAX_RUN_KEYS} values"
        )
    return sorted(values.to_pylist())
