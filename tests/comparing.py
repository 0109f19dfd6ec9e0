"""Result comparison helpers and reference implementations of metrics."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as a sorted list of tuples, optionally selecting only `columns`."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    projected = arrow_table.select(columns) if columns else arrow_table
    return sorted(zip(*projected.to_pydict().values()), key=_sort_key)


def assert_tables_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert len(actual_table) == len(expected_table)
    for row, expected_row in zip(
        sorted_rows(actual_table), sorted_rows(expected_table)
    ):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"


def pairwise_auc(scores, labels) -> float:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs; ties count half."""
    scores, labels = np.asarray(scores), np.asarray(labels)
    negative_scores = np.sort(scores[labels == 0])
    num_below, num_at_or_below = (
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    )
    return float((num_below + num_at_or_below).mean() / 2 / len(negative_scores))


def _is_close(value, expected) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return math.isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected


def _sort_key(row: tuple) -> list:
    def to_comparable(value):
        if isinstance(value, float):
            return float(f"{value:.8g}")
        return repr(value) if isinstance(value, list | dict) else value

    return [(value is not None, to_comparable(value)) for value in row]
