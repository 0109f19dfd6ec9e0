"""Helpers for building test inputs. All data built with them is synthetic."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depositcast import schemas
from depositcast.operators.preprocessing import MODEL_INPUTS

DEPOSIT = "OP :: Constituir plazo fijo"
TRANSFER = "OP :: Transferencias a terceros"


def hit(
    category: str | None = None, section: str | None = None, action: str = "Success"
) -> dict:
    """Build a page view hit, or an event hit if `category` is given."""
    return {
        "event_info": category and {"event_category": category, "event_action": action},
        "custom_dimensions": (
            [] if section is None else [{"index": 4, "value": section}]
        ),
    }


def session(
    day: str, user, hits, segment=None, investor=None, portfolio=None, **overrides
) -> dict:
    dimensions = {19: user, 2: segment, 35: investor, 36: portfolio}
    return {
        "visit_id": 1,
        "visitor_id": 1,
        "session_date": date.fromisoformat(day),
        "visit_date": day.replace("-", ""),
        "started_at": datetime.fromisoformat(f"{day}T12:00"),
        "custom_dimensions": [
            {"index": index, "value": value}
            for index, value in dimensions.items()
            if value is not None
        ],
        "hits": hits,
        **overrides,
    }


def leaf(proba: float | None) -> dict:
    return {"proba": proba}


def split(feature: str, threshold, left, right, proba: float | None = 0.5) -> dict:
    return {
        "feature": feature,
        "threshold": threshold,
        "left_node": left,
        "right_node": right,
        "proba": proba,
    }


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of values for the leading columns."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list, schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_sessions_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, rows, schemas.SESSIONS)


def write_parquet(path: Path, rows: list, schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def write_wide_sessions(path: Path, megabytes: int) -> None:
    """Write one day of sessions to a Parquet file of about `megabytes` MB, in 1 MB row groups."""
    rows = [
        session("2024-01-01", f"u{i}", [hit()], device="x" * 10_000)
        for i in range(100 * megabytes)
    ]
    write_options = {
        "compression": "none",
        "use_dictionary": False,
        "write_statistics": False,
    }
    pq.write_table(
        make_arrow_table(rows, schemas.SESSIONS),
        path,
        row_group_size=100,
        **write_options,
    )


def make_matrix_df(spark: SparkSession, inputs: np.ndarray, labels) -> DataFrame:
    """Build a labelled feature matrix with user IDs derived from the row index."""
    columns = {
        "user_id": [f"u{i:05d}" for i in range(len(inputs))],
        **dict(zip(MODEL_INPUTS, np.asarray(inputs, dtype=float).T)),
        "label": np.asarray(labels, dtype=np.int64),
    }
    return spark.createDataFrame(pa.table(columns))


def make_random_inputs(num_rows: int, seed: int) -> np.ndarray:
    """Generate realistic model inputs: three skewed counts, a one-hot segment and sparse flags."""
    rng = np.random.default_rng(seed)
    counts = rng.geometric([0.3, 0.15, 0.6], (num_rows, 3)) / [3.0, 6.0, 1.0] - 1
    segments = np.eye(3)[rng.choice(3, num_rows, p=[0.6, 0.2, 0.2])]
    return np.column_stack([counts, segments, rng.random((num_rows, 11)) < 0.15])
