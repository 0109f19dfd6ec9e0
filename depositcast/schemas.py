"""Schemas of the tables shared between jobs.

The misspelled columns `n_porfolios` and `roc_acu` (area under the ROC curve) match the existing
tables and are kept for compatibility with downstream consumers.
"""

from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from depositcast.spec import FEATURES

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
SITE_TIME = TimestampNTZType()


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct type from the fields of `parts`, followed by the keyword fields."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


_DIMENSIONS = ArrayType(build_struct(index=LONG, value=STRING))
_EVENT = build_struct(event_category=STRING, event_action=STRING)

SESSIONS = build_struct(
    visit_id=LONG,
    visitor_id=LONG,
    session_date=DATE,
    visit_date=STRING,
    started_at=SITE_TIME,
    device=STRING,
    custom_dimensions=_DIMENSIONS,
    hits=ArrayType(
        build_struct(
            offset_ms=LONG,
            page_path=STRING,
            event_info=_EVENT,
            custom_dimensions=_DIMENSIONS,
        )
    ),
)

# The session fields used by features and labels. Spark cannot prune nested columns when several hit
# fields pass through an explode, so page paths must be omitted from the read schema.
SESSION_ACTIVITY = build_struct(
    visit_id=LONG,
    visitor_id=LONG,
    session_date=DATE,
    visit_date=STRING,
    started_at=SITE_TIME,
    custom_dimensions=_DIMENSIONS,
    hits=ArrayType(build_struct(event_info=_EVENT, custom_dimensions=_DIMENSIONS)),
)

FACTS = build_struct(
    user_id=STRING,
    section=STRING,
    profile=build_struct(
        fecha=STRING, user_type=STRING, inversor=STRING, portfolio=STRING
    ),
    n_sessions=LONG,
    n_hits=LONG,
    transferencias=LONG,
    pf=LONG,
)

USER_FEATURES = build_struct(
    query_date=STRING, user_id=STRING, **dict.fromkeys(FEATURES, LONG)
)
TRAINING_SET = build_struct(USER_FEATURES, label=LONG)
TRAINING_EXTRACT = build_struct(USER_FEATURES, label=STRING)

PREDICTIONS = build_struct(
    user_id=STRING, proba=DOUBLE, model=STRING, predicted_week=STRING
)
# IDs of the latest score batch merged into a prediction and the latest one to set its probability.
LATEST_BATCH_IDS = build_struct(last_batch_id=LONG, proba_batch_id=LONG)
SCORE_BATCHES = build_struct(build_struct(batch_id=LONG), PREDICTIONS)
LOOKUP_REQUESTS = build_struct(request_id=LONG, requested_at=SITE_TIME, user_id=STRING)

METRICS = build_struct(f1_score=DOUBLE, precision=DOUBLE, recall=DOUBLE, roc_acu=DOUBLE)
CONFUSION = build_struct(tn=LONG, fp=LONG, fn=LONG, tp=LONG)
REGISTRY = build_struct(
    build_struct(training_date=STRING, file_name_in_bucket=STRING), METRICS
)
EVALUATIONS = build_struct(
    build_struct(file_name_in_bucket=STRING, predicted_week=STRING), METRICS, CONFUSION
)

TREES = build_struct(
    tree_id=LONG,
    model=STRING,
    nodes=ArrayType(
        build_struct(
            feature=STRING,
            threshold=DOUBLE,
            left_node=INT,
            right_node=INT,
            proba=DOUBLE,
        )
    ),
)

PREPROCESSOR = build_struct(
    slot=INT, input_name=STRING, treatment=STRING, feature=STRING, category=LONG
)
FITTED_PREPROCESSOR = build_struct(PREPROCESSOR, center=DOUBLE, spread=DOUBLE)

JOB_TRIGGERS = build_struct(
    trigger_id=LONG, job=STRING, fired_at=SITE_TIME, date_arg=STRING
)


class SchemaMismatchError(ValueError):
    """Raised when an expected field is missing from a table or has the wrong type."""


def require_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise `SchemaMismatchError` if any expected field, at any depth, is missing or mistyped."""
    mismatches = list(_find_schema_mismatches(actual, expected, ()))
    if mismatches:
        raise SchemaMismatchError(
            f"{table_name} does not have its declared schema: {'; '.join(mismatches)}"
        )


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        for field in expected:
            field_path = (*path, field.name)
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path
                )
            else:
                yield f"{'.'.join(field_path)} is missing"
    elif isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected:
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
