"""Reader for the raw analytics export: daily `<prefix><yyyyMMdd>` shards with camelCase fields."""

import posixpath
import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, to_date
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from depositcast.days import DayLike, parse_day
from depositcast.functions.dates import SHARD_DATE_FORMAT
from depositcast.runtime import map_concurrently
from depositcast.schemas import SESSION_ACTIVITY, SESSIONS, require_schema
from depositcast.sources.files import read_footer_schema, glob_paths
from depositcast.sources.small import create_empty_df

SHARD_PREFIX = "sessions_"

# Maps session log field names to export field names, at any depth; unlisted names are identical.
EXPORT_NAMES = {
    "visit_date": "date",
    "custom_dimensions": "customDimensions",
    "event_info": "eventInfo",
    "event_category": "eventCategory",
    "event_action": "eventAction",
}


def to_export_type(dtype: DataType) -> DataType:
    """Convert a session log type to its export type. Omits `session_date`, which is in the shard name."""
    if isinstance(dtype, ArrayType):
        return ArrayType(to_export_type(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    fields = [field for field in dtype if field.name != "session_date"]
    return StructType(
        [
            StructField(EXPORT_NAMES.get(f.name, f.name), to_export_type(f.dataType))
            for f in fields
        ]
    )


def read_export_shards(
    spark: SparkSession,
    folder: str,
    first: DayLike = date.min,
    last: DayLike = date.max,
    prefix: str = SHARD_PREFIX,
) -> DataFrame:
    """Read only the shards dated `first` to `last`, inclusive, into the session log schema.

    Days without a shard produce no rows. Raises `SchemaMismatchError` if a field required by the
    features is missing from a shard or has the wrong type.
    """
    shards = [
        path
        for path in glob_paths(spark, f"{folder}/{prefix}{'[0-9]' * 8}")
        if parse_day(first) <= date.fromisoformat(path[-8:]) <= parse_day(last)
    ]
    if not shards:
        return create_empty_df(spark, SESSIONS)

    def validate_schema(shard: str) -> None:
        actual = spark.read.parquet(shard).schema
        require_schema(
            actual, to_export_type(SESSION_ACTIVITY), posixpath.basename(shard)
        )

    map_concurrently(
        spark, validate_schema, _select_representative_shards(spark, shards)
    )
    reader = spark.read.schema(to_export_type(SESSIONS)).option(
        "recursiveFileLookup", "true"
    )
    shard_date = regexp_extract(
        "_metadata.file_path", rf".*/{re.escape(prefix)}(\d{{8}})(/|$)", 1
    )
    export_df = reader.parquet(*shards).withColumn(
        "session_date", to_date(shard_date, SHARD_DATE_FORMAT)
    )
    # The cast renames nested fields by position, which is safe because the read schema sets their order.
    return export_df.select(
        [
            col(EXPORT_NAMES.get(f.name, f.name)).cast(f.dataType).alias(f.name)
            for f in SESSIONS
        ]
    )


def _select_representative_shards(spark: SparkSession, shards: list[str]) -> list[str]:
    """Return the first shard for each distinct schema, plus every shard with no readable footer."""
    footer_schemas = map_concurrently(
        spark, lambda shard: read_footer_schema(spark, shard), shards
    )
    shard_by_schema: dict[str, str] = {}
    for shard, footer_schema in zip(shards, footer_schemas, strict=True):
        shard_by_schema.setdefault(footer_schema or shard, shard)
    return list(shard_by_schema.values())
