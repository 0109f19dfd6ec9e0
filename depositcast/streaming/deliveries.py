"""File stream sources and exactly-once micro-batch processing."""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from depositcast.runtime import compute_task_count
from depositcast.sources.inputs import read_table
from depositcast.sources.store import Store
from depositcast.sources.versioned import VersionedTable

DEFAULT_NUM_MICRO_BATCHES = 3

_ROWS_PER_FILE_RANGE = (10_000, 1_000_000)
# By default, Spark ignores files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def watch_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in a directory in arrival order.

    Files are read regardless of their timestamp, so a late export moved into the directory is
    still picked up. As a result, the stream tracks the name of every file it has read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", _UNLIMITED_FILE_AGE)
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    return reader.parquet(path)


def replay_table(
    store: Store,
    path: str,
    schema: StructType,
    num_batches: int = DEFAULT_NUM_MICRO_BATCHES,
    order: Sequence[str] = (),
) -> DataFrame:
    """Replay a stored table as a stream of roughly `num_batches` micro-batches.

    A file source reads whole files, so a table with enough files is read in place. Otherwise, the
    columns in `schema` are repartitioned into smaller files, range-partitioned by `order` if given.
    The copy is persisted in the store, so an interrupted replay resumes with the same files.
    """
    spark = store.spark
    source_df = read_table(spark, path, schema)
    if len(source_df.inputFiles()) <= num_batches:
        replay_id = hashlib.sha256(
            f"{path} {schema.simpleString()}".encode()
        ).hexdigest()[:16]
        staging_table = store.table(f"replays/{replay_id}", schema)
        if not staging_table.commits():
            files_per_batch = compute_task_count(
                spark, source_df.count() // num_batches, *_ROWS_PER_FILE_RANGE
            )
            repartition = (
                source_df.repartitionByRange if order else source_df.repartition
            )
            staging_table.replace(repartition(num_batches * files_per_batch, *order))
        path = staging_table.commits()[-1].path
    num_files = len(read_table(spark, path, schema).inputFiles())
    return watch_folder(spark, path, schema, math.ceil(num_files / num_batches))


def build_idempotent_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    target: VersionedTable,
    write_batch: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Build a writer that calls `write_batch(batch_df, tag)`, which must end with a single commit
    to `target` under that tag. A micro-batch replayed after a restart is detected by its tag and
    is not written again.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so tags stay unique.
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        tag = f"{name}-{query_id}-{batch_id}"
        if target.has(tag):
            # The state store only advances if the micro-batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, tag)

    writer = stream_df.writeStream.option(
        "checkpointLocation", store.stream_checkpoint(name)
    )
    return writer.foreachBatch(process_batch)


def get_previous_batch_tag(tag: str) -> str:
    """Return the tag that `build_idempotent_writer` used for the previous micro-batch, if any."""
    prefix, _, batch_id = tag.rpartition("-")
    return f"{prefix}-{int(batch_id) - 1}"


def build_aggregate_writer(
    aggregated_df: DataFrame, store: Store, name: str, target: VersionedTable
) -> DataStreamWriter:
    """Build a writer that overwrites `target` with the complete aggregate after each micro-batch.

    Intended for aggregates whose size does not grow with traffic, such as hourly totals. The output
    is written as a single file instead of one file per state partition.
    """

    def overwrite_target(batch_df: DataFrame, tag: str) -> None:
        target.replace(batch_df.repartition(1), tag)

    return build_idempotent_writer(
        aggregated_df, store, name, target, overwrite_target
    ).outputMode("complete")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row when it first arrives.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would be
    shuffled to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    return stream_df.mapInArrow(
        _deduplicate_arrow_batches, stream_df.schema.toNullable()
    ).dropDuplicates()


def _deduplicate_arrow_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()
