"""Helpers for Spark session setup, checkpointing and running independent actions concurrently."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from depositcast.sources.files import get_folder_size_bytes, qualify_path

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LEAST_TASK_BYTES = 4 * 2**20
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_PARTITION_BYTES = 8 * 2**20

# These settings only affect speed and disk use; results are the same in any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    app_name: str, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config; spark-submit sets the master."""
    merged_conf = {**DEFAULT_SPARK_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is not None:
        if current_dir is None or not current_dir.startswith(
            f"{qualify_path(spark, configured_dir)}/"
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="depositcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def coalesce_by_size(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and coalesce it to a size-based partition count or the core count, if larger.

    A checkpoint keeps all upstream partitions, however few rows they contain. In a long chain of
    selective transformations, scheduling nearly empty tasks would dominate the runtime.
    """
    spark = df.sparkSession
    checkpointed_df = materialize(df)
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    partitions_by_size = math.ceil(
        get_folder_size_bytes(spark, checkpoint_path) / LEAST_TASK_BYTES
    )
    return checkpointed_df.coalesce(
        max(partitions_by_size, spark.sparkContext.defaultParallelism)
    )


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap this session's file scan partitions at `SMALL_PARTITION_BYTES`.

    A write partitioned by day first sorts each task's rows, and nested sessions take about 20 times
    their on-disk size in memory. At Spark's default of 128 MB per task, that spills gigabytes.
    """
    original_value = spark.conf.get(MAX_PARTITION_BYTES_KEY)
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", original_value.lower()).groups()
    original_bytes = int(number) * 1024 ** " kmgtp".index(unit)
    spark.conf.set(MAX_PARTITION_BYTES_KEY, min(original_bytes, SMALL_PARTITION_BYTES))
    try:
        yield
    finally:
        spark.conf.set(MAX_PARTITION_BYTES_KEY, original_value)


def compute_task_count(
    spark: SparkSession, row_count: int, fewest_rows: int, most_rows: int
) -> int:
    """Return the number of tasks to use for work with a high per-row cost.

    Spark sizes tasks by bytes, which would leave most cores idle. This uses as many cores as can get
    at least `fewest_rows` each, and adds more tasks if each would otherwise exceed `most_rows`.
    """
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(row_count // fewest_rows, cores), math.ceil(row_count / most_rows), 1
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run a Spark action for each item in a thread pool and return the results in input order.

    Fitting a model is a long chain of short stages, which leaves capacity for concurrent fits.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
