"""Readers that load the input tables with explicit schemas."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depositcast import schemas
from depositcast.sources.files import glob_paths
from depositcast.sources.small import create_empty_df

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the session log fields used by features and labels.

    The log may be unpartitioned or partitioned by `session_date`. Either way, filters on
    `session_date` are pushed down to the scan, so a job reads only the days it needs. A missing
    field raises an error, since it would otherwise be silently read as null.
    """
    schemas.require_schema(
        spark.read.parquet(path).schema, schemas.SESSION_ACTIVITY, path
    )
    return read_table(spark, path, schemas.SESSION_ACTIVITY)


def read_session_export(spark: SparkSession, path: str) -> DataFrame:
    """Read full session records after validating the files against the session schema."""
    schemas.require_schema(spark.read.parquet(path).schema, schemas.SESSIONS, path)
    return read_table(spark, path, schemas.SESSIONS)


@dataclass(frozen=True)
class InputTables:
    """Reader for a folder that stores each input table as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def sessions(self) -> DataFrame:
        return read_sessions(self.spark, self.path("web_sessions"))

    def session_export(self) -> DataFrame:
        return read_session_export(self.spark, self.path("web_sessions"))

    def predictions(self) -> DataFrame:
        """Read stored predictions, or an empty DataFrame if no scoring run has created the table yet."""
        if not glob_paths(self.spark, self.path("stored_predictions")):
            log.warning(
                "%s holds no predictions, so they are taken to be empty", self.folder
            )
            return create_empty_df(self.spark, schemas.PREDICTIONS)
        return self._read("stored_predictions", schemas.PREDICTIONS)

    def score_batches(self) -> DataFrame:
        return self._read("score_batches", schemas.SCORE_BATCHES)

    def lookup_requests(self) -> DataFrame:
        return self._read("lookup_requests", schemas.LOOKUP_REQUESTS)

    def training_extract(self) -> DataFrame:
        return self._read("training_extract", schemas.TRAINING_EXTRACT)

    def registry(self) -> DataFrame:
        return self._read("model_registry", schemas.REGISTRY)

    def trees(self) -> DataFrame:
        return self._read("model_trees", schemas.TREES)

    def evaluations(self) -> DataFrame:
        return self._read("evaluation_log", schemas.EVALUATIONS)

    def job_triggers(self) -> DataFrame:
        return self._read("job_triggers", schemas.JOB_TRIGGERS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)
