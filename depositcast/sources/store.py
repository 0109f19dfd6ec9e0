"""Storage for all state that jobs persist between runs."""

import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from depositcast import schemas
from depositcast.runtime import new_scratch_path
from depositcast.sources.prediction_table import PredictionTable
from depositcast.sources.small import union_all
from depositcast.sources.versioned import (
    PendingAppend,
    KeyedTable,
    StagedTable,
    VersionedTable,
)


class Store:
    """The registry, models, predictions and logs under one root folder.

    A store can be seeded with existing tables, passed as keyword arguments. These are never
    modified: the first write to one creates the store's own copy (copy-on-write).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        registry: DataFrame | None = None,
        trees: DataFrame | None = None,
        predictions: DataFrame | None = None,
        evaluations: DataFrame | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.registry = self.table("model_registry", schemas.REGISTRY, initial=registry)
        self.imported_trees = self.table("imported_trees", schemas.TREES, initial=trees)
        self.predictions = PredictionTable(
            spark, f"{self.root}/predictions", predictions
        )
        self.evaluations = self.table(
            "evaluation_log", schemas.EVALUATIONS, initial=evaluations
        )
        self.preprocessor = self.table("preprocessor", schemas.PREPROCESSOR)

    @classmethod
    def scratch(cls, spark: SparkSession, **initial_tables: DataFrame) -> "Store":
        """Create a temporary store in the shared checkpoint directory for a one-off run."""
        return cls(spark, new_scratch_path(spark, "store"), **initial_tables)

    def table(
        self,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        initial: DataFrame | None = None,
    ) -> VersionedTable:
        """Return the versioned table with the given name."""
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, initial
        )

    def keyed_table(self, name: str, schema: StructType, key: str) -> KeyedTable:
        """Return the keyed table with the given name, for row-level upserts."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)

    def draft(self, table: VersionedTable) -> PendingAppend:
        """Create an empty, single-use `PendingAppend` for a table in this store."""
        return PendingAppend(table, f"{self.root}/drafts/{uuid.uuid4().hex}")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the named stream's offsets and state."""
        return f"{self.root}/stream_checkpoints/{name}"

    def model_table(self, model: str, artifact: str, schema: StructType) -> StagedTable:
        """Return a model artifact table, which is published when training commits its registry
        row. The model name is URL-encoded because it may come from input data."""
        path = f"{self.root}/models/name={quote(model, safe='')}/{artifact}"
        return StagedTable(self.spark, path, schema, gate=self.registry)

    def forest(self, model: str) -> StagedTable:
        """Return the table of trees for a model trained in this store."""
        return self.model_table(model, "trees", schemas.TREES)

    def training_scaling(self, model: str) -> VersionedTable:
        """Return the table of preprocessing parameters fitted on the model's training set."""
        return self.model_table(model, "scaling", schemas.FITTED_PREPROCESSOR)

    def trees(self, models: Iterable[str]) -> DataFrame:
        """Read the given models' trees, preferring trained over imported; unknown models yield no rows."""
        model_names = set(models)
        trained_models = {
            model for model in model_names if self.forest(model).commits()
        }
        imported_df = self.imported_trees.read().filter(
            col("model").isin(model_names - trained_models)
        )
        trained_dfs = [self.forest(model).read() for model in sorted(trained_models)]
        return union_all(self.spark, [imported_df, *trained_dfs], schemas.TREES)
