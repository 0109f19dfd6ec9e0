"""Table that stores the latest prediction for each user."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depositcast.operators.predictions import normalise_predictions, with_batch_ids
from depositcast.schemas import (
    PREDICTIONS,
    LATEST_BATCH_IDS,
    build_struct,
    require_schema,
)
from depositcast.sources.versioned import KeyedTable


class PredictionTable(KeyedTable):
    """Predictions stored with their source score batch IDs, so that batch and streaming writers
    never overwrite a newer batch with an older one.

    Every write is range-partitioned and sorted by `user_id`, so a lookup reads one row group per write.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        initial_df = None if initial is None else with_batch_ids(initial)
        schema = build_struct(PREDICTIONS, LATEST_BATCH_IDS)
        super().__init__(spark, path, schema, "user_id", initial=initial_df)

    def read(
        self, shards: Collection | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the current predictions, excluding batch IDs by default."""
        return super().read(shards, schema or PREDICTIONS)

    def read_for_merge(self) -> DataFrame:
        """Read the current predictions, including batch IDs."""
        return self.read(schema=self.schema)

    def replace(
        self, df: DataFrame, tag: str = "run", shards: Collection = ()
    ) -> DataFrame:
        return super().replace(self._laid_out(df), tag)

    def append(self, df: DataFrame, tag: str = "run") -> DataFrame:
        if self._is_initial():
            self.replace(self._initial, "initial")
        return super().append(self._laid_out(df), tag)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        require_schema(df.schema, PREDICTIONS, self.path)
        return (
            normalise_predictions(df)
            .repartitionByRange(self.key)
            .sortWithinPartitions(self.key)
        )
