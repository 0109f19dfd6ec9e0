"""Preprocessing that converts the feature table into numeric model inputs."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    struct,
    trim,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from depositcast import schemas, spec
from depositcast.sources.small import MAX_RUN_KEYS, create_literal_df

NUMERIC = "numeric"
CATEGORICAL = "categorical"
PASSTHROUGH = "passthrough"


class InputSpec(NamedTuple):
    """A model input and the feature it is derived from."""

    input_name: str
    treatment: str
    feature: str
    category: int | None = None


class ScalingParams(NamedTuple):
    """A feature's mean and population standard deviation; `spread` is 1 for a constant feature."""

    center: float | None
    spread: float | None


_UNFITTED_SCALING = ScalingParams(None, None)


def clean_labelled_rows(df: DataFrame) -> DataFrame:
    """Drop rows with any null or a label other than 0 or 1, and cast the label to long."""
    label = trim(col("label").cast("string"))
    valid_df = df.dropna().filter(label.isin("0", "1"))
    return valid_df.withColumn("label", (label == "1").cast("long"))


@dataclass(frozen=True)
class Preprocessor:
    """An unfitted definition of the model inputs."""

    slots: tuple[InputSpec, ...]

    @classmethod
    def define(
        cls,
        scaled: Sequence[str] = spec.SCALED_FEATURES,
        encoded: Mapping[str, Sequence[int]] = spec.ENCODED_FEATURES,
        unchanged: Sequence[str] = spec.UNCHANGED_FEATURES,
    ) -> "Preprocessor":
        """Define the inputs in order: standardised, one-hot encoded, then passthrough features.

        Categories are fixed up front, so a batch with a missing category still has every input.
        """
        one_hot_specs = [
            InputSpec(f"{feature}_{category}", CATEGORICAL, feature, category)
            for feature, categories in encoded.items()
            for category in categories
        ]
        return cls(
            (
                *[InputSpec(feature, NUMERIC, feature) for feature in scaled],
                *one_hot_specs,
                *[InputSpec(feature, PASSTHROUGH, feature) for feature in unchanged],
            )
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "Preprocessor":
        """Load a preprocessor serialized by `to_table`."""
        rows = sorted(df.select(schemas.PREPROCESSOR.names).collect())
        return cls(tuple(InputSpec(*row[1:]) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per model input, without scaling parameters."""
        rows = [(index, *input_spec) for index, input_spec in enumerate(self.slots)]
        return create_literal_df(spark, rows, schemas.PREPROCESSOR).coalesce(1)

    @property
    def input_names(self) -> tuple[str, ...]:
        return tuple(input_spec.input_name for input_spec in self.slots)

    @property
    def scaled_features(self) -> tuple[str, ...]:
        return tuple(
            input_spec.feature
            for input_spec in self.slots
            if input_spec.treatment == NUMERIC
        )

    def fit(self, df: DataFrame) -> "FittedPreprocessor":
        """Compute the scaling parameters from `df` in a single aggregation."""
        moments = df.agg(*self._moments(df)).first()
        return FittedPreprocessor(self, self._scales(moments))

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit on `df` and return its model inputs. This reads `df` twice."""
        return self.fit(df).transform(df)

    def fit_transform_by_date(self, df: DataFrame) -> DataFrame:
        """Fit and transform each `query_date` independently."""
        moments = (
            df.groupBy("query_date").agg(*self._moments(df)).take(MAX_RUN_KEYS + 1)
        )
        if len(moments) > MAX_RUN_KEYS:
            raise ValueError(
                f"query_date should name runs, but has over {MAX_RUN_KEYS} values"
            )
        scale_type = schemas.build_struct(center=schemas.DOUBLE, spread=schemas.DOUBLE)
        scales_type = schemas.build_struct(
            **dict.fromkeys(self.scaled_features, scale_type)
        )
        scales_df = create_literal_df(
            df.sparkSession,
            [(row.query_date, tuple(self._scales(row).values())) for row in moments],
            schemas.build_struct(query_date=schemas.STRING, scales=scales_type),
        )
        scale_cols = {
            feature: (
                col("scales")[feature]["center"],
                col("scales")[feature]["spread"],
            )
            for feature in self.scaled_features
        }
        joined_df = df.join(broadcast(scales_df), "query_date")
        return joined_df.select(
            "query_date", "user_id", *self.input_columns(scale_cols)
        )

    def input_columns(self, scales: Mapping[str, tuple]) -> list[Column]:
        """Build one expression per model input, given each scaled feature's (center, spread)."""
        columns = []
        for input_spec in self.slots:
            value = col(input_spec.feature)
            if input_spec.treatment == NUMERIC:
                center, spread = scales[input_spec.feature]
                value = (value - lit(center)) / lit(spread)
            elif input_spec.treatment == CATEGORICAL:
                value = value == input_spec.category
            elif input_spec.treatment != PASSTHROUGH:
                raise ValueError(
                    f"{input_spec.input_name} has the unknown treatment {input_spec.treatment!r}"
                )
            columns.append(value.cast("double").alias(input_spec.input_name))
        return columns

    def _moments(self, df: DataFrame) -> list[Column]:
        """Build the moment aggregates. Integer features are summed exactly as decimals, so neither
        their scaling nor downstream distance ties depend on row order."""
        moments = [count("*")]
        for feature in self.scaled_features:
            if isinstance(df.schema[feature].dataType, IntegralType):
                decimal_value = col(feature).cast("decimal(19,0)")
                stats = {
                    "total": F.sum(decimal_value),
                    "squares": F.sum(decimal_value * decimal_value),
                }
            else:
                has_variance = F.min(feature) < F.max(feature)
                stats = {
                    "mean": avg(feature),
                    "variance": when(has_variance, var_pop(feature)),
                }
            stat_cols = [stat.alias(name) for name, stat in stats.items()]
            moments.append(struct(count(feature).alias("n"), *stat_cols).alias(feature))
        return moments

    def _scales(self, moments: Row) -> dict[str, ScalingParams]:
        return {
            feature: _scaling_from_moments(moments[feature])
            for feature in self.scaled_features
        }


@dataclass(frozen=True)
class FittedPreprocessor:
    """A preprocessor definition with its fitted scaling parameters."""

    definition: Preprocessor
    scales: Mapping[str, ScalingParams]

    @classmethod
    def from_table(cls, df: DataFrame) -> "FittedPreprocessor":
        """Load a fitted preprocessor serialized by `to_table`."""
        numeric_rows = df.filter(col("treatment") == NUMERIC).collect()
        scales = {
            row.feature: ScalingParams(row.center, row.spread) for row in numeric_rows
        }
        return cls(Preprocessor.from_table(df), scales)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row per model input, with center and spread set for scaled inputs."""
        rows = []
        for index, input_spec in enumerate(self.definition.slots):
            scale = (
                self.scales[input_spec.feature]
                if input_spec.treatment == NUMERIC
                else _UNFITTED_SCALING
            )
            rows.append((index, *input_spec, *scale))
        return create_literal_df(spark, rows, schemas.FITTED_PREPROCESSOR).coalesce(1)

    @property
    def saw_rows(self) -> bool:
        """False if fitted on an empty DataFrame, which leaves the scaling parameters unset."""
        return _UNFITTED_SCALING not in self.scales.values()

    def transform(self, df: DataFrame) -> DataFrame:
        """Return `user_id`, one double column per model input, and `label` if present."""
        label_cols = ["label"] if "label" in df.columns else []
        return df.select(
            "user_id", *self.definition.input_columns(self.scales), *label_cols
        )


def _scaling_from_moments(moments: Row) -> ScalingParams:
    if moments.n == 0:
        return _UNFITTED_SCALING
    if "total" in moments:
        mean = Fraction(moments.total) / moments.n
        variance = Fraction(moments.squares) / moments.n - mean**2
    else:
        mean, variance = moments.mean, moments.variance
    return ScalingParams(float(mean), math.sqrt(variance) if variance else 1.0)


STANDARD_PREPROCESSOR = Preprocessor.define()
MODEL_INPUTS = STANDARD_PREPROCESSOR.input_names
