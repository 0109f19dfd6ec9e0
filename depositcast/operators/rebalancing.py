"""Class rebalancing before training: undersample the majority, then oversample the minority.

Oversampling uses SMOTE (Chawla et al., "SMOTE: Synthetic Minority Over-sampling Technique", 2002).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, collect_list, explode, get, lit

from depositcast.functions.numbers import hash_to_bucket, hash_to_uniform
from depositcast.operators.neighbours import (
    NUM_NEIGHBOURS,
    assemble_vectors,
    build_neighbourhoods,
    with_neighbours,
)
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.ranking import with_row_number
from depositcast.operators.sampling import (
    MINORITY_RATIO,
    LabelCounts,
    count_labels,
    compute_majority_size,
    get_minority_label,
    with_kept,
)
from depositcast.runtime import materialize
from depositcast.spec import SEED


def get_minority_vectors(
    features_df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Return the minority class's feature vectors for nearest-neighbour search."""
    return _get_vectors_for_label(
        features_df, get_minority_label(count_labels(features_df)), inputs
    )


def undersample(
    features_df: DataFrame, ratio: float = MINORITY_RATIO, seed: int = SEED
) -> DataFrame:
    """Keep all minority rows and sample the majority to a minority-to-majority `ratio`."""
    return with_kept(features_df, ratio, seed).filter("kept").drop("kept")


def generate_smote_rows(
    features_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    ratio: float = MINORITY_RATIO,
    k: int = NUM_NEIGHBOURS,
    seed: int = SEED,
    counts: LabelCounts | None = None,
) -> DataFrame:
    """Generate enough synthetic minority rows to match the size of the undersampled majority.

    Each row is interpolated at fraction `gap` between a random minority user (`base_id`) and one
    of its `k` nearest minority neighbours. A single minority user has no neighbours and yields no
    rows. Pass precomputed label `counts` to avoid an extra scan of `features_df`.
    """
    counts = counts or count_labels(features_df)
    label = get_minority_label(counts)
    minority_size = counts[label]
    num_synthetic = (
        compute_majority_size(counts, ratio) - minority_size
        if minority_size >= 2
        else 0
    )

    minority_df = _get_vectors_for_label(features_df, label, inputs)
    draws_df = features_df.sparkSession.range(num_synthetic).select(
        col("id").alias("draw"),
        (hash_to_bucket("id", "base", seed, minority_size or 1) + 1).alias("position"),
    )
    # Number only the ids, and keep each user's draws in one array until the neighbours are joined.
    numbered_df = with_row_number(minority_df.select("user_id"), [], ["user_id"])
    grouped_draws_df = draws_df.groupBy("position").agg(
        collect_list("draw").alias("draws")
    )
    base_df = materialize(
        grouped_draws_df.join(numbered_df, "position").join(minority_df, "user_id")
    )
    neighbours_df = with_neighbours(
        base_df, build_neighbourhoods(minority_df, k), k, "user_id"
    )
    neighbour_index = hash_to_bucket(
        "draw", "neighbour", seed, array_size("neighbours")
    ).cast("int")
    pairs_df = neighbours_df.withColumn("draw", explode("draws")).withColumns(
        {
            "neighbour": get("neighbours", neighbour_index),
            "gap": hash_to_uniform("draw", "gap", seed),
        }
    )

    start = col("vector")
    end = col("neighbour.vector")
    interpolated_cols = [
        (start[index] + col("gap") * (end[index] - start[index])).alias(name)
        for index, name in enumerate(inputs)
    ]
    return pairs_df.select(
        col("user_id").alias("base_id"),
        col("neighbour.user_id").alias("neighbour_id"),
        "gap",
        *interpolated_cols,
        lit(label).cast("long").alias("label"),
    )


def rebalance(
    features_df: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    ratio: float = MINORITY_RATIO,
    seed: int = SEED,
    counts: LabelCounts | None = None,
) -> DataFrame:
    """Return training inputs and labels with an equal number of rows per class."""
    undersampled_df = undersample(features_df, ratio, seed).select(*inputs, "label")
    synthetic_df = generate_smote_rows(
        features_df, inputs, ratio, seed=seed, counts=counts
    )
    return undersampled_df.union(synthetic_df.select(*inputs, "label"))


def _get_vectors_for_label(
    features_df: DataFrame, label: int, inputs: Sequence[str]
) -> DataFrame:
    return materialize(
        assemble_vectors(features_df.filter(col("label") == label), inputs)
    )
