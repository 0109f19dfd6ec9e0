"""Train classifiers with MLlib, or with a custom trainer for forests too large for one process."""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    exp,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from depositcast.operators.forest_growth import grow_forest
from depositcast.operators.forest_scoring import cross_join_models, with_proba
from depositcast.operators.preprocessing import MODEL_INPUTS
from depositcast.operators.rebalancing import rebalance
from depositcast.operators.sampling import (
    LabelCounts,
    compute_sample_sizes,
    stratified_sample,
)
from depositcast.runtime import map_concurrently, materialize, new_scratch_path
from depositcast.spec import SEED

INTERCEPT = "(intercept)"

# Each training task shuffles statistics for every open tree node, regardless of its row count.
# Partition size therefore grows at the same rate as partition count, from the single-task limit
# up to a size that still fits comfortably in memory.
_SINGLE_TASK_MAX_ROWS = 5_000
_MAX_ROWS_PER_TASK = 500_000

# MLlib holds all nodes of a forest in one process, and the node count scales with rows * trees.
MAX_MLLIB_TREE_ROWS = 1_250_000

# Either the sub-forests fitted by MLlib or the DataFrame returned by `grow_forest`.
Forest = Sequence[RandomForestClassificationModel] | DataFrame


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a bootstrapped random forest with Gini splits (Breiman, "Random Forests", 2001).

    Tree hyperparameters do not depend on the row count. Each feature is discretised into at most
    `max_bins` bins. All training users are used unless `max_train_users` requests a seeded,
    stratified sample, which is drawn before rebalancing. Hold-out evaluation and scoring are never
    sampled. `tasks` overrides the number of training data partitions.

    MLlib has a serial step at each tree level. Fitting the trees as `parts` concurrent sub-forests
    overlaps that step with other work. Every sub-forest is trained on all rows.
    """

    trees: int = 100
    max_depth: int = 30
    min_leaf_rows: int = 1
    inputs_per_split: int = 4
    max_bins: int = 64
    max_train_users: int | None = None
    tasks: int | None = None
    parts: int = 4
    seed: int = SEED


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for gradient-boosted trees with logistic loss."""

    trees: int = 20
    max_depth: int = 4
    min_leaf_rows: int = 10
    learning_rate: float = 0.2
    seed: int = SEED


def sample_training_users(
    train: DataFrame, counts: LabelCounts, settings: ForestSettings
) -> tuple[DataFrame, LabelCounts]:
    """Return the training users, downsampled to `max_train_users` if set, and their label counts."""
    sample_sizes = compute_sample_sizes(counts, settings.max_train_users)
    return (
        train
        if sample_sizes == counts
        else stratified_sample(train, sample_sizes, settings.seed)
    ), sample_sizes


def prepare_balanced_training_data(
    train: DataFrame,
    counts: LabelCounts,
    settings: ForestSettings,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Sample, rebalance and prepare the training data; `counts` are the label counts of `train`."""
    users, counts = sample_training_users(train, counts, settings)
    balanced = rebalance(users, inputs, seed=settings.seed, counts=counts)
    return prepare_training_data(balanced, inputs, settings.tasks)


def prepare_training_data(
    df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, tasks: int | None = None
) -> DataFrame:
    """Materialize `features` and `label` for tree training, with deterministic partitioning.

    Bootstrap sampling depends on a row's position in its partition. Partitioning and sorting by
    row content makes training reproducible and ensures a retried task draws the same sample.
    Duplicate rows are distributed round-robin, so many identical users do not skew one partition.
    """
    row_counts = materialize(
        df.groupBy(array(*inputs).alias("vector"), "label").count()
    )
    total_rows = row_counts.agg(F.sum("count")).first()[0] or 0
    default_tasks = max(
        math.sqrt(total_rows / _SINGLE_TASK_MAX_ROWS),
        total_rows / _MAX_ROWS_PER_TASK,
        1,
    )
    tasks = tasks or math.ceil(default_tasks)

    assigned = row_counts.withColumn(
        "hand", explode(sequence(lit(0), least("count", lit(tasks)) - 1))
    ).select(
        "vector",
        "label",
        ceil((col("count") - col("hand")) / tasks).cast("int").alias("copies"),
        pmod(F.hash("vector") + col("hand"), lit(tasks)).cast("int").alias("task"),
    )
    partitioned = assigned.repartitionById(tasks, "task").sortWithinPartitions(
        "vector", "label"
    )
    expanded = partitioned.withColumn("label", explode(array_repeat("label", "copies")))
    return materialize(
        expanded.select(array_to_vector("vector").alias("features"), "label")
    )


def fit_forest(
    training_data: DataFrame,
    settings: ForestSettings = ForestSettings(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> Forest:
    """Fit a random forest to the output of `prepare_training_data`.

    Forests too large for MLlib are trained on the executors by `grow_forest`, which uses the same
    hyperparameters but different random draws.
    """
    if training_data.count() * settings.trees > MAX_MLLIB_TREE_ROWS:
        return grow_forest(
            training_data,
            inputs,
            trees=settings.trees,
            max_depth=settings.max_depth,
            min_leaf_rows=settings.min_leaf_rows,
            inputs_per_split=settings.inputs_per_split,
            max_bins=settings.max_bins,
            seed=settings.seed,
        )
    num_subforests = min(settings.parts, settings.trees)
    rng = random.Random(settings.seed)
    estimators = [
        RandomForestClassifier(
            numTrees=len(range(subforest_index, settings.trees, num_subforests)),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(settings.inputs_per_split),
            impurity="gini",
            bootstrap=True,
            seed=rng.getrandbits(31),
            # Avoid serialising the partially built trees into the tasks at every level.
            cacheNodeIds=True,
        )
        for subforest_index in range(num_subforests)
    ]
    return map_concurrently(
        training_data.sparkSession,
        lambda estimator: estimator.fit(training_data),
        estimators,
    )


def forest_to_trees_df(
    spark: SparkSession,
    forest: Forest,
    model: str,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Convert a fitted forest to rows of the trees table, the only storage format for models.

    MLlib saves one Parquet row per node, numbered from the root of its tree. Trees with an empty
    bootstrap sample contribute no vote and are dropped.
    """
    if isinstance(forest, DataFrame):
        return forest.select("tree_id", lit(model).alias("model"), "nodes")

    def export_nodes(subforest_index: int) -> DataFrame:
        path = new_scratch_path(spark, "forest")
        forest[subforest_index].write().save(path)
        tree_id = (
            (col("treeID") * len(forest) + subforest_index)
            .cast("long")
            .alias("tree_id")
        )
        return spark.read.parquet(f"{path}/data").select(tree_id, "nodeData.*")

    nodes = reduce(
        DataFrame.union, map_concurrently(spark, export_nodes, range(len(forest)))
    )
    is_split = col("leftChild") >= 0
    negatives = get("impurityStats", 0)
    positives = zeroifnull(get("impurityStats", 1))
    split_fields = {
        "feature": get(lit(list(inputs)), "split.featureIndex"),
        "threshold": get("split.leftCategoriesOrThreshold", 0),
        "left_node": col("leftChild"),
        "right_node": col("rightChild"),
    }
    node = struct(
        *[when(is_split, value).alias(name) for name, value in split_fields.items()],
        (positives / (negatives + positives)).alias("proba"),
    )
    sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))["node"]
    trees = (
        nodes.filter(negatives + positives > 0)
        .groupBy("tree_id")
        .agg(sorted_nodes.alias("nodes"))
    )
    return trees.select("tree_id", lit(model).alias("model"), "nodes")


def fit_boosted_trees(
    training_data: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> GBTClassificationModel:
    """Fit gradient-boosted trees to the output of `prepare_training_data`."""
    return GBTClassifier(
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=settings.learning_rate,
        seed=settings.seed,
    ).fit(training_data)


def with_fitted_proba(
    feature_matrix: DataFrame,
    model: ProbabilisticClassificationModel,
    output_col: str,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Add the positive-class probability predicted by an in-memory MLlib model."""
    scored = model.transform(_assemble_features(feature_matrix, inputs))
    return scored.select(
        *feature_matrix.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_forest_proba(
    feature_matrix: DataFrame,
    forest: Forest,
    output_col: str,
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Add the positive-class probability, computed as the vote share across all of the trees."""
    if isinstance(forest, DataFrame):
        users = cross_join_models(
            feature_matrix.select(struct("*").alias("row"), *inputs), [output_col]
        )
        scored = with_proba(
            users,
            forest_to_trees_df(feature_matrix.sparkSession, forest, output_col),
            inputs,
        )
        return scored.select("row.*", col("proba").alias(output_col))
    votes = vector_to_array("rawPrediction")
    vote_totals = _assemble_features(feature_matrix, inputs).withColumns(
        {"against": lit(0), "for": lit(0)}
    )
    for subforest in forest:
        updated_totals = {
            "against": col("against") + votes[0],
            "for": col("for") + votes[1],
        }
        vote_totals = (
            subforest.transform(vote_totals)
            .withColumns(updated_totals)
            .select(vote_totals.columns)
        )
    proba = col("for") / (col("for") + col("against"))
    return vote_totals.select(*feature_matrix.columns, proba.alias(output_col))


def fit_logistic_regression(
    feature_matrix: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    l2_penalty: float = 0.005,
) -> dict[str, float]:
    """Return the weights and unpenalised intercept that minimise mean log loss plus `l2_penalty`
    times the sum of squared weights. Duplicate rows are collapsed into one weighted row.
    """
    row_counts = feature_matrix.groupBy(array(*inputs).alias("vector"), "label").count()
    weighted = row_counts.select(
        array_to_vector("vector").alias("features"), "label", "count"
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=2 * l2_penalty,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=1_000,
        tol=1e-12,
    ).fit(materialize(weighted))
    return dict(zip(inputs, model.coefficients.toArray().tolist())) | {
        INTERCEPT: model.intercept
    }


def logistic_proba(weights: dict[str, float]) -> Column:
    """Return the positive-class probability given weights from `fit_logistic_regression`."""
    terms = [
        col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    ]
    return 1 / (1 + exp(-sum(terms, lit(weights[INTERCEPT]))))


def _assemble_features(feature_matrix: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return feature_matrix.withColumn("features", array_to_vector(array(*inputs)))
