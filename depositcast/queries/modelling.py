"""Queries for individual training steps and model experiments on the stored training extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from depositcast.days import DayLike
from depositcast.operators.importance import compute_permutation_importance
from depositcast.operators.neighbours import find_nearest_neighbours
from depositcast.operators.preprocessing import (
    STANDARD_PREPROCESSOR,
    clean_labelled_rows,
)
from depositcast.operators.rebalancing import get_minority_vectors, generate_smote_rows
from depositcast.operators.registry import format_model_name
from depositcast.operators.sampling import with_kept, with_subset
from depositcast.plans import experiments
from depositcast.plans.comparisons import evaluate_forests
from depositcast.queries import TRAINING_DATE
from depositcast.runtime import materialize
from depositcast.sources.inputs import InputTables
from depositcast.sources.store import Store

# Distance tolerance for an approximate neighbour, compared with the exact one of the same rank.
NEIGHBOUR_SLACK = 0.5


def clean_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows from the training extract and cast the label to an integer."""
    return clean_labelled_rows(InputTables(spark, data_dir).training_extract())


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 model inputs and the label for each training user."""
    return STANDARD_PREPROCESSOR.fit_transform(clean_training_rows(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random 80/20 train/test split with exact sizes, stratified by label."""
    return with_subset(clean_training_rows(spark, data_dir).select("user_id", "label"))


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the users retained after undersampling to a minority-to-majority ratio of 0.4."""
    return with_kept(clean_training_rows(spark, data_dir).select("user_id", "label"))


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class user's five nearest neighbours within that class."""
    return find_nearest_neighbours(
        get_minority_vectors(training_matrix(spark, data_dir))
    )


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `minority_neighbours` with a search that prunes marginal cells."""
    minority = get_minority_vectors(training_matrix(spark, data_dir))
    return find_nearest_neighbours(minority, slack=NEIGHBOUR_SLACK)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the SMOTE rows that balance the minority class with the undersampled majority."""
    return generate_smote_rows(training_matrix(spark, data_dir))


def forest_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a forest, and return each user's predicted probability and class."""
    return experiments.fit_and_predict_forest(
        _materialize_training_matrix(spark, data_dir), Store.scratch(spark)
    )


def stored_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out metrics for every stored forest on the training extract."""
    return evaluate_forests(
        training_matrix(spark, data_dir), InputTables(spark, data_dir).trees()
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, training_date: DayLike = TRAINING_DATE
) -> DataFrame:
    """Compute the permutation importance (drop in AUC) of each input for a stored forest."""
    model_name = format_model_name(training_date)
    trees = InputTables(spark, data_dir).trees().filter(col("model") == model_name)
    return compute_permutation_importance(
        training_matrix(spark, data_dir), trees, model_name
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability from a regularised logistic regression baseline."""
    return experiments.fit_and_predict_logistic(
        training_matrix(spark, data_dir), Store.scratch(spark)
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated AUC for six depth/leaf-size combinations, and test AUC for the best."""
    return experiments.tune_forest_hyperparameters(
        _materialize_training_matrix(spark, data_dir), Store.scratch(spark)
    )


def boosted_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability from both a random forest and gradient-boosted trees."""
    matrix = _materialize_training_matrix(spark, data_dir)
    return experiments.compare_forest_with_boosting(matrix, Store.scratch(spark))


def compare_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effects of undersampling and SMOTE on the forest's hold-out metrics."""
    matrix = _materialize_training_matrix(spark, data_dir)
    return experiments.compare_rebalancing_steps(matrix, Store.scratch(spark))


def _materialize_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the training matrix to avoid recomputing it each time an experiment reads it."""
    return materialize(training_matrix(spark, data_dir))
