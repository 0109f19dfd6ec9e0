"""On-demand lookups in the current predictions."""

from pyspark.sql import DataFrame

from depositcast.functions.numbers import nan_to_null
from depositcast.operators.lookups import lookup_single_user, lookup_scores
from depositcast.sources.store import Store


def load_served_predictions(store: Store) -> DataFrame:
    """Load all current predictions as lookups serve them, with imported NaNs converted to null."""
    return store.predictions.read().withColumn("proba", nan_to_null("proba"))


def lookup_predictions(
    store: Store, requests_or_user_id: DataFrame | str | None
) -> DataFrame:
    """Look up the stored score for a single user ID or for each row in a DataFrame of requests.

    A single ID is pushed down as a filter on the predictions scan.
    """
    predictions = store.predictions.read()
    if isinstance(requests_or_user_id, DataFrame):
        return lookup_scores(
            requests_or_user_id.select("request_id", "user_id"), predictions
        )
    return lookup_single_user(requests_or_user_id, predictions)
