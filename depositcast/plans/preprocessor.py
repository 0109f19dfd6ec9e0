"""Publish and load the preprocessor definition shared by training and scoring."""

from depositcast.operators.preprocessing import STANDARD_PREPROCESSOR, Preprocessor
from depositcast.sources.store import Store


def publish_preprocessor(
    store: Store, preprocessor: Preprocessor = STANDARD_PREPROCESSOR
) -> None:
    """Overwrite the stored preprocessor definition. Fitted values are not included."""
    store.preprocessor.replace(preprocessor.to_table(store.spark), "publish")


def load_preprocessor(store: Store) -> Preprocessor:
    """Load the published preprocessor, falling back to the standard one if there is none."""
    if not store.preprocessor.commits():
        return STANDARD_PREPROCESSOR
    return Preprocessor.from_table(store.preprocessor.read())
