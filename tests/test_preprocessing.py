import pytest

from depositcast.operators.preprocessing import (
    MODEL_INPUTS,
    STANDARD_PREPROCESSOR,
    FittedPreprocessor,
    Preprocessor,
)
from depositcast.plans.preprocessor import load_preprocessor, publish_preprocessor
from depositcast.queries.modelling import clean_training_rows
from depositcast.schemas import DOUBLE, LONG, STRING, build_struct
from depositcast.sources.store import Store
from tests.builders import table
from tests.comparing import sorted_rows

X_ONLY_PREPROCESSOR = Preprocessor.define(scaled=["x"], encoded={}, unchanged=[])


def scale_values(spark, values, data_type=LONG) -> list[float]:
    rows = [(f"u{i:02d}", value) for i, value in enumerate(values)]
    users_df = table(
        spark, rows, build_struct(user_id=STRING, x=data_type)
    ).repartition(3)
    return [x for _, x in sorted_rows(X_ONLY_PREPROCESSOR.fit_transform(users_df))]


@pytest.mark.parametrize(
    ("values", "kind"),
    [
        ([1, 2, 3], LONG),
        ([10**15, 10**15 + 1, 10**15 + 2], LONG),
        ([0.5, 1.0, 1.5], DOUBLE),
    ],
)
def test_scaling_uses_population_stddev(spark, values, kind):
    assert scale_values(spark, values, kind) == pytest.approx(
        [-1.2247449, 0, 1.2247449]
    )


def test_constant_column_scales_to_zero(spark):
    assert scale_values(spark, [7] * 49) == [0.0] * 49
    assert scale_values(spark, [0.1] * 49, DOUBLE) == pytest.approx(
        [0.0] * 49, abs=1e-12
    )


def test_fit_is_bit_identical_for_any_row_order(spark, typical_tables):
    users_df = clean_training_rows(spark, typical_tables)
    assert STANDARD_PREPROCESSOR.fit(users_df) == STANDARD_PREPROCESSOR.fit(
        users_df.repartition(7)
    )


def test_published_preprocessor_loads_in_another_run(spark, store):
    assert load_preprocessor(store).input_names == MODEL_INPUTS
    custom = Preprocessor.define(
        scaled=["x"], encoded={"kind": [2, 5]}, unchanged=["y"]
    )
    publish_preprocessor(store, custom)
    loaded = load_preprocessor(Store(spark, store.root))
    assert loaded == custom

    schema = build_struct(user_id=STRING, x=LONG, kind=LONG, y=LONG)
    users_df = table(spark, [("a", 0, 5, 9), ("b", 4, 1, 8)], schema)
    fitted = loaded.fit(users_df)
    assert sorted_rows(fitted.transform(users_df)) == [
        ("a", -1, 0, 1, 9),
        ("b", 1, 0, 0, 8),
    ]
    assert FittedPreprocessor.from_table(fitted.to_table(spark)) == fitted
    assert len(store.preprocessor.commits()) == 1
    assert "center" not in spark.read.parquet(store.preprocessor.path).columns
