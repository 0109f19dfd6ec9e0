import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, format_string, lit

from depositcast.operators.sampling import (
    compute_majority_size,
    compute_train_sizes,
    with_fold,
    with_kept,
    with_subset,
)
from depositcast.queries import modelling
from tests.comparing import sorted_rows


def make_labelled_users_df(spark, negatives: int, positives: int):
    return spark.range(negatives + positives).select(
        format_string("u%07d", "id").alias("user_id"),
        (col("id") >= negatives).cast("long").alias("label"),
    )


def count_by_label_and_split(df, split_col: str) -> Counter:
    count_rows = df.groupBy("label", split_col).count().collect()
    return Counter({(label, split): n for label, split, n in count_rows})


@settings(database=None, deadline=None)
@given(st.integers(0, 10**12), st.integers(0, 10**12))
def test_train_sizes_sum_to_target_and_preserve_class_ratio(negatives, positives):
    counts = {0: negatives, 1: positives}
    total = negatives + positives
    train_sizes = compute_train_sizes(counts)
    train_total = total - (total + 4) // 5
    assert sum(train_sizes.values()) == train_total
    for label, n in counts.items():
        assert abs(train_sizes[label] * total - train_total * n) < max(total, 1)
    assert compute_majority_size(counts) == min(
        max(counts.values()), min(counts.values()) * 5 // 2
    )


def test_train_sizes_break_remainder_ties_towards_label_zero():
    assert compute_train_sizes({0: 2, 1: 2}) == {0: 2, 1: 1}
    assert compute_train_sizes({0: 99, 1: 21}) == {0: 79, 1: 17}


@pytest.mark.parametrize(
    "counts", [(0, 0), (1, 0), (0, 7), (3, 3), (13, 90), (250_000, 31_111)]
)
def test_split_sample_and_fold_sizes_are_exact(spark, counts):
    df = make_labelled_users_df(spark, *counts)
    label_counts = dict(enumerate(counts))
    split_counts = count_by_label_and_split(with_subset(df), "subset")
    sample_counts = count_by_label_and_split(with_kept(df), "kept")
    fold_counts = count_by_label_and_split(with_fold(df, 3), "fold")
    for label, n in label_counts.items():
        train_size = compute_train_sizes(label_counts)[label]
        assert (split_counts[label, "train"], split_counts[label, "test"]) == (
            train_size,
            n - train_size,
        )
        assert sample_counts[label, True] == min(n, min(counts) * 5 // 2)
        assert sample_counts[label, True] + sample_counts[label, False] == n
        assert sorted(fold_counts[label, f] for f in range(3)) == [
            (n + f) // 3 for f in range(3)
        ]


@pytest.mark.parametrize("choose", [with_subset, with_kept])
def test_sampling_depends_on_seed_but_not_row_order(spark, choose):
    df = make_labelled_users_df(spark, 900, 100)
    baseline = sorted_rows(choose(df))
    assert sorted_rows(choose(df.orderBy(desc("user_id")).repartition(5))) == baseline
    assert sorted_rows(choose(df, seed=7)) != baseline


def test_split_and_sample_are_uniform_across_id_ranges_and_uncorrelated(spark):
    negatives_df = with_kept(
        with_subset(make_labelled_users_df(spark, 40_000, 8_000))
    ).filter("label = 0")
    in_test, in_sample = np.array(
        [(subset == "test", kept) for _, _, subset, kept in sorted_rows(negatives_df)],
        dtype=float,
    ).T
    assert np.abs(in_test.reshape(10, -1).mean(axis=1) - 0.2).max() < 4 * math.sqrt(
        0.16 / 4000
    )
    assert np.abs(in_sample.reshape(10, -1).mean(axis=1) - 0.5).max() < 4 * math.sqrt(
        0.25 / 4000
    )
    assert abs(np.corrcoef(in_test, in_sample)[0, 1]) < 4 / math.sqrt(40_000)


def test_duplicate_user_ids_raise_error(spark):
    with pytest.raises(ValueError, match="unique user ids"):
        with_subset(
            make_labelled_users_df(spark, 10, 0).withColumn("user_id", lit("same"))
        )


@pytest.mark.parametrize("tables", ["typical_tables", "odd_tables", "empty_tables"])
def test_sampling_queries_cover_all_clean_training_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clean_rows = sorted_rows(
        modelling.clean_training_rows(spark, data_dir), "user_id", "label"
    )
    positives = sum(label for _, label in clean_rows)
    split_df = modelling.stratified_split(spark, data_dir)
    sample_df = modelling.undersample_majority(spark, data_dir)
    assert (
        sorted_rows(split_df, "user_id", "label")
        == sorted_rows(sample_df, "user_id", "label")
        == clean_rows
    )
    assert split_df.filter("subset = 'test'").count() == math.ceil(len(clean_rows) / 5)
    assert sample_df.filter("kept").count() == positives + positives * 5 // 2
