"""Exact-size stratified sampling and splitting of labelled users.

Each user gets a seeded hash of its id. A sample is all users of a label whose hash is below a split
point, and split points are found by radix selection over counts of hash prefixes. Input rows are
never sorted or shuffled, and the result does not depend on row order or partitioning.
The input is read several times: pass a scan or a materialized DataFrame with unique `user_id`s.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, shiftright, when

from depositcast.functions.numbers import seeded_hash
from depositcast.spec import SEED

LABELS = (0, 1)
TEST_FRACTION = 0.2
MINORITY_RATIO = 0.4

LabelCounts = Mapping[int, int]

# Each pass adds up to 12 bits to the hash prefix, collecting at most 4,096 counts per split point.
_PREFIX_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)


def count_labels(rows: DataFrame) -> dict[int, int]:
    """Return the row count per label, with 0 for absent labels."""
    counts = rows.agg(*[count_if(col("label") == label) for label in LABELS]).first()
    return dict(zip(LABELS, counts))


def get_minority_label(counts: LabelCounts) -> int:
    """Return the less frequent label, or 1 on a tie."""
    return 0 if counts[0] < counts[1] else 1


def compute_train_sizes(
    counts: LabelCounts, test_fraction: float = TEST_FRACTION
) -> dict[int, int]:
    """Allocate train rows to labels by largest remainder, after rounding the test size up."""
    total = sum(counts.values())
    train_total = total - math.ceil(total * Fraction(str(test_fraction)))
    allocations = {
        label: divmod(train_total * counts[label], total or 1) for label in LABELS
    }
    sizes = {label: quotient for label, (quotient, _) in allocations.items()}
    sizes[max(LABELS, key=lambda label: allocations[label][1])] += train_total - sum(
        sizes.values()
    )
    return sizes


def compute_majority_size(counts: LabelCounts, ratio: float = MINORITY_RATIO) -> int:
    """Return the majority size for a minority-to-majority `ratio`, capped at the available rows."""
    minority_label = get_minority_label(counts)
    return min(
        counts[1 - minority_label],
        math.floor(counts[minority_label] / Fraction(str(ratio))),
    )


def with_subset(
    rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `subset`, either 'train' or 'test', stratified by label."""

    def get_split_ranks(counts: LabelCounts) -> dict[int, list[int]]:
        return {
            label: [size]
            for label, size in compute_train_sizes(counts, test_fraction).items()
        }

    split_index = _random_split_index(
        rows, seeded_hash("user_id", "split", seed), get_split_ranks
    )
    return rows.withColumn("subset", when(split_index == 0, "train").otherwise("test"))


def with_kept(
    rows: DataFrame, ratio: float = MINORITY_RATIO, seed: int = SEED
) -> DataFrame:
    """Add `kept`, which is true for all minority rows and a random sample of majority rows."""

    def get_split_ranks(counts: LabelCounts) -> dict[int, list[int]]:
        return {1 - get_minority_label(counts): [compute_majority_size(counts, ratio)]}

    return rows.withColumn(
        "kept",
        _random_split_index(rows, seeded_hash("user_id", "keep", seed), get_split_ranks)
        == 0,
    )


def with_fold(rows: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based stratified `fold`; within a label, fold sizes differ by at most one."""

    def get_split_ranks(counts: LabelCounts) -> dict[int, list[int]]:
        return {
            label: [n * i // num_folds for i in range(1, num_folds)]
            for label, n in counts.items()
        }

    return rows.withColumn(
        "fold",
        _random_split_index(
            rows, seeded_hash("user_id", "fold", seed), get_split_ranks
        ),
    )


def compute_sample_sizes(counts: LabelCounts, max_rows: int | None) -> dict[int, int]:
    """Return stratified sizes totalling about `max_rows`, at least two per label if available."""
    if max_rows is None:
        return dict(counts)
    total = max(sum(counts.values()), max_rows)
    return {label: max(n * max_rows // total, min(n, 2)) for label, n in counts.items()}


def stratified_sample(
    rows: DataFrame, sample_sizes: LabelCounts, seed: int = SEED
) -> DataFrame:
    """Return a random sample with exactly `sample_sizes[label]` rows for each label."""
    split_ranks = {label: [size] for label, size in sample_sizes.items()}
    return rows.filter(
        _random_split_index(
            rows, seeded_hash("user_id", "sample", seed), lambda _: split_ranks
        )
        == 0
    )


@dataclass(frozen=True)
class Split:
    """A train/test split: rows with a `subset` column, and the train row count per label."""

    rows: DataFrame
    train_counts: LabelCounts

    @classmethod
    def of(
        cls, rows: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
    ) -> "Split":
        train_sizes = compute_train_sizes(count_labels(rows), test_fraction)
        return cls(with_subset(rows, test_fraction, seed), train_sizes)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("subset") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("subset") == "test")

    def can_fit(self, rows_per_label: int = 2) -> bool:
        """Return whether both labels have enough train rows; SMOTE needs two to interpolate."""
        return min(self.train_counts.values()) >= rows_per_label


@dataclass(frozen=True)
class _SplitPoint:
    """A position in a label's hash order: offset `rank` among hashes that start with `prefix`."""

    label: int
    rank: int
    prefix: int = 0


def _random_split_index(
    rows: DataFrame,
    row_hash: Column,
    get_split_ranks: Callable[[LabelCounts], Mapping[int, Sequence[int]]],
) -> Column:
    """Return the number of split points at or below each row's hash. `get_split_ranks` maps the
    label counts to the number of rows that must fall below each of a label's split points.
    """
    split_index = lit(0)
    prefix, pending_points = lit(0), None
    for shift in _PREFIX_BIT_SHIFTS:
        next_prefix = shiftright(row_hash, shift)
        candidates_df = (
            rows
            if pending_points is None
            else rows.filter(prefix.isin([p.prefix for p in pending_points]))
        )
        buckets = _count_prefix_buckets(candidates_df, prefix, next_prefix)
        if pending_points is None:
            counts = {
                label: sum(buckets.get((label, 0), {}).values()) for label in LABELS
            }
            target_ranks = get_split_ranks(counts).items()
            pending_points = [
                _SplitPoint(label, r)
                for label, ranks in target_ranks
                for r in ranks
                if r < counts[label]
            ]

        refined_points = [
            _refine_split_point(point, buckets[point.label, point.prefix])
            for point in pending_points
        ]
        for point in refined_points:
            if point.rank == 0:
                split_index += (
                    (col("label") == point.label) & (next_prefix >= point.prefix)
                ).cast("int")
        prefix, pending_points = next_prefix, [
            point for point in refined_points if point.rank > 0
        ]
        if not pending_points:
            return split_index
    raise ValueError(
        "exact sizes need unique user ids, but a repeated one lies on a cut"
    )


def _count_prefix_buckets(rows: DataFrame, prefix: Column, next_prefix: Column) -> dict:
    """Map each (label, prefix) to its row counts by `next_prefix`, in ascending bucket order."""
    counts_df = rows.groupBy(
        "label", prefix.alias("prefix"), next_prefix.alias("bucket")
    ).count()
    bucket_sizes: dict[tuple[int, int], dict[int, int]] = {}
    for label, parent_prefix, bucket, size in sorted(
        zip(*counts_df.toArrow().to_pydict().values())
    ):
        bucket_sizes.setdefault((label, parent_prefix), {})[bucket] = size
    return bucket_sizes


def _refine_split_point(
    point: _SplitPoint, bucket_sizes: Mapping[int, int]
) -> _SplitPoint:
    """Return the split point with its rank relative to the bucket that contains it."""
    offsets = [0, *accumulate(bucket_sizes.values())]
    index = bisect_right(offsets, point.rank) - 1
    return _SplitPoint(
        point.label, point.rank - offsets[index], list(bucket_sizes)[index]
    )
