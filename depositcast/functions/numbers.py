"""Column expressions for indicators, ratios and deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nanvl,
    pmod,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

_MANTISSA_BITS = 53


def to_indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0).cast("long")


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(value, lit(None).cast("double"))


def seeded_hash(key: Column | str, salt: str, seed: int) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on the key, salt and seed.

    Unlike `rand`, the result is stable across repartitioning and task retries. Different salts
    produce independent values.
    """
    return xxhash64(xxhash64(key), lit(f"{salt}:{seed}"))


def hash_to_uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(seeded_hash(key, salt, seed), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_to_bucket(
    key: Column | str, salt: str, seed: int, num_buckets: Column | int
) -> Column:
    """Hash the key to a bucket index in [0, `num_buckets`)."""
    return pmod(seeded_hash(key, salt, seed), lit(num_buckets))
