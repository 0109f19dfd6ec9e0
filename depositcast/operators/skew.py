"""Skew-tolerant joins for when one side has hot keys and the other may be of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from depositcast.schemas import require_schema

MAX_SALTS = 1024
MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_SALT_COL = "_salt"
_RIGHT_KEY_COL = "_partner"
_RIGHT_SALT_COL = "_partner_salt"


def can_broadcast(df: DataFrame) -> bool:
    """Whether the rows, measured one by one, stay within `MAX_BROADCAST_BYTES`.

    This reads them, so they should be materialized.
    """
    row_bytes = _estimate_size_bytes(struct("*"), df.schema) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise a join will shuffle it."""
    return broadcast(df) if can_broadcast(df) else df


def lookup_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `skewed_df` to the materialized `lookup_df`, using a broadcast join if the lookup is
    small enough and `salted_join` otherwise."""
    if can_broadcast(lookup_df):
        return skewed_df.join(broadcast(lookup_df), key, how)
    return salted_join(skewed_df, lookup_df, key, salt_by, how, keys_from=keys_from)


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join to `lookup_df`, which has few rows per key.

    Hot keys in `skewed_df`, including the null key, are detected first. Their rows are salted by
    a hash of the `salt_by` column, and only the matching rows of `lookup_df` are replicated
    across the salts.

    The keys should be cheap to read: either `skewed_df` is a scan or is materialized, or
    `keys_from` is such a DataFrame with the same keys. The join key must be the only column name
    that the two sides share.
    """
    require_schema(lookup_df.schema, skewed_df.select(key).schema, "the joined table")
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = min(2 * num_partitions, MAX_SALTS)
    is_hot = xxhash64(key).isin(
        find_hot_key_hashes(
            skewed_df if keys_from is None else keys_from, key, num_salts
        )
    )

    left_salt = when(is_hot, pmod(F.hash(salt_by), lit(num_salts))).otherwise(0)
    right_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    left_df = skewed_df.withColumn(_SALT_COL, left_salt)
    right_df = lookup_df.withColumn(
        _RIGHT_SALT_COL, explode(right_salts)
    ).withColumnRenamed(key, _RIGHT_KEY_COL)

    keys_match = (col(key) == col(_RIGHT_KEY_COL)) & (
        col(_SALT_COL) == col(_RIGHT_SALT_COL)
    )
    joined_df = left_df.join(
        right_df, keys_match if condition is None else keys_match & condition, how
    )
    return joined_df.drop(_SALT_COL, _RIGHT_KEY_COL, _RIGHT_SALT_COL)


def find_hot_key_hashes(df: DataFrame, key: str, num_buckets: int) -> list[int]:
    """Return the hashes of repeated keys that account for more than 1 / `num_buckets` of the rows.

    `freqItems` returns at most `num_buckets` candidates, mostly false positives, so they are
    verified with an exact count.
    """
    hashes_df = df.select(xxhash64(key).alias("key"))
    is_candidate = col("key").isin(
        hashes_df.freqItems(["key"], 1 / num_buckets).first()[0]
    )
    counts = dict(hashes_df.groupBy(when(is_candidate, col("key"))).count().collect())
    threshold = max(sum(counts.values()) / num_buckets, 1)
    return [
        key_hash
        for key_hash, count in counts.items()
        if key_hash is not None and count > threshold
    ]


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in a Spark row."""
    word_size = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return word_size + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            word_size,
        )
    if isinstance(kind, MapType):
        return _estimate_size_bytes(to_json(value), StringType())
    if isinstance(kind, ArrayType):
        total_bytes = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
        return coalesce(total_bytes, word_size)
    return word_size
