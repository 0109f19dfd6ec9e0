"""A size-bounded Bloom filter, built with Spark and probed on executors."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright, shiftrightunsigned

# Cap the filter at 32 MiB; beyond that, more keys only increase the false positive rate.
MAX_BITS = 2**28
_BITS_PER_KEY = 128
# Right shifts applied to the key to derive the bit position of each probe.
_SHIFTS = (0, 12, 24, 36)


def broadcast_bloom_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a materialized column of well-mixed 64-bit hashes."""
    num_bits = min(1 << (keys.count() * _BITS_PER_KEY + 63).bit_length(), MAX_BITS)
    bit_positions = [
        shiftrightunsigned(keys[0], shift).bitwiseAND(num_bits - 1) for shift in _SHIFTS
    ]
    nonzero_words = (
        keys.select(explode(array(bit_positions)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("ones"))
        .toArrow()
    )
    words = np.zeros(num_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(words.view(np.uint8))


def probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indexes of the hashes that may be in the filter, with no false negatives."""
    indexes = np.arange(len(hashes))
    for shift in _SHIFTS:
        positions = ((hashes >> shift) & (8 * len(bloom) - 1)).view(np.int64)
        matches = np.flatnonzero(
            (bloom[positions >> 3] >> (positions.astype(np.uint8) & 7) & 1).view(bool)
        )
        indexes = indexes[matches]
        hashes = hashes[matches]
    return indexes
