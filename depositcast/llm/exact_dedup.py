"""Exact deduplication using counting quotient filters.

Each partition counts its text fingerprints in a filter. The filters are merged, and only texts
whose fingerprint occurs more than once are compared byte for byte. This tolerates skew: even a text
that makes up a third of the corpus takes one counter per filter and one row per partition in the
comparison.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from depositcast.llm.documents import DOC_KEY_SCHEMA, keep_one_per_group, select_texts
from depositcast.llm.kernels.bits import MAX_FIELD_BITS
from depositcast.llm.kernels.quotient_filter import QuotientFilter
from depositcast.llm.kernels.words import WHITE_SPACE
from depositcast.operators.skew import lookup_join
from depositcast.runtime import materialize
from depositcast.schemas import BINARY, LONG, build_struct

# A serialized filter for one fingerprint `shard` of one `source` (a partition or group of partitions).
_FILTERS_SCHEMA = build_struct(
    source=LONG,
    shard=LONG,
    fingerprint_bits=LONG,
    remainder_bits=LONG,
    occupieds=BINARY,
    run_ends=BINARY,
    counters=BINARY,
    slots=BINARY,
)
_DUPLICATE_FINGERPRINTS_SCHEMA = build_struct(fingerprint=LONG, occurrences=LONG)


def find_exact_duplicates(
    docs: DataFrame,
    ignored_chars: str = WHITE_SPACE,
    fingerprint_bits: int = MAX_FIELD_BITS,
) -> DataFrame:
    """Group rows whose texts are identical after removing the characters in `ignored_chars`.

    Returns one row per input row, with `doc_id`, `text_hash`, `keep_id` (the id of the group's
    retained row), `group_size`, a `kept` flag and the SHA-256 `digest` of the normalised text. Each
    group retains the text with the most code points, breaking ties by smallest id, nulls last.
    Shorter fingerprints give smaller filters and more comparisons, but never change the result.

    Null and empty texts are treated as equal, and long texts are not truncated. Fully duplicated
    rows are all counted and returned, but only one is marked as kept. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not 1 <= fingerprint_bits <= MAX_FIELD_BITS:
        raise ValueError(f"a fingerprint has 1 to {MAX_FIELD_BITS} bits")
    fingerprint = shiftrightunsigned(xxhash64("normalised"), 64 - fingerprint_bits)
    texts = select_texts(docs).withColumn(
        "normalised", _remove_characters(col("text"), ignored_chars)
    )
    texts = texts.withColumn("fingerprint", fingerprint)

    fingerprints = materialize(texts.select("fingerprint"))
    duplicate_fingerprints = materialize(
        find_duplicate_fingerprints(fingerprints, fingerprint_bits)
    )
    # Drop the original text so that a shuffle join moves only the normalised text.
    texts = texts.withColumn("shortness", -length("text")).drop("text")
    with_counts = lookup_join(
        texts,
        duplicate_fingerprints,
        "fingerprint",
        "doc_id",
        "left",
        keys_from=fingerprints,
    )
    precedence = struct(
        "shortness",
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        monotonically_increasing_id().alias("row"),
    )
    hashed_docs = materialize(
        with_counts.select(
            *DOC_KEY_SCHEMA.names,
            precedence.alias("precedence"),
            unhex(sha2("normalised", 256)).alias("digest"),
            when(isnotnull("occurrences"), col("normalised")).alias("suspect"),
        )
    )

    groups = materialize(_verify_duplicate_groups(hashed_docs))
    with_groups = lookup_join(
        hashed_docs.drop("suspect"), groups, "digest", "precedence", "left"
    )
    representative = coalesce("keeper", "precedence")
    return with_groups.select(
        *DOC_KEY_SCHEMA.names,
        representative["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative["row"] == col("precedence.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, preserving all input columns."""
    members = find_exact_duplicates(docs, ignored_chars).filter(col("group_size") > 1)
    return keep_one_per_group(docs, members.withColumnRenamed("kept", "leads"))


def find_duplicate_fingerprints(
    fingerprints: DataFrame, bits: int, fan_in: int = 64
) -> DataFrame:
    """Return each duplicated `fingerprint` of a materialized DataFrame with its `occurrences` count.

    Filters are merged by tree aggregation. At each level, every filter is split into `fan_in`
    shards and matching shards from `fan_in` sources are merged, so no filter grows larger than
    that of a single partition.
    """

    def build_partition_filter(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if arrays := [batch["fingerprint"].to_numpy() for batch in batches]:
            distinct, counts = np.unique(np.concatenate(arrays), return_counts=True)
            local_filter = QuotientFilter.build(distinct, counts, bits)
            yield from _split_into_shards(
                local_filter, TaskContext.get().partitionId() // fan_in, fan_in
            ).to_batches()

    def make_merge_step(num_shards: int):
        def merge_and_reshard(group: pa.Table) -> pa.Table:
            return _split_into_shards(
                _merged(group), group["source"][0].as_py() // fan_in, num_shards
            )

        return merge_and_reshard

    def merge_and_emit_duplicates(group: pa.Table) -> pa.Table:
        distinct, counts = _merged(group).entries()
        return pa.table(
            [distinct[counts > 1], counts[counts > 1]],
            _DUPLICATE_FINGERPRINTS_SCHEMA.names,
        )

    filters, num_shards = (
        fingerprints.mapInArrow(build_partition_filter, _FILTERS_SCHEMA),
        fan_in,
    )
    while num_shards < fingerprints.rdd.getNumPartitions():
        num_shards *= fan_in
        filters = filters.groupBy("source", "shard").applyInArrow(
            make_merge_step(num_shards), _FILTERS_SCHEMA
        )
    return filters.groupBy("shard").applyInArrow(
        merge_and_emit_duplicates, _DUPLICATE_FINGERPRINTS_SCHEMA
    )


def _remove_characters(text: Column, characters: str) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), characters, text).cast(
        "binary"
    )


def _split_into_shards(
    quotient_filter: QuotientFilter, source: int, num_shards: int
) -> pa.Table:
    fingerprints, counts = quotient_filter.entries()
    shard_ids, rows = fingerprints % num_shards, []
    for shard in np.unique(shard_ids).tolist():
        in_shard = shard_ids == shard
        shard_filter = QuotientFilter.build(
            fingerprints[in_shard], counts[in_shard], quotient_filter.fingerprint_bits
        )
        rows.append({"source": source, "shard": shard, **shard_filter._asdict()})
    return pa.Table.from_pylist(rows)


def _merged(group: pa.Table) -> QuotientFilter:
    rows = group.select(QuotientFilter._fields).to_pylist()
    return QuotientFilter.merge([QuotientFilter(**row) for row in rows])


def _verify_duplicate_groups(hashed_docs: DataFrame) -> DataFrame:
    """Group duplicate candidates by their bytes, keyed by digest. A digest collision raises an error."""
    text_groups = (
        hashed_docs.filter(isnotnull("suspect"))
        .groupBy("digest", "suspect")
        .agg(F.min("precedence").alias("keeper"), count("*").alias("group_size"))
    )
    collision_error = raise_error("two different texts have the same SHA-256 digest")
    return text_groups.groupBy("digest").agg(
        F.min("keeper").alias("keeper"),
        when(count("*") > 1, collision_error)
        .otherwise(F.sum("group_size"))
        .alias("group_size"),
    )
