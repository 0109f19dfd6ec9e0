"""Helpers for selecting document columns and filtering documents by operator results.

Ids may be null or duplicated, so rows are identified by a composite key of id and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, xxhash64

from depositcast.operators.skew import broadcast_if_small
from depositcast.runtime import materialize
from depositcast.schemas import LONG, build_struct

DOC_KEY_SCHEMA = build_struct(doc_id=LONG, text_hash=LONG)
ROW_KEY = "row_key"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Project documents to `doc_id`, `text_hash` and `text`."""
    return docs.select(*_doc_key_columns(), text_or_empty())


def row_key() -> Column:
    """Combine `doc_id` and `text_hash` into a null-safe struct join key."""
    return struct(*DOC_KEY_SCHEMA.names).alias(ROW_KEY)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` and `text_hash` match a row in `rejected`."""
    return _join_on_doc_key(
        docs, materialize(rejected.select(row_key()).distinct()), "anti"
    )


def keep_one_per_group(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate `docs`, keeping one representative per group and all ungrouped rows.

    `members` has the `doc_id` and `text_hash` of every grouped row, and a `leads` flag that marks
    the representative. If the representative row is duplicated, only one copy is kept.
    """
    key_stats = members.groupBy(row_key()).agg(
        bool_or("leads").alias("leads"), count("*").alias("rows")
    )
    affected_keys = materialize(key_stats.filter(~col("leads") | (col("rows") > 1)))
    unaffected_docs = _join_on_doc_key(docs, affected_keys, "anti")
    keys_to_dedup = affected_keys.filter("leads")
    if keys_to_dedup.isEmpty():
        return unaffected_docs
    duplicate_rows = _join_on_doc_key(docs, keys_to_dedup, "semi").select(
        struct(*_doc_key_columns()).alias(ROW_KEY), struct("*").alias("row")
    )
    return unaffected_docs.union(
        duplicate_rows.dropDuplicates([ROW_KEY]).select("row.*")
    )


def _doc_key_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("long").alias("doc_id"), xxhash64(text_or_empty()).alias(
        "text_hash"
    )


def _join_on_doc_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    # Make the alias longer than every column name in `docs` to avoid a collision.
    key_alias = ROW_KEY + "_" * max(map(len, docs.columns))
    join_keys = broadcast_if_small(keys.select(col(ROW_KEY).alias(key_alias)))
    return docs.join(join_keys, struct(*_doc_key_columns()) == col(key_alias), how)
