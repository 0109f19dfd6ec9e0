"""Queries that run each operator with its production settings on a directory of input tables.

The directory contains `documents` (doc_id, text), `labels` (doc_id, quality, toxic) and `benchmark`
(item_id, text), each stored as `<name>.parquet`. Tokenizer files are loaded from the directory set
by `TOKENIZER_DIR`. Where an operator returns IDs or spans, the query reports their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    transform,
    when,
)

from depositcast.llm.chosen_path import ChosenPathSearch
from depositcast.llm.decontamination import find_contamination
from depositcast.llm.exact_dedup import find_exact_duplicates
from depositcast.llm.licence_scan import scan_licences
from depositcast.llm.near_dedup import NearDedupSettings, find_near_duplicates
from depositcast.llm.packing import pack_documents
from depositcast.llm.quality import fit_quality, grade_documents
from depositcast.llm.token_counts import count_tokens
from depositcast.llm.token_files import read_token_files, write_token_files
from depositcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from depositcast.llm.vocabularies import resolve_tokenizer_path
from depositcast.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_THRESHOLD = 0.85

# Ordinal grades derived from a document's `quality` and `toxic` labels.
JUNK, WELL_FORMED_BUT_TOXIC, GOOD = range(3)


def read_input_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the third of IDs held out from training. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the held-out set."""
    labels_df = read_input_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_input_table(spark, data_dir, "documents"), labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and offending sentence spans."""
    scored_df = score_toxicity(
        read_input_table(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_records(col("offending"), "start", "end").alias("offending_spans"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    path = new_scratch_path(spark, "token-files")
    docs = read_input_table(spark, data_dir, "documents")
    write_token_files(docs, path, resolve_tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        read_input_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 4,096 tokens and return one row per piece."""
    return pack_and_list_pieces(
        read_input_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "packed"),
    )


def pack_and_list_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Pack documents under `path` and return each piece's checksum, position and training step."""
    corpus = pack_documents(
        docs, path, resolve_tokenizer_path(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    pieces_df = corpus.pieces().withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pieces_df.join(corpus.schedule(), "sequence_id").select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "tier", "step", "device"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of a grade above JUNK and selection flag."""
    docs = read_input_table(spark, data_dir, "documents")
    labels_df = read_input_table(spark, data_dir, "labels")
    quality, toxic = col("quality"), col("toxic")
    grade = (
        when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 1), WELL_FORMED_BUT_TOXIC)
        .when((quality == 1) & (toxic == 0), GOOD)
    )
    model = fit_quality(
        docs, labels_df.filter(~is_held_out()).select("doc_id", grade.alias("grade"))
    )
    return grade_documents(docs, model, least_grade=WELL_FORMED_BUT_TOXIC).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "likeliest_grade",
        "tail_probability",
        "selected",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    groups_df = find_exact_duplicates(read_input_table(spark, data_dir, "documents"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 13-gram match with a benchmark item."""
    docs = read_input_table(spark, data_dir, "documents")
    benchmark_df = read_input_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match, if any, and its licence notice lines."""
    return scan_licences(read_input_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a 0.85 similarity threshold and flag the documents to keep."""
    settings = NearDedupSettings(ChosenPathSearch(NEAR_DUPLICATE_THRESHOLD))
    groups_df = find_near_duplicates(
        read_input_table(spark, data_dir, "documents"), settings
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields with colons and records with commas."""
    formatted = transform(
        records, lambda record: concat_ws(":", *[record[f] for f in fields])
    )
    return array_join(formatted, ",")
