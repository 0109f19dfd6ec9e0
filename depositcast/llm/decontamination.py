"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Each window of a benchmark item is represented as a set of positional shingles. A passage containing
`needed` of a window's `n` shingles must contain at least one of any `n - needed + 1`, so only a
prefix of that size, the shingles rarest in the corpus, is joined. Candidates are kept if the window
fits within the text, and the aligned passage is then verified against the window word by word.

Texts are scanned twice and never shuffled: only the context around each prefix shingle is emitted.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from depositcast.llm.bloom import broadcast_bloom_filter, probe_bloom_filter
from depositcast.llm.documents import (
    DOC_KEY_SCHEMA,
    ROW_KEY,
    row_key,
    select_texts,
    text_or_empty,
    drop_rejected,
)
from depositcast.llm.kernels.batches import split_by_text_size
from depositcast.llm.kernels.ragged import (
    Ragged,
    build_struct_lists,
    positions_to_rows,
    gather_slices,
)
from depositcast.llm.kernels.words import ALPHANUMERIC_TABLE, Words, shingles
from depositcast.operators.skew import lookup_join
from depositcast.runtime import materialize
from depositcast.schemas import LONG, STRING, build_struct

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A shingle hash (`token`) at word index `position`, with its `context` starting at word `context_start`.
_PROBE_SCHEMA = build_struct(
    token=LONG, position=LONG, context_start=LONG, context=STRING
)
_PROBED_DOCS_SCHEMA = build_struct(
    DOC_KEY_SCHEMA, n_words=LONG, probes=ArrayType(_PROBE_SCHEMA)
)
_FREQUENCIES_SCHEMA = build_struct(token=LONG, frequency=LONG)


@dataclass(frozen=True)
class ContaminationRule:
    """Window sizes and thresholds for contamination detection.

    A window is `window_words` consecutive words of a benchmark item, or the whole item if shorter.
    A passage matches when at least a `containment` fraction of the window's shingles appear at the
    same offsets: 1 requires an exact match, and lower values allow some words to differ. A document
    is contaminated when matches cover at least a `contaminated_share` fraction of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    contaminated_share: float = 0.05

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit a window, and containment lie in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Match documents against a benchmark and return one result row per input row.

    The output has `doc_id`, `text_hash`, `n_words`, `occurrences` (matched word ranges), `n_hit`
    (number of words covered), `items` (matched item ids as sorted strings) and `contaminated`.

    `benchmark` needs `item_id` and `text` columns and may be of any size. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased.

    Documents with null text or no words are clean, and such items produce no windows. Long texts
    are not truncated. A null `item_id` is treated as the empty string, and items sharing an id count
    once. Shingle frequency ties are broken by hash. Null document ids and duplicate rows each produce
    their own output row. Other columns are ignored. An empty benchmark leaves every document clean,
    and empty `docs` gives an empty result.
    """
    texts = select_texts(docs)
    window_shingles = materialize(_build_window_shingles(benchmark, rule))
    widths = [row.width for row in window_shingles.select("width").distinct().collect()]
    frequencies = _count_shingle_frequencies(
        texts, broadcast_bloom_filter(window_shingles.select("token")), widths
    )
    prefixes = materialize(
        _select_prefix_shingles(window_shingles, materialize(frequencies))
    )
    probed_docs = materialize(
        _build_probes(
            texts, broadcast_bloom_filter(prefixes.select("token")), widths, rule
        )
    )

    probes = probed_docs.select(row_key(), "n_words", inline("probes"))
    occurrences = _verify_candidates(lookup_join(probes, prefixes, "token", ROW_KEY))
    hits = occurrences.groupBy(ROW_KEY).agg(
        array_sort(collect_set(struct("start", "end"))).alias("occurrences"),
        array_sort(collect_set("item_id")).alias("items"),
    )
    hits = materialize(
        hits.withColumn("n_hit", _count_covered_positions(col("occurrences")))
    )

    all_docs = probed_docs.select(*DOC_KEY_SCHEMA.names, "n_words", row_key())
    n_hit = coalesce("n_hit", lit(0))
    hit_threshold = col("n_words") * _decimal_literal(rule.contaminated_share)
    return lookup_join(all_docs, hits, ROW_KEY, "doc_id", "left").select(
        *DOC_KEY_SCHEMA.names,
        "n_words",
        coalesce("occurrences", array()).alias("occurrences"),
        n_hit.alias("n_hit"),
        coalesce("items", array()).alias("items"),
        ((n_hit > 0) & (n_hit >= hit_threshold)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    return drop_rejected(
        docs, find_contamination(docs, benchmark, rule).filter("contaminated")
    )


def _decimal_literal(fraction: float) -> Column:
    return lit(Decimal(str(fraction)))


def _build_window_shingles(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode benchmark items into one row per `window` and shingle `offset`, hashed as `token`.

    Each window has `length` words and `n_shingles` shingles of `width` words, of which `needed`
    must match.
    """
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words"),
    ).filter(array_size("words") > 0)
    length = least(array_size("words"), lit(rule.window_words))
    sliding_windows = transform(
        sequence(lit(1), array_size("words") - length + 1),
        lambda start: array_join(F.slice("words", start, length), " "),
    )
    windows = items.select(
        "item_id", length.alias("length"), explode(sliding_windows).alias("text")
    )

    def hash_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            word_hashes = Words.of(batch["text"], ALPHANUMERIC_TABLE).hashes()
            hashes, offsets = shingles(word_hashes, rule.shingle_words, keep_short=True)
            yield batch.append_column(
                "tokens", Ragged(hashes.view(np.int64), offsets).to_lists()
            )

    output_schema = build_struct(windows.schema, tokens=ArrayType(LONG))
    hashed_windows = windows.distinct().mapInArrow(hash_shingles, output_schema)
    return hashed_windows.select(
        "item_id",
        col("text").alias("window"),
        "length",
        least("length", lit(rule.shingle_words)).alias("width"),
        array_size("tokens").alias("n_shingles"),
        ceil(array_size("tokens") * _decimal_literal(rule.containment))
        .cast("int")
        .alias("needed"),
        posexplode("tokens").alias("offset", "token"),
    )


def _find_bloom_matches(
    words: Words, bloom: np.ndarray, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and hash of each shingle that passes the Bloom filter, in text order."""
    word_hashes = words.hashes()
    positions = [np.empty(0, np.int64)]
    tokens = [np.empty(0, np.int64)]
    for width in widths:
        shingle_hashes = shingles(word_hashes, width)
        matches = probe_bloom_filter(bloom, shingle_hashes.values)
        row_indices = positions_to_rows(shingle_hashes.offsets, matches)
        positions.append(
            matches - shingle_hashes.offsets[row_indices] + words.offsets[row_indices]
        )
        tokens.append(shingle_hashes.values[matches].view(np.int64))
    positions = np.concatenate(positions)
    tokens = np.concatenate(tokens)
    order = np.argsort(positions, kind="stable")
    return positions[order], tokens[order]


def _count_shingle_frequencies(
    texts: DataFrame, bloom: Broadcast, widths: Sequence[int]
) -> DataFrame:
    """Count corpus occurrences of each benchmark shingle, omitting those that never occur."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            _, tokens = _find_bloom_matches(
                Words.of(batch["text"], ALPHANUMERIC_TABLE), bloom.value, widths
            )
            yield pa.record_batch(
                list(np.unique(tokens, return_counts=True)), _FREQUENCIES_SCHEMA.names
            )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, _FREQUENCIES_SCHEMA
    )
    return partial_counts.groupBy("token").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, then drop those absent from the corpus, which cannot match."""
    with_frequency = lookup_join(
        window_shingles, frequencies, "token", "item_id", "left"
    )
    by_rarity = Window.partitionBy("item_id", "window").orderBy(
        "frequency", "token", "offset"
    )
    ranked = with_frequency.withColumn("rank", row_number().over(by_rarity))
    in_prefix = col("rank") <= col("n_shingles") - col("needed") + 1
    return ranked.filter(in_prefix & isnotnull("frequency")).drop("rank", "frequency")


def _build_probes(
    texts: DataFrame, bloom: Broadcast, widths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Return each document's word count and candidate prefix shingles, each with enough context to
    verify any window that contains it."""

    def extract_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_by_text_size(batches):
            words = Words.of(batch["text"], ALPHANUMERIC_TABLE)
            positions, tokens = _find_bloom_matches(words, bloom.value, widths)
            row_indices = positions_to_rows(words.offsets, positions)
            low = np.maximum(
                positions - rule.window_words + 1, words.offsets[row_indices]
            )
            high = (
                np.minimum(
                    positions + rule.window_words, words.offsets[row_indices + 1]
                )
                - 1
            )
            contexts = gather_slices(
                words.data, words.starts[low], words.ends[high] - words.starts[low]
            )
            probes = build_struct_lists(
                np.searchsorted(positions, words.offsets),
                token=tokens,
                position=positions - words.offsets[row_indices],
                context_start=low - words.offsets[row_indices],
                context=contexts.to_bytes().cast(pa.string()),
            )
            key_columns = batch.select(DOC_KEY_SCHEMA.names).columns
            yield pa.record_batch(
                [*key_columns, words.counts, probes], _PROBED_DOCS_SCHEMA.names
            )

    return texts.mapInArrow(extract_probes, _PROBED_DOCS_SCHEMA)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the `start` and `end` of candidates that are in bounds and meet the containment threshold."""
    start = col("position") - col("offset")
    length = col("length")
    fits_text = length <= col("n_words")
    in_bounds = start.between(0, col("n_words") - length)
    passage = F.slice(split("context", " +"), start - col("context_start") + 1, length)
    word_matches = zip_with(
        passage, split("window", " "), lambda word, expected: word == expected
    )

    def count_shared_shingles(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc["run"] + 1).otherwise(0)
        shared_count = acc["shared"] + (run_length >= col("width")).cast("int")
        return struct(run_length.alias("run"), shared_count.alias("shared"))

    initial = struct(lit(0).alias("run"), lit(0).alias("shared"))
    is_contained = aggregate(word_matches, initial, count_shared_shingles)[
        "shared"
    ] >= col("needed")
    verified = candidates.filter(when(fits_text & in_bounds, is_contained))
    return verified.select(
        ROW_KEY, "item_id", start.alias("start"), (start + length).alias("end")
    )


def _count_covered_positions(ranges: Column) -> Column:
    """Count the positions covered by the union of `ranges`, which must be sorted by start."""

    def merge_range(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["covered"] + newly_covered).alias("covered"), max_end.alias("reach")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("covered"), zero.alias("reach"))
    return aggregate(ranges, initial, merge_range)["covered"]
