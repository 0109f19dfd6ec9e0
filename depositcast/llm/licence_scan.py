"""Detect licences by the digest of their canonical text, using only built-in DataFrame functions.

Loosely following the SPDX matching guidelines, canonicalization ignores case, punctuation, layout,
list numbers, copyright lines and spelling variants. The canonical text is hashed and looked up in a
catalogue, so matching is exact: a licence with one word changed does not match the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
)

from depositcast.llm.documents import select_texts, text_or_empty
from depositcast.llm.licence_texts import iter_licence_variants
from depositcast.operators.skew import lookup_join
from depositcast.runtime import materialize

FULL_TEXT_LINE = 0

# Maps spelling variants to their canonical form. Replacement runs after spaces and hyphens are
# stripped, so "sub-licence" and "sublicense" need no separate entries.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_TWO_WORD_SPELLING = "copyrightowner"

# Words that follow "copyright" in the body of a licence. A wrapped line can start with such a
# phrase and must not be stripped as a copyright line.
_COPYRIGHT_PROSE_PATTERN = "and|disclaimer|holders?|in|interest|laws?|licen[cs]e|notices?|on|or|owners?|statement|to"
_COPYRIGHT_PATTERN = rf"copyright(?:\h*[(©\d]|\h+(?!(?:{_COPYRIGHT_PROSE_PATTERN})\b)\S)|©|\(c\)\h*\d{{4}}"
_LIST_NUMBER_PATTERN = r"\d{1,2}[.)](?=\h+\p{L})"
# Matches a copyright notice or list number at the start of a line, after any comment markers.
_IGNORED_PATTERN = rf"(?m)^[^\p{{L}}\p{{N}}\n©(&]*+(?:(?:{_COPYRIGHT_PATTERN}).*|{_LIST_NUMBER_PATTERN})"
_FORMATTING_PATTERN = r"[^\p{L}\p{N}\n&]+"


def canonicalize_lines(text: Column) -> Column:
    """Normalize text to the letters and digits used for matching, preserving line breaks."""
    stripped = regexp_replace(
        regexp_replace(lower(text), _IGNORED_PATTERN, ""), _FORMATTING_PATTERN, ""
    )
    replacements = EQUIVALENT_SPELLINGS.items()
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)), replacements, stripped
    )


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences and common one-line notices as `licence` and `text` columns."""
    variants = array(
        [struct(*map(lit, variant)) for variant in iter_licence_variants()]
    )
    return (
        spark.range(1, numPartitions=1)
        .select(inline(variants).alias("licence", "openings", "endings"))
        .withColumn("opening", explode("openings"))
        .withColumn("ending", explode("endings"))
        .select("licence", concat("opening", "ending").alias("text"))
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one text file per licence, such as `GPL-3.0-only.txt`."""
    files_df = spark.read.text(path, wholetext=True)
    licence_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "")
    return files_df.select(licence_id.alias("licence"), col("value").alias("text"))


def scan_licences(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Match each document's full text and individual lines against a licence catalogue.

    The output columns are `doc_id`, `line`, the canonical `digest` and `licence`. Every input row
    produces a row with line 0 for its full text, with a null licence if there is no match. Each
    line that matches a known notice produces an additional row, with lines numbered from 1. The
    documents are shuffled only if the catalogue digests are too large to broadcast.

    Null, empty and wordless texts never match, and long texts are hashed without truncation.
    Catalogue rows without a licence or text are dropped. If several licences share a digest, the
    first by name is reported. Null ids and duplicate rows each produce their own output rows, extra
    columns are ignored, and empty input produces an empty result.
    """
    catalogue_df = (
        load_builtin_catalogue(docs_df.sparkSession)
        if catalogue_df is None
        else catalogue_df
    )
    canonical_catalogue_df = catalogue_df.select(
        "licence", _join_lines(canonicalize_lines(text_or_empty())).alias("unit")
    )
    valid_catalogue_df = canonical_catalogue_df.filter(
        isnotnull("licence") & (col("unit") != "")
    )
    digests_df = valid_catalogue_df.groupBy(_unit_digest()).agg(
        F.min("licence").alias("licence")
    )

    canonical_docs_df = select_texts(docs_df).select(
        "doc_id", canonicalize_lines(col("text")).alias("lines")
    )
    text_and_lines = concat(array(_join_lines(col("lines"))), split("lines", "\n"))
    units_df = canonical_docs_df.select(
        "doc_id", posexplode_outer(text_and_lines).alias("line", "unit")
    )
    is_full_text = col("line") == FULL_TEXT_LINE
    hashed_df = units_df.filter(is_full_text | (col("unit") != "")).select(
        "doc_id", "line", _unit_digest()
    )
    joined_df = lookup_join(
        hashed_df, materialize(digests_df), "digest", "doc_id", "left"
    )
    result_df = joined_df.filter(is_full_text | isnotnull("licence"))
    return result_df.select("doc_id", "line", "digest", "licence")


def _join_lines(lines: Column) -> Column:
    """Remove line breaks, then normalize the two-word spelling again in case it spanned two lines."""
    joined = replace(lines, lit("\n"))
    return replace(
        joined, lit(_TWO_WORD_SPELLING), lit(EQUIVALENT_SPELLINGS[_TWO_WORD_SPELLING])
    )


def _unit_digest() -> Column:
    return sha2("unit", 256).alias("digest")
