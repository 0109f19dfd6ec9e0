"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from depositcast.llm.vocabularies import resolve_tokenizer_path
from depositcast.schemas import LONG, STRING, build_struct
from depositcast.sources.small import create_literal_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash row_key row score label weight digest fingerprint set_id component tier blob holder "
    "due line licence unit token n_words leads origin ids start a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [". ", ", ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (None, "A text without an id, and with enough words."),
    (None, None),
    (9004, "The same row comes twice, word for word."),
    (9004, "The same row comes twice, word for word."),
    (9005, "One id with a first text"),
    (9005, "and the same id with another"),
    (-7, "One"),
    (2**62, "É é é İ ß ΣΑΣ 中文，测试。 🙂🙂   x  y \x00 nul\x1c it's  <|endoftext|>"),
    (9006, generate_text(9006, 40_000)),
    (9007, "ab" * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra, partly null columns that have conflicting names."""
    df = create_literal_df(
        spark, rows, build_struct(doc_id=LONG, text=STRING)
    ).coalesce(partitions)
    extra_col = when(col("doc_id") % 2 == 0, "extra")
    return df.select("*", *[extra_col.alias(name) for name in CONFLICTING_COLUMN_NAMES])


def reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None]
) -> list[list[int]]:
    """Encode each full text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
