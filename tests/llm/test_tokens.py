from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from depositcast.llm.queries import BYTE_TOKENIZER
from depositcast.llm.token_counts import count_tokens
from depositcast.llm.token_files import read_token_files, write_token_files
from depositcast.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    reference_token_ids,
    get_executed_plan,
    generate_text,
)

pytestmark = pytest.mark.usefixtures("spread_out")

ROWS = [
    (n * 37 % 400, generate_text(n, n % 50)) for n in range(400)
] + EDGE_CASE_DOCUMENTS


def test_token_counts_match_reference_tokenizer_without_shuffle(spark):
    counts_df = count_tokens(
        make_documents_df(spark, ROWS), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    encoded = zip(ROWS, reference_token_ids(BYTE_TOKENIZER, [text for _, text in ROWS]))
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in encoded
    ]
    assert Counter(sorted_rows(counts_df)) == Counter(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_token_files_round_trip_all_documents_in_order(spark, tmp_path):
    path = str(tmp_path / "ids")
    docs_df = make_documents_df(spark, ROWS)
    write_token_files(docs_df, path, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2)
    stored_rows = sorted_rows(
        read_token_files(spark, path), "start", "n_tokens", "doc_id", "ids"
    )
    starts, lengths, doc_ids, token_bytes = zip(*stored_rows)

    encoded = zip(ROWS, reference_token_ids(BYTE_TOKENIZER, [text for _, text in ROWS]))
    expected = [
        (doc_id, np.array([*ids, 2], "<u4").tobytes()) for (doc_id, _), ids in encoded
    ]
    assert Counter(zip(doc_ids, token_bytes)) == Counter(expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *np.cumsum(lengths)[:-1]]
    assert list(lengths) == [len(ids) // 4 for ids in token_bytes]

    filtered_df = read_token_files(spark, path, between=(120, 190))
    expected_in_range = [row for row in stored_rows if row[2] in range(120, 191)]
    assert (
        sorted_rows(filtered_df, "start", "n_tokens", "doc_id", "ids")
        == expected_in_range
    )
    assert "GreaterThanOrEqual(last_id,120)" in get_executed_plan(filtered_df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            docs_df, path, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=2
        )


def test_token_ids_wider_than_16_bits_are_not_truncated(spark, tmp_path):
    path = str(tmp_path / "ids")
    write_token_files(
        make_documents_df(spark, [(1, "a")]),
        path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        70_000,
    )
    assert np.frombuffer(read_token_files(spark, path).first().ids, "<u4").tolist() == [
        64,
        70_000,
    ]
