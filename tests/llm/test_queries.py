import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from depositcast.llm import queries, queries_sql
from tests.comparing import assert_tables_equal, pairwise_auc, sorted_rows, run_sql
from tests.llm.corpus import reference_token_ids

SQL_BY_QUERY = {
    queries.exact_copies: queries_sql.WHITESPACE_DUPLICATES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_WINDOW_HITS_SQL,
    queries.near_copies: queries_sql.SHINGLE_COMPONENTS_SQL,
}


@pytest.fixture(scope="module")
def texts(typical_tables) -> dict[int, str]:
    return dict(
        sorted_rows(
            pq.read_table(f"{typical_tables}/documents.parquet"), "doc_id", "text"
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def held_out(spark, query, data_dir):
    labels_df = queries.read_input_table(spark, data_dir, "labels")
    rows = query(spark, data_dir).join(labels_df, "doc_id").toPandas()
    folds = [zlib.crc32(str(doc_id).encode()) % 3 for doc_id in rows["doc_id"]]
    assert rows["held_out"].tolist() == [fold == 1 for fold in folds]
    return rows[rows["held_out"]]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, typical_tables, query):
    assert_tables_equal(
        query(spark, typical_tables), run_sql(typical_tables, SQL_BY_QUERY[query])
    )


def test_stored_token_offsets_and_checksums_match_reference_tokenizer(
    spark, typical_tables, texts
):
    expected, start = [], 0
    for doc_id, ids in zip(
        texts, reference_token_ids(queries.BYTE_TOKENIZER, texts.values())
    ):
        expected.append((doc_id, start, len(ids) + 1, checksum([*ids, 2])))
        start += len(ids) + 1
    assert sorted_rows(queries.stored_token_ids(spark, typical_tables)) == expected


def test_packed_pieces_match_reference_tokenizer_with_minimal_padding(
    spark, typical_tables, texts
):
    encoded = zip(texts, reference_token_ids(queries.WORD_TOKENIZER, texts.values()))
    ids_by_doc = {doc_id: [*ids, 2] for doc_id, ids in encoded}
    pieces = queries.packed_sequences(spark, typical_tables).toPandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == checksum(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    sequences = pieces.groupby("sequence_id").agg({"length": "sum", "tier": "max"})
    assert sequences["length"].sum() == sum(map(len, ids_by_doc.values()))
    assert (
        sequences["tier"].max() == 4096
        and (sequences["length"] != sequences["tier"]).sum() <= 1
    )


def test_detects_toxicity_in_held_out_documents(spark, large_tables):
    rows = held_out(spark, queries.toxicity_scores, large_tables)
    flag_rates = rows.groupby("toxic")["predicted"].mean()
    assert flag_rates[1] > 0.85 and flag_rates[0] < 0.01
    assert pairwise_auc(rows["score"], rows["toxic"]) > 0.95


def test_held_out_labels_do_not_affect_the_toxicity_model(
    spark, typical_tables, tmp_path
):
    labels = pq.read_table(f"{typical_tables}/labels.parquet").to_pandas()
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels["doc_id"]
    ]
    labels.loc[held_out_mask, "toxic"] = 1 - labels.loc[held_out_mask, "toxic"]
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{typical_tables}/documents.parquet")
    models = [
        queries.train_toxicity_model(spark, data_dir)
        for data_dir in (typical_tables, str(tmp_path))
    ]
    np.testing.assert_equal(*map(tuple, models))


def test_detects_low_quality_held_out_documents(spark, typical_tables):
    rows = held_out(spark, queries.quality_grades, typical_tables)
    selection_rates = rows.groupby("quality")["selected"].mean()
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1
