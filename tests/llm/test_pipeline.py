from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from depositcast.llm.packing import PackedCorpus
from depositcast.llm.queries import WORD_TOKENIZER
from depositcast.schemas import LONG, STRING, build_struct
from depositcast.sources.small import create_literal_df
from tests.comparing import sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    reference_token_ids,
    generate_text,
)
from tests.llm.test_classifiers import add_toxic_words

BENCHMARK_ITEM = generate_text(5000, 40)
CLEAN_DOCUMENTS = [(n, generate_text(n, 150)) for n in range(300)]
REMOVED_BY_STAGE = {
    "toxicity": [
        *[(n, add_toxic_words(generate_text(n, 150), n)) for n in range(300, 380)],
        (None, add_toxic_words(generate_text(380, 150), 380)),
        (0, add_toxic_words(generate_text(381, 150), 381)),
    ],
    "exact_dedup": [
        (400, CLEAN_DOCUMENTS[1][1]),
        (401, CLEAN_DOCUMENTS[2][1].replace(" ", "", 3)),
        CLEAN_DOCUMENTS[3],
        *[EDGE_CASE_DOCUMENTS[index] for index in (0, 1, 4, 5)],
    ],
    "near_dedup": [
        (402, replace_random_words(CLEAN_DOCUMENTS[4][1], 2, 402)),
        (None, CLEAN_DOCUMENTS[5][1].capitalize()),
    ],
    "decontamination": [
        (403, f"{generate_text(403, 100)} {BENCHMARK_ITEM}"),
        (6, f"{BENCHMARK_ITEM} {generate_text(404, 100)}"),
    ],
}
RETAINED_DOCUMENTS = CLEAN_DOCUMENTS + [
    row for index, row in enumerate(EDGE_CASE_DOCUMENTS) if index not in (0, 1, 4, 5)
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    label_rows = [(n, int(n >= 300)) for n in range(1, 380)]
    input_dfs = {
        "documents": make_documents_df(
            spark, sum(REMOVED_BY_STAGE.values(), RETAINED_DOCUMENTS)
        ),
        "labels": create_literal_df(
            spark, label_rows, build_struct(doc_id=LONG, toxic=LONG)
        ),
        "benchmark": create_literal_df(
            spark, [(1, BENCHMARK_ITEM)], build_struct(item_id=LONG, text=STRING)
        ),
    }
    for name, df in input_dfs.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents_and_remainder_is_packed(
    spark, tables, tmp_path
):
    pieces_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    before = spark.read.parquet(f"{tables}/documents.parquet").toArrow()
    for name, expected_removed in REMOVED_BY_STAGE.items():
        after = spark.read.parquet(f"{tmp_path}/{name}").toArrow()
        assert after.schema == before.schema and len(after) == len(before) - len(
            expected_removed
        ), name
        actual_removed = Counter(sorted_rows(before)) - Counter(sorted_rows(after))
        assert Counter(row[:2] for row in actual_removed.elements()) == Counter(
            expected_removed
        ), name
        before = after

    token_counts = Counter()
    for (doc_id, _), ids in zip(
        RETAINED_DOCUMENTS,
        reference_token_ids(WORD_TOKENIZER, [text for _, text in RETAINED_DOCUMENTS]),
    ):
        token_counts[doc_id] += len(ids) + 1
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == token_counts
    sequences_df = PackedCorpus(spark, f"{tmp_path}/packed").sequences()
    assert sequences_df.agg(F.sum("n_tokens")).first()[0] == token_counts.total()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_returns_no_rows_for_empty_input(spark, tables, stage):
    assert stage(spark, make_documents_df(spark, []), tables).collect() == []
