from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from depositcast.schemas import LONG, STRING, SchemaMismatchError, build_struct
from depositcast.sources.versioned import KeyedTable
from tests.builders import table
from tests.comparing import sorted_rows

SCHEMA = build_struct(key=STRING, value=LONG)


@pytest.fixture
def rows(spark):
    return lambda *pairs: table(spark, list(pairs), SCHEMA)


def test_unwritten_table_reads_as_empty(store):
    df = store.table("t", SCHEMA).read()
    assert df.schema == SCHEMA
    assert df.isEmpty()


def test_appends_accumulate_until_replace(store, rows):
    target = store.table("t", SCHEMA)
    target.append(rows(("a", 1)), "one")
    target.append(rows(("a", 1), ("b", 2)), "two")
    assert sorted_rows(target.read()) == [("a", 1), ("a", 1), ("b", 2)]
    target.replace(rows(("c", 3)), "three")
    assert sorted_rows(target.read()) == [("c", 3)]
    assert target.tags() == ["one", "two", "three"]
    assert target.has("two")
    assert not target.has("wo")
    assert sorted_rows(target.read_tagged("one")) == [("a", 1)]


def test_replace_from_same_table_preserves_reader_snapshot(store, rows):
    target = store.table("t", SCHEMA)
    target.replace(rows(("a", 1)))
    snapshot_df = target.read()
    target.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert sorted_rows(snapshot_df) == [("a", 1)]
    assert sorted_rows(target.read()) == [("a", 2)]


def test_failed_write_leaves_table_unchanged(spark, store, rows):
    target = store.table("t", SCHEMA)
    target.replace(rows(("a", 1)))
    failing_col = when(col("id") == 7, raise_error("stop")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        target.replace(
            spark.range(0, 8, 1, 8).withColumns({"key": lit("x"), "value": failing_col})
        )
    assert sorted_rows(target.read()) == [("a", 1)]


def test_files_without_success_marker_are_never_read(store, rows):
    target = store.table("t", SCHEMA)
    target.append(rows(("half-written", 0)))
    next(Path(target.path).glob("*/_SUCCESS")).unlink()
    assert target.read().isEmpty()
    target.append(rows(("a", 1)))
    assert sorted_rows(target.read()) == [("a", 1)]


def test_first_append_persists_initial_rows(store, rows):
    target = store.table("t", SCHEMA, initial=rows(("old", 0)))
    assert sorted_rows(target.read()) == [("old", 0)]
    assert sorted_rows(target.append(rows(("new", 1)))) == [("new", 1)]
    assert sorted_rows(store.table("t", SCHEMA).read()) == [("new", 1), ("old", 0)]


def test_replace_overwrites_only_affected_partitions(store, rows):
    target = store.table("t", SCHEMA, ["key"])
    target.replace(rows(("a", 1), ("b", 1), ("c", 1)))
    target.append(rows(("a", 2), ("b", 2)))
    target.replace(rows(("b", 3)), shards=["c"])
    assert sorted_rows(target.read()) == [("a", 1), ("a", 2), ("b", 3)]
    assert sorted_rows(target.read(shards=["b", "c", "z"])) == [("b", 3)]
    assert [Path(folder).name for folder in target.superseded()] == [
        "key=b",
        "key=c",
        "key=b",
    ]


def test_partition_compaction_preserves_rows_and_reduces_file_count(store, rows):
    target = store.table("t", SCHEMA, ["key"])
    for value in range(3):
        target.append(rows(("a", value), ("b", value)))
    rows_before = sorted_rows(target.read())
    target.compact(shards=["a"])
    assert sorted_rows(target.read()) == rows_before
    assert [len(target.read(shards=[key]).inputFiles()) for key in "ab"] == [1, 3]


def test_rejects_schema_mismatch_and_unsafe_tags(store, rows):
    target = store.table("t", SCHEMA)
    with pytest.raises(
        SchemaMismatchError, match="key is missing; value is string, not bigint"
    ):
        target.append(rows(("a", 1)).select(col("key").alias("value")))
    with pytest.raises(ValueError, match="a tag holds only"):
        target.append(rows(("a", 1)), "../elsewhere")
    assert target.commits() == []


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, tmp_path, rows):
    target = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, "key", max_layers=2)
    for value, key in enumerate("abaca"):
        target.upsert(rows((key, value)))
    target.upsert(rows(("b", None)))
    assert sorted_rows(target.read()) == [("a", 4), ("b", None), ("c", 3)]
    assert len({Path(file).parent for file in target.read().inputFiles()}) <= 2


def test_model_names_cannot_cause_path_traversal(store):
    models_dir = Path(store.root, "models")
    assert (
        Path(store.forest("../../x").path).resolve().parent.parent
        == models_dir.resolve()
    )
