from types import SimpleNamespace

import pytest

from depositcast import runtime
from depositcast.runtime import (
    get_checkpoint_dir,
    map_concurrently,
    materialize,
    new_scratch_path,
)
from depositcast.sources import small


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_coalesce_by_size_scales_partition_count_with_data_size(spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    input_df = spark.range(1000, numPartitions=3 * parallelism)
    coalesced_df = runtime.coalesce_by_size(input_df)
    assert coalesced_df.rdd.getNumPartitions() == parallelism
    assert sorted(coalesced_df.collect()) == input_df.collect()
    assert runtime.coalesce_by_size(input_df.limit(0)).collect() == []
    monkeypatch.setattr(runtime, "LEAST_TASK_BYTES", 1)
    assert runtime.coalesce_by_size(input_df).rdd.getNumPartitions() == 3 * parallelism


def test_configured_dir_is_used_for_checkpoints_and_scratch_paths(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", f"file://{tmp_path}/")
    checkpoint_dir = get_checkpoint_dir(session)
    assert checkpoint_dir.startswith(f"file:{tmp_path}/")
    assert get_checkpoint_dir(session) == checkpoint_dir
    assert new_scratch_path(session, "trial").startswith(f"{checkpoint_dir}/trial-")


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [5, 0, 3]) == [
        5,
        0,
        3,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_collect_run_keys_rejects_high_cardinality_column(spark, monkeypatch):
    monkeypatch.setattr(small, "MAX_RUN_KEYS", 3)
    assert small.collect_run_keys(spark.range(3), "id") == [0, 1, 2]
    with pytest.raises(ValueError, match="over 3 values"):
        small.collect_run_keys(spark.range(4), "id")
