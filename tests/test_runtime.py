"""Tests for shared storage, bounded collects, parallel actions and recovery from cache loss."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from framelens.models.tree import TreeSettings, tree_learner
from framelens.operators import lookup
from framelens.plans.matrix import prepare_matrix
from framelens.runtime import (
    cached,
    collect_at_most,
    once,
    run_parallel,
    scratch_tables,
    get_shared_folder,
)
from framelens.sources.csv_files import numbered_lines, scan_blocks
from framelens.sources.tables import read_table
from tests.support import SMALL_BLOCKS_CONF, rows, session_settings


def drop_cached_blocks(spark) -> None:
    """Simulate executor loss by removing cached blocks without unpersisting the DataFrames."""
    jsc = spark.sparkContext._jsc
    cached_ids = list(jsc.getPersistentRDDs())
    assert cached_ids
    for rdd_id in cached_ids:
        jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session({}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")


def test_parallel_actions_run_shared_step_once_and_preserve_result_order(spark):
    calls = []

    @once
    def run_slow_step() -> int:
        calls.append(time.sleep(0.1))
        return 10

    assert run_parallel(
        spark, [lambda: run_slow_step() + 1, lambda: 0, run_slow_step]
    ) == [11, 0, 10]
    assert len(calls) == 1


def test_cached_unpersists_on_failure(spark):
    df = spark.range(5)
    with pytest.raises(ZeroDivisionError), cached(df):
        run_parallel(spark, [df.count, lambda: 1 / 0])
    assert not df.storageLevel.useMemory


def test_line_numbers_use_shared_storage_and_survive_split_size_changes(
    spark, tmp_path
):
    (tmp_path / "numbers.csv").write_text("\n".join(map(str, range(1, 3_000))))
    with numbered_lines(
        scan_blocks(spark.read, str(tmp_path)), str(tmp_path)
    ) as numbered:
        assert all("/framelens/lines-" in file for file in numbered.lines.inputFiles())
        with session_settings(spark, SMALL_BLOCKS_CONF):
            actual = rows(numbered.lines.select("line_no", "line"))
    assert actual == [(i, str(i)) for i in range(1, 3_000)]


def test_scratch_tables_are_deleted_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_tables(spark, "test") as materialize:
        [file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert Path.from_uri(file).exists()
        raise ZeroDivisionError
    assert not Path.from_uri(file).parent.exists()


def test_large_lookup_is_computed_once_and_not_collected(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1_000)
    monkeypatch.delattr(type(spark.range(0)), "toArrow")
    call_count = spark.sparkContext.accumulator(0)
    long_text_udf = F.udf(lambda _: call_count.add(1) or "x" * 500)
    result = lookup.LookupTable.of(
        spark.range(3, numPartitions=1).select("id", long_text_udf("id").alias("text"))
    )
    assert (result.is_small, result.table.count(), call_count.value) == (False, 3, 3)


def test_tree_fit_is_unchanged_after_cache_loss(spark, tiny_dir):
    with tree_learner(
        prepare_matrix(read_table(spark, tiny_dir, "frames")), seed=1
    ) as learner:
        expected = learner.fit(TreeSettings())
        drop_cached_blocks(spark)
        assert learner.fit(TreeSettings()) == expected
