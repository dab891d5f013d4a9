"""Tests that stored results and tables stay consistent across reruns, replays and failures."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from framelens.models.saved import load_preparation
from framelens.plans.feature_table import FeatureTable
from framelens.plans.features import FEATURES, select_features
from framelens.plans.profiles import write_outcome_profiles
from framelens.queries.features import feature_statistics, outcome_class_extract
from framelens.queries.sampling import split_class_balance
from framelens.sources import merge_table
from framelens.sources.merge_table import MergeTable
from framelens.sources.results import FORMATS
from framelens.sources.tables import read_table
from framelens.sources.versions import VersionLog
from tests.brute_force import read_labelled_features
from tests.support import (
    assert_same_table,
    run_sql_definition,
    rows,
    session_settings,
    table,
)


def make_totals_table(spark, path) -> MergeTable:
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(path), "key string, n bigint", ["key"], sum_by_key)


def make_unit_counts_df(spark, n_rows: int):
    return spark.range(n_rows, numPartitions=1).selectExpr(
        "md5(string(id)) AS key", "1L AS n"
    )


@pytest.mark.parametrize("file_format", FORMATS)
def test_results_round_trip_exactly(spark, output, file_format):
    df = table(
        spark, text=[' a,"b" ', "", None, "ü\\"], x=[0.1 + 0.2, None, -5e-324, 1e308]
    )
    assert rows(output.write("result", df, file_format)) == rows(df)


def test_rerun_overwrites_all_partitions_of_target_dataset_only(spark, output):
    other = output.write("other", table(spark, x=[1]))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        output.write(
            "result", table(spark, part=["a", "b"], x=[1, 2]), partition_by=["part"]
        )
        overwritten = output.write(
            "result", table(spark, part=["a"], x=[3]), partition_by=["part"]
        )
    assert (rows(overwritten), rows(other)) == ([("a", 3)], [(1,)])


@pytest.mark.parametrize("name", ["", ".", "..", "../sibling", "/root", "a/b", "*"])
def test_rejects_unsafe_result_names(output, name):
    with pytest.raises(ValueError, match="not a valid result name"):
        output.path_of(name)


def test_extract_is_partitioned_by_outcome(spark, tiny_dir, output):
    outcome_class_extract(spark, tiny_dir, output.path)
    partition_dirs = {
        path.name for path in Path(output.path_of("ball_state")).glob("outcome=*")
    }
    assert partition_dirs == {"outcome=Score", "outcome=No Score"}


def test_train_and_test_sets_contain_every_labelled_frame_once(spark, tiny_dir, output):
    split_class_balance(spark, tiny_dir, output.path)
    train, test = (
        spark.read.parquet(f"{output.path}/frames/split={s}") for s in ("train", "test")
    )
    assert train.columns == read_table(spark, tiny_dir, "frames").columns
    stored_ids = [
        frame_id for (frame_id,) in rows(train.union(test).select("frame_id"))
    ]
    assert stored_ids == sorted(read_labelled_features(tiny_dir)[1].index)


def test_outcome_profiles_error_lists_missing_columns(spark, tiny_dir, output):
    frames = read_table(spark, tiny_dir, "frames").drop("ball_pos_z", "p4_boost")
    with pytest.raises(ValueError, match="absent: ball_pos_z, p4_boost"):
        write_outcome_profiles(frames, output)


def test_upserts_are_idempotent_across_reopening_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    for tag in ["a", "b", "b", "c", "d", "a", "e"]:
        make_totals_table(spark, tmp_path).upsert(
            table(spark, key=["all", tag], n=[1, 1]), tag
        )
    totals = make_totals_table(spark, tmp_path)
    assert dict(rows(totals.read())) == {"all": 5} | dict.fromkeys("abcde", 1)
    active_parts = {str(Path(file).parent.name) for file in totals.read().inputFiles()}
    assert totals.superseded() and not active_parts & {
        Path(path).name for path in totals.superseded()
    }


def test_small_upserts_are_compacted_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "MAX_PARTS", 2)
    for tag, n_rows in enumerate([5_000, 3, 3, 2, 1]):
        make_totals_table(spark, tmp_path).upsert(
            make_unit_counts_df(spark, n_rows), str(tag)
        )
    totals = make_totals_table(spark, tmp_path).read()
    assert rows(totals.groupBy("n").count()) == [(1, 4_997), (3, 1), (4, 1), (5, 1)]
    assert len(totals.inputFiles()) == 3 and not list(tmp_path.glob("*-compacted"))


def test_small_upsert_does_not_trigger_full_compaction(spark, tmp_path):
    totals = make_totals_table(spark, tmp_path)
    for tag, n_rows, n_superseded in [
        ("large", 5_000, 0),
        ("small", 10, 0),
        ("medium", 1_000, 3),
    ]:
        totals.upsert(make_unit_counts_df(spark, n_rows), tag)
        totals.compact_if_worthwhile()
        assert len(totals.superseded()) == n_superseded
    assert rows(totals.read().groupBy("n").count()) == [(1, 4_000), (2, 990), (3, 10)]


def test_read_after_small_upsert_shuffles_only_changed_keys(spark, tmp_path, capsys):
    totals = make_totals_table(spark, tmp_path)
    totals.upsert(make_unit_counts_df(spark, 5_000), "base")
    totals.upsert(make_unit_counts_df(spark, 3), "small")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        totals.read().explain()
    merge_plan, _, passthrough_plan = capsys.readouterr().out.partition("LeftAnti")
    assert re.search(
        "Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi", merge_plan, re.DOTALL
    )
    assert "FileScan" in passthrough_plan and "hashpartitioning" not in passthrough_plan


def test_reads_are_correct_when_changes_exceed_broadcast_limit(
    spark, tmp_path, without_broadcasts
):
    totals = make_totals_table(spark, tmp_path)
    totals.upsert(make_unit_counts_df(spark, 50), "base")
    totals.upsert(make_unit_counts_df(spark, 3), "small")
    assert rows(totals.read().groupBy("n").count()) == [(1, 47), (2, 3)]
    assert rows(
        totals.read_keys(make_unit_counts_df(spark, 4)).groupBy("n").count()
    ) == [(1, 1), (2, 3)]


def test_version_log_reads_only_latest_version_and_rejects_overwrites(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    assert log.latest() == (0, None)
    for version in range(1, 20):
        log.add(version, {"n": version})
        assert log.latest() == (version, {"n": version})
        # Corrupt this version's file to verify that later lookups never read it.
        (tmp_path / f"{version:06d}.json").write_text("?")
    with pytest.raises(FileExistsError):
        log.add(19, {})


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    update_df = table(spark, key=["a", "b"], n=[1, 0])
    make_totals_table(spark, tmp_path).upsert(update_df, "first")
    failing_df = spark.range(2).selectExpr("'a' AS key", "1 DIV id AS n")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        make_totals_table(spark, tmp_path).upsert(failing_df, "second")
    assert rows(make_totals_table(spark, tmp_path).read()) == [("a", 1), ("b", 0)]
    make_totals_table(spark, tmp_path).upsert(update_df, "second")
    assert rows(make_totals_table(spark, tmp_path).read()) == [("a", 2), ("b", 0)]


def test_feature_table_handles_out_of_order_data_replays_and_partial_days(
    spark, odd_dir, tmp_path
):
    archive, frames, verdicts = (
        read_table(spark, odd_dir, name)
        for name in ("frames", "frame_feed", "outcome_feed")
    )
    feature_table = FeatureTable(spark, str(tmp_path))
    feature_table.start_from(archive)
    feature_table.merge(
        frames.limit(0), verdicts.where("revision > 0"), "corrections-first"
    )
    assert (
        feature_table.read().count() == archive.count()
        and feature_table.waiting_verdicts().count() > 0
    )
    partial_days_filter = "sent_at >= '2026-03-07' AND frame_id % 2 = 0"
    feature_table.catch_up(
        frames.where(partial_days_filter), verdicts.where(partial_days_filter)
    )

    for _ in range(2):
        reopened = FeatureTable(spark, str(tmp_path))
        reopened.start_from(archive)
        reopened.catch_up(frames, verdicts)
        assert_same_table(
            reopened.read(), run_sql_definition("feature_table_upsert", odd_dir)
        )


def test_merges_same_day_batches_of_equal_size_and_skips_replay(
    spark, tiny_dir, tmp_path
):
    one_frame = read_table(spark, tiny_dir, "frame_feed").limit(1)
    no_verdicts = read_table(spark, tiny_dir, "outcome_feed").limit(0)
    feature_table = FeatureTable(spark, str(tmp_path))
    versions = []
    for frame_id in (1, 2, 1):
        feature_table.catch_up(
            one_frame.withColumn("frame_id", F.lit(frame_id).cast("bigint")),
            no_verdicts,
        )
        versions.append(VersionLog(spark, f"{tmp_path}/_versions").latest())
    assert rows(feature_table.read().select("frame_id")) == [(1,), (2,)]
    assert versions[0] != versions[1] == versions[2]


def test_saved_statistics_can_be_loaded_to_scale_new_frames(spark, odd_dir, output):
    feature_statistics(spark, odd_dir, output.path)
    feed = select_features(
        read_table(spark, odd_dir, "frame_feed"), keep=["frame_id"]
    ).distinct()
    scaled = load_preparation(spark, output.path).apply(feed)
    assert_same_table(
        scaled.select("frame_id", F.array(*FEATURES).alias("features")),
        run_sql_definition("standard_scale_new_frames", odd_dir).drop_columns(
            "n_filled"
        ),
    )
