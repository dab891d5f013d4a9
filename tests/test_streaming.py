"""Tests that streams match their SQL definitions regardless of order, batching and restarts."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from framelens.models.saved import ModelSet
from framelens.queries import streams
from framelens.sources.tables import stream_table
from framelens.streaming.exports import ExportLoader
from framelens.streaming.feeds import (
    OUTCOME_FEED_SCHEMA,
    read_frame_stream,
    read_verdict_stream,
)
from framelens.streaming.frames import frame_features
from framelens.streaming.job import STATE_SETTINGS
from framelens.streaming.verdicts import ClassDistributionJob, ConfusionMatricesJob
from tests.support import (
    assert_same_table,
    assert_stored_lines,
    run_sql_definition,
    read_export_texts,
    rows,
    write_exports,
)


def delete_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    [commits_dir] = Path(output_dir).glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "name",
    [
        "stream_frame_features",
        "stream_goal_scores",
        "stream_match_minutes",
        "stream_class_distribution",
        "stream_confusion_matrix",
    ],
)
def test_stream_handles_out_of_order_data_restarts_and_batch_replay(
    spark, odd_dir, output, tmp_path, name
):
    input_dir = tmp_path / "tables"
    shutil.copytree(odd_dir, input_dir, ignore=shutil.ignore_patterns("*_feed.parquet"))
    for part in range(3):
        for feed in ("frame_feed.parquet", "outcome_feed.parquet"):
            (input_dir / feed).mkdir(exist_ok=True)
            new_file = shutil.copy(
                Path(odd_dir) / feed / f"part-{part}.parquet", input_dir / feed
            )
            os.utime(new_file, (0, 1e9 - part * 1e8))
        result = getattr(streams, name)(spark, str(input_dir), output.path)
        assert_same_table(result, run_sql_definition(name, str(input_dir)))
        if part == 1:
            delete_last_commit(output.path)


def test_running_stream_reads_one_file_per_batch_and_restores_session_conf(
    spark, odd_dir, output
):
    verdicts = stream_table(spark, odd_dir, "outcome_feed", OUTCOME_FEED_SCHEMA, 1)
    job = ClassDistributionJob(verdicts, output)
    assert job.result().count() == 0
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert_same_table(
        job.result(), run_sql_definition("stream_class_distribution", odd_dir)
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_stream_uses_rocksdb_state_store(spark, tiny_dir, output):
    query = frame_features(read_frame_stream(spark, tiny_dir), output).start()
    query.awaitTermination()
    assert "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics


def test_two_streams_can_share_output_dir(spark, tiny_dir, output):
    for name in ("stream_frame_features", "stream_match_minutes"):
        result = getattr(streams, name)(spark, tiny_dir, output.path)
        assert_same_table(result, run_sql_definition(name, tiny_dir))


def test_adding_model_between_runs_preserves_existing_counts(spark, tiny_dir, output):
    def compute_matrices(models: ModelSet) -> list[tuple]:
        feeds = read_frame_stream(spark, tiny_dir), read_verdict_stream(spark, tiny_dir)
        return rows(ConfusionMatricesJob(*feeds, models, output).catch_up())

    saved = ModelSet.load(spark, tiny_dir)
    before = compute_matrices(saved)
    new_models = {"newcomer": next(iter(saved.models.values()))}
    empty_cells = [
        ("newcomer", label, prediction, 0) for label in (0, 1) for prediction in (0, 1)
    ]
    assert compute_matrices(replace(saved, models=new_models | saved.models)) == sorted(
        before + empty_cells
    )


def test_exports_are_loaded_incrementally_exactly_once(
    spark, odd_dir, output, tmp_path
):
    files = list(read_export_texts(odd_dir).items())
    landing_dir = write_exports(dict(files[::2]), tmp_path / "landing")
    assert ExportLoader(landing_dir, output).catch_up().count() == len(files[::2])
    delete_last_commit(output.path)
    write_exports(dict(files[1::2]), tmp_path / "landing")

    ledger = ExportLoader(landing_dir, output).catch_up()
    assert_same_table(ledger, run_sql_definition("export_ledger", odd_dir))
    assert_stored_lines(spark.read.parquet(output.path_of("lines")), odd_dir)
