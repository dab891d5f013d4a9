"""Tests for streaming exact deduplication: tie-breaking, restarts, replays and hash collisions."""

from pathlib import Path

import pytest

from framelens.llm import queries
from framelens.llm.definitions import EXACT_DUPLICATES_SQL
from framelens.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tests.llm.corpora import documents, with_clashing_columns
from tests.support import assert_same_table, rows, run_duckdb_sql


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark, tmp_path, output):
    texts = [
        "ab",
        "a b",
        "a\tb",
        "a\u00a0b",
        None,
        " \n",
        "",
        "é" * 500_000,
        "é" * 500_000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "docs"))
    groups = ExactDeduplicator(str(tmp_path / "docs"), output).catch_up()
    keep_ids = [1, 1, 1, 3, 5, 5, 5, 7, 7]
    sizes = [3, 3, 3, 1, 3, 3, 3, 2, 2]
    expected = [
        (i, keep_id, n, i == keep_id)
        for i, (keep_id, n) in enumerate(zip(keep_ids, sizes))
    ]
    assert rows(groups.select("doc_id", "keep_id", "group_size", "kept")) == expected


@pytest.mark.parametrize("digest_length", [32, 1])
def test_stream_handles_restarts_replays_and_hash_collisions(
    spark, tmp_path, output, digest_length
):
    source = str(tmp_path / "documents.parquet")
    first_batch = [(100 + i, f"text {i % 20}") for i in range(30)]
    second_batch = [(i, f"text{' ' * (i % 3)}{i}") for i in range(10, 40)]
    for batch in (first_batch, second_batch):
        documents(spark, batch).write.parquet(source, mode="append")
        ExactDeduplicator(source, output, digest_length).catch_up()
    stream = ExactDeduplicator(source, output, digest_length)
    # Simulate a crash: deleting the commit file makes Spark replay the last micro-batch.
    for commit_file in Path(stream.checkpoint, "commits").glob("*1*"):
        commit_file.unlink()
    groups = stream.catch_up().drop("locator")
    assert_same_table(groups, run_duckdb_sql(EXACT_DUPLICATES_SQL, str(tmp_path)))


def test_deduplicates_repeated_rows_and_preserves_columns(spark):
    texts = [(1, "a"), (1, "a"), (1, "b"), (None, "b"), (None, "c"), (None, "c")]
    docs = with_clashing_columns(documents(spark, texts)).withColumnRenamed(
        "size", "_metadata"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(1, "a", "mine"), (1, "b", "mine"), (None, "c", "mine")]
    assert [row[:3] for row in rows(deduped_df)] == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["data_dir", "holed_dir"])
def test_query_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = run_duckdb_sql(EXACT_DUPLICATES_SQL, input_dir)
    assert_same_table(queries.exact_duplicates(spark, input_dir), expected)
