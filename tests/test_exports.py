"""Tests for CSV export ingestion and the end-to-end goal study."""

import gzip
import json
import math
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from framelens.plans.extra_columns import ingest_with_extra_columns
from framelens.plans.ingest import EXPORT_LAYOUT, ingest_exports
from framelens.plans.study import run_goal_study
from framelens.queries.profiles import CONTROL_COLUMNS
from framelens.sources.csv_files import csv_scan, numbered_lines, scan_blocks
from tests.support import (
    SMALL_BLOCKS_CONF,
    assert_same_table,
    run_sql_definition,
    read_export_texts,
    rows,
    session_settings,
    write_exports,
)


def test_csv_scan_infers_schema_with_null_markers(spark, tmp_path):
    # Synthetic test data.
    lines = ["id,ping.ms,note,none", '1,NA,"a,""b""",', "+2, 1.5 ,12.5f,nan", "3,,,NaN"]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    df = csv_scan(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,ping.ms:double,note:string,none:double>"
    )
    assert rows(df) == [
        (1, None, 'a,"b"', None),
        (2, 1.5, "12.5f", None),
        (3, None, None, None),
    ]


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path):
    lines = [f"line {i}" * (i % 4) for i in range(1, 700)]
    (tmp_path / "plain 100%+.csv").write_text("\n".join(lines))
    (tmp_path / "marked.csv").write_text(
        "\r\n".join(lines) + "\r\n", encoding="utf-8-sig"
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    expected = [
        (path.name, *entry)
        for path in tmp_path.iterdir()
        for entry in enumerate(lines, 1)
    ]
    with session_settings(spark, SMALL_BLOCKS_CONF):
        blocks = scan_blocks(spark.read, str(tmp_path))
        assert blocks.select("block").distinct().count() > 3
        with numbered_lines(blocks, str(tmp_path)) as numbered:
            assert rows(numbered.headers.select("line")) == [(lines[0],)] * 3
            assert rows(numbered.lines) == sorted(expected)


def test_line_numbering_avoids_rescan_cache_and_sort(spark, tmp_path, capsys):
    write_exports({"a.csv": "x\n1"}, tmp_path / "inner")
    with numbered_lines(
        scan_blocks(spark.read, str(tmp_path)), str(tmp_path)
    ) as numbered:
        for df in numbered:
            df.explain()
        assert rows(numbered.headers) == [("inner/a.csv", "x")]
    assert not re.search("Sort|FileScan text|InMemoryRelation", capsys.readouterr().out)


def test_extra_column_schemas_are_merged_across_files(spark, output, tmp_path):
    header = ",".join(EXPORT_LAYOUT.columns)
    good = "1," * 38 + "0"
    bad = "1," * 38 + "7"
    # Synthetic test data.
    texts = {
        "a.csv": f'{header},Match_ID,ping.ms,Line_No\n{good},+7,20," x, ""y"" "\n{bad},junk,junk,',
        "b.csv": f"PING.MS,match_id,{header}\nNA,8,{good}",
        "c.csv": f"{header}\n{good}",
    }
    archive = ingest_with_extra_columns(
        write_exports(texts, tmp_path / "exports"), output
    )
    extras = archive.frames.drop(*EXPORT_LAYOUT.columns, "line_no")
    expected_types = {
        "extra_line_no": "string",
        "match_id": "bigint",
        "ping.ms": "double",
    }
    assert dict(extras.dtypes[1:]) == expected_types
    assert rows(extras) == [
        ("a.csv", 'x, "y"', 7, 20.0),
        ("b.csv", None, 8, None),
        ("c.csv", None, None, None),
    ]
    assert rows(archive.quarantine.select("line_no", "reason")) == [(3, "bad_label")]
    assert rows(archive.extra_cells().where("file_name > 'a.csv'")) == [
        ("b.csv", 2, "match_id", "bigint", 8, None, None),
        ("b.csv", 2, "ping.ms", "double", None, None, None),
    ]


def test_ingest_classifies_each_line_once_and_is_idempotent(
    spark, odd_dir, output, tmp_path
):
    folder = write_exports(read_export_texts(odd_dir), tmp_path / "exports")
    ingest_exports(folder, output)
    frames, quarantine, ledger = ingest_exports(folder, output)
    assert_same_table(frames, run_sql_definition("typed_export_rows", odd_dir))
    assert_same_table(quarantine, run_sql_definition("csv_rejected_lines", odd_dir))
    assert_same_table(ledger, run_sql_definition("export_ledger", odd_dir))


def test_ingest_of_empty_folder_returns_empty_tables(spark, output, tmp_path):
    tables = ingest_exports(write_exports({}, tmp_path / "exports"), output)
    assert [df.count() for df in tables] == [0, 0, 0]


def test_study_summary_matches_outputs_and_rerun_overwrites_them(
    spark, data_dir, tmp_path
):
    folder = write_exports(read_export_texts(data_dir), tmp_path / "exports")
    output = tmp_path / "study"
    sampled = run_goal_study(spark, folder, str(output), seed=7, sample_size=600)
    assert (
        rows(sampled.select("n_frames", "n_train", "n_test")) == [(600, 480, 120)] * 2
    )
    n_frames = run_sql_definition("typed_export_rows", data_dir).num_rows
    assert rows(sampled.select("n_source")) == [(n_frames,)] * 2
    balance = pd.read_parquet(output / "models/class_balance").set_index("split")
    assert (balance.n_neg + balance.n_pos).to_dict() == {"train": 480, "test": 120}

    summary = run_goal_study(spark, folder, str(output)).collect()
    assert {path.name for path in (output / "ingest").iterdir()} == {"lines", "ledger"}
    assert {
        path.name for path in (output / "profiles").iterdir()
    } == CONTROL_COLUMNS.keys()
    assert (
        pd.read_parquet(output / "profiles/class_distribution").n.sum() == 2 * n_frames
    )
    assert sorted(row.model for row in summary) == ["logistic", "tree"]
    for row in summary:
        assert (row.n_features, row.n_frames, row.n_test) == (
            28,
            n_frames,
            math.ceil(n_frames / 5),
        )
        assert (
            row.test_auc > 0.85 and min(row.test_accuracy, row.cv_mean_accuracy) > 0.8
        )
        assert json.loads(row.parameters)["seed"] == 42

        cells = read_model_results(output, "confusion_matrices", row.model)
        assert (
            cells.n.sum() == row.n_test
            and cells.groupby("prediction").n.sum().min() > 0
        )
        assert (
            cells.n[cells.label == cells.prediction].sum() / row.n_test
            == row.test_accuracy
        )
        curve = read_model_results(output, "roc_curves", row.model).sort_values(
            ["fp", "tp"]
        )
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(row.test_auc)
        folds = read_model_results(output, "fold_results", row.model)
        fold_stats = (
            folds.accuracy.mean(),
            folds.accuracy.std(ddof=0),
            folds.error.mean(),
        )
        reported_stats = row.cv_mean_accuracy, row.cv_std_accuracy, row.cv_mean_error
        assert fold_stats == pytest.approx(reported_stats)


def read_model_results(output: Path, name: str, model: str) -> pd.DataFrame:
    return pd.read_parquet(output / "models" / name, filters=[("model", "=", model)])
