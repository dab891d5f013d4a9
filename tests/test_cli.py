"""Tests for running jobs and writing their results through the CLI."""

import pandas as pd
import pytest

from framelens.cli import main
from tests.support import read_export_texts, write_exports


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert (
        "roc_auc: Each model's exact area under the ROC curve."
        in capsys.readouterr().out
    )


def test_query_writes_named_result_alongside_its_datasets(spark, tiny_dir, tmp_path):
    main(["query", "split_class_balance", tiny_dir, str(tmp_path)])
    balance = pd.read_parquet(tmp_path / "split_class_balance")
    assert balance.n_rows.sum() == len(pd.read_parquet(tmp_path / "frames"))


def test_ingest_prints_ledger(spark, tiny_dir, tmp_path, capsys):
    texts = read_export_texts(tiny_dir)
    main(
        ["ingest", write_exports(texts, tmp_path / "exports"), str(tmp_path / "output")]
    )
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in texts)


def test_stream_processes_available_data_and_stops(spark, tiny_dir, tmp_path, capsys):
    main(["stream", "minutes", tiny_dir, str(tmp_path)])
    assert "mean_ball_speed" in capsys.readouterr().out and not spark.streams.active


def test_conf_option_sets_session_config(spark, tiny_dir, tmp_path):
    main(
        [
            "--conf",
            "framelens.note=a=b",
            "query",
            "model_accuracy",
            tiny_dir,
            str(tmp_path),
        ]
    )
    assert spark.conf.get("framelens.note") == "a=b"


@pytest.mark.parametrize(
    "arguments", [["query", "no_such_query"], ["--conf", "bare", "ingest"]]
)
def test_rejects_invalid_arguments(tmp_path, arguments):
    with pytest.raises(SystemExit):
        main([*arguments, str(tmp_path), str(tmp_path)])
