"""Tests for feature drift, learning curves and refreshing the published model."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from framelens.models.registry import ModelRegistry
from framelens.models.saved import ModelSet
from framelens.operators.drift import compare_distributions
from framelens.plans.features import select_labelled_features
from framelens.plans.learning_curve import learning_curve
from framelens.plans.refresh import refresh_models
from framelens.queries import training
from framelens.runtime import create_local_df
from framelens.sources.tables import read_table
from framelens.telemetry import FRAME_KEY, LABEL_A
from tests.brute_force import read_labelled_features, pairwise_auc
from tests.support import assert_same_rows, rows, to_pandas


def test_drift_handles_ties_nulls_and_empty_input(spark):
    old = create_local_df(
        spark, [(0.0, 1.0), (0.0, 1.0), (2.0, 1.0), (6.0, 1.0)], "x double, y double"
    )
    new = create_local_df(spark, [(-0.0, None), (1.0, None)], "x double, y double")
    expected = [
        ("x", 4, 2, 0.0, 0.0, 2.0, 0.5, 0.5),
        ("y", 4, 0, 0.0, 100.0, 1.0, None, None),
    ]
    assert_same_rows(
        rows(compare_distributions({"old": old, "new": new}, "xy")), expected
    )
    empty_drift = compare_distributions(
        {"old": old.limit(0), "new": new.limit(0)}, ["x"]
    )
    assert rows(empty_drift) == [("x", 0, 0, *[None] * 5)]


def test_learning_curve_matches_stored_scores(spark, data_dir, output):
    summary = training.learning_curve(spark, data_dir, output.path).collect()
    scores, (_, y) = pd.read_parquet(output.path_of("scores")), read_labelled_features(
        data_dir
    )
    n_test = math.ceil(len(y) / 5)
    assert (
        len(summary) == 8
        and scores[scores.split == "test"].frame_id.nunique() == n_test
    )
    assert scores.groupby("frame_id").split.nunique().max() == 1
    for row in summary:
        run_scores = scores[(scores.model == row.model) & (scores.pct == row.pct)]
        train = run_scores[run_scores.split == "train"]
        test = run_scores[run_scores.split == "test"]
        assert row.n_train == len(train) == math.ceil(row.pct * (len(y) - n_test) / 100)
        assert (
            row.n_train_pos
            == train.label.sum()
            == pytest.approx(y.mean() * len(train), abs=1)
        )
        assert (row.n_source, row.n_test) == (12_000, n_test)
        assert row.train_auc == pytest.approx(pairwise_auc(train.label, train.score))
        assert row.test_auc == pytest.approx(pairwise_auc(test.label, test.score))
        assert row.train_auc > 0.93 and row.test_accuracy > 0.75
        assert row.test_auc > (0.93 if row.pct == 100 else 0.8)


def test_learning_curve_rejects_sample_without_positives(spark, tiny_dir, output):
    frames = read_table(spark, tiny_dir, "frames").where(
        f"{LABEL_A} = 0 OR frame_id % 8 = 0"
    )
    with pytest.raises(ValueError, match="1% of .* lacks a class"):
        learning_curve(frames, [1], output)


def test_refresh_trains_on_corrected_labels_and_publishes_best_model(
    spark, holed_dir, output
):
    result = to_pandas(training.model_refresh(spark, holed_dir, output.path))
    archive, feed, outcomes = (
        pd.read_parquet(f"{holed_dir}/{name}.parquet").set_index("frame_id")
        for name in ("frames", "frame_feed", "outcome_feed")
    )
    latest_labels = outcomes.sort_values("revision")[LABEL_A].to_dict()
    labels = pd.Series(archive[LABEL_A].to_dict() | latest_labels)
    y_holdout = labels.reindex(feed.index.unique())
    y_train = labels[archive.index.difference(feed.index)]
    assert set(zip(result.n_pos, result.n_neg)) == {
        ((y_holdout == 1).sum(), (y_holdout == 0).sum())
    }
    assert result.n_train.dropna().tolist() == [y_train.isin([0, 1]).sum()] * 2

    [best] = result[result.is_published].itertuples()
    published = ModelRegistry(output.subfolder("published")).load()
    feed_df = (
        read_table(spark, holed_dir, "frame_feed")
        .distinct()
        .selectExpr("*", f"0 AS {LABEL_A}")
    )
    scores = to_pandas(
        published.score(select_labelled_features(feed_df, keep=FRAME_KEY))
    )
    scores = scores.set_index("frame_id")
    valid_labels = y_holdout[y_holdout.isin([0, 1])]
    assert list(published.models) == [best.model] and best.auc == result.auc.max()
    assert pairwise_auc(
        valid_labels, scores.score[valid_labels.index]
    ) == pytest.approx(best.auc)


def test_failed_or_interrupted_refresh_preserves_published_model(
    spark, tiny_dir, output
):
    saved = ModelSet.load(spark, tiny_dir)
    registry = ModelRegistry(output.subfolder("published"))
    with pytest.raises(FileNotFoundError):
        registry.load()
    registry.publish(saved)
    archive, feed, outcomes = (
        read_table(spark, tiny_dir, name)
        for name in ("frames", "frame_feed", "outcome_feed")
    )
    with pytest.raises(ValueError, match="trial frames lack a class"):
        refresh_models(archive, feed, outcomes.where(f"{LABEL_A} = 0"), saved, output)
    with pytest.raises(AttributeError):
        registry.publish(replace(saved, preparation=None))
    assert registry.load() == saved
