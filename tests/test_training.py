"""Tests for the training jobs, using exact reference solutions and held-out frames."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from framelens.models.saved import ModelSet
from framelens.models.structures import TREE
from framelens.plans.features import FEATURES, select_labelled_features
from framelens.plans.training import cross_validate_by_play, fit_on_full_dataset
from framelens.queries import sampling, training
from framelens.sources.tables import read_table
from framelens.telemetry import LABELS
from tests import brute_force
from tests.brute_force import (
    GreedyTree,
    fit_logistic_newton,
    pairwise_auc,
    sigmoid,
    standardize,
)
from tests.support import to_pandas


@pytest.fixture(scope="module")
def matrix(data_dir):
    return brute_force.read_imputed_features(data_dir)


@pytest.fixture(scope="module")
def greedy_tree(matrix):
    return GreedyTree(*matrix)


@pytest.fixture(scope="module")
def nodes(spark, data_dir):
    return to_pandas(training.tree_fit(spark, data_dir)).set_index("node")


@pytest.fixture(scope="module")
def folds(spark, data_dir, matrix):
    return align_to_labels(sampling.stratified_folds(spark, data_dir), matrix[1]).fold


def align_to_labels(df, labels: pd.Series) -> pd.DataFrame:
    """Collect ``df`` in the order of ``labels``, asserting one row per labelled frame."""
    result = to_pandas(df).set_index("frame_id")
    assert sorted(result.label.items()) == sorted(labels.items())
    return result.loc[labels.index]


def read_stored_result(output, name: str) -> pd.DataFrame:
    return pd.read_parquet(output.path_of(name))


def reference_logistic_scores(
    x: pd.DataFrame, y: pd.Series, is_train: pd.Series
) -> pd.Series:
    z = standardize(x, x[is_train])
    intercept, coefficients = fit_logistic_newton(z[is_train], y[is_train], c=0.1)
    return sigmoid(z @ coefficients + intercept)


def assert_scores_are_train_shares(result: pd.DataFrame, leaf_column: str) -> None:
    train = result[result.split == "train"]
    shares = pd.crosstab(train[leaf_column], train.label, normalize="columns")
    assert np.allclose(
        result.score, result[leaf_column].map(shares[1] / shares.sum(axis=1))
    )


def test_model_matrix_is_imputed_split_and_scaled(spark, odd_dir, output):
    x, y = brute_force.read_imputed_features(odd_dir)
    result = align_to_labels(
        training.model_matrix_prepare(spark, odd_dir, output.path), y
    )
    is_train = result.split == "train"
    assert result.split.equals(
        align_to_labels(sampling.stratified_split(spark, odd_dir), y).split
    )
    assert np.allclose(np.stack(result.features), x, rtol=1e-12, atol=0)
    assert np.allclose(
        np.stack(result.scaled), standardize(x, x[is_train]), rtol=0, atol=1e-9
    )
    feature_stats = (
        read_stored_result(output, "saved_inputs.parquet")
        .set_index("feature")
        .loc[list(FEATURES)]
    )
    assert np.allclose(feature_stats.centre, x[is_train].mean())
    balance = read_stored_result(output, "class_balance").set_index("split")
    assert balance.loc["train", ["n_rows", "n_pos"]].tolist() == [
        is_train.sum(),
        y[is_train].sum(),
    ]


def test_tree_respects_size_limits_and_has_correct_node_counts(nodes, matrix):
    x, y = matrix
    splits = nodes.dropna()
    sizes = nodes.n_neg + nodes.n_pos
    assert (
        nodes.index.max() < 2**9
        and sizes.min() >= 20
        and sizes[splits.index].min() >= 50
    )
    assert set(nodes.index) == {1, *(2 * splits.index), *(2 * splits.index + 1)}
    rules = dict(zip(splits.index, zip(splits.feature, splits.threshold)))
    leaf_counts = pd.crosstab(brute_force.assign_leaves(rules, x), y.to_numpy())
    assert np.array_equal(nodes.loc[leaf_counts.index, ["n_neg", "n_pos"]], leaf_counts)
    pos = nodes.n_pos / nodes.n_pos[1]
    neg = nodes.n_neg / nodes.n_neg[1]
    assert np.allclose(nodes.score, pos / (pos + neg))


def test_tree_impurity_decrease_is_close_to_exhaustive_tree(nodes, greedy_tree):
    leaves = nodes[nodes.feature.isna()]
    impurity = brute_force.gini_mass(
        leaves.n_pos / nodes.n_pos[1], leaves.n_neg / nodes.n_neg[1]
    )
    assert 0.5 - impurity.sum() >= 0.98 * greedy_tree.decreases.total()


def test_tree_is_independent_of_partitioning(spark, data_dir, nodes):
    tree = fit_on_full_dataset(
        read_table(spark, data_dir, "frames").repartition(7), TREE
    ).models[TREE]
    splits = nodes.dropna()
    assert tree.splits == dict(zip(splits.index, zip(splits.feature, splits.threshold)))


def test_top_features_match_exhaustive_tree(
    spark, data_dir, greedy_tree, nodes, output
):
    top = to_pandas(
        training.top_feature_importances(spark, data_dir, output.path).sort("rank")
    )
    expected = pd.Series(greedy_tree.decreases) / greedy_tree.decreases.total()
    assert (
        top["rank"].tolist() == list(range(1, 16))
        and top.importance.is_monotonic_decreasing
    )
    assert top.feature.iloc[0] == expected.idxmax()
    assert np.allclose(
        top.importance, expected.reindex(top.feature, fill_value=0), atol=0.05
    )
    assert sorted(read_stored_result(output, "tree_nodes").node) == sorted(nodes.index)


def test_logistic_fit_minimizes_objective_on_edge_case_data(spark, odd_dir):
    x, y = brute_force.read_imputed_features(odd_dir)
    result = to_pandas(training.logistic_fit(spark, odd_dir))
    assert set(result.n_frames) == {len(y)}
    assert_minimizes_objective(result, standardize(x, x), y, c=0.1)


def test_regularization_path_minimizes_objective_at_every_step(spark, data_dir, matrix):
    x, y = matrix
    path = to_pandas(training.logistic_penalty_path(spark, data_dir))
    assert set(path.log10_c) == {-3, -2, -1, 0}
    for exponent, step in path.groupby("log10_c"):
        assert_minimizes_objective(step, standardize(x, x), y, c=10.0**exponent)


def assert_minimizes_objective(
    result: pd.DataFrame, z: pd.DataFrame, y: pd.Series, c: float
) -> None:
    terms = result.set_index("term").coefficient
    assert len(terms) == 29
    coefficients = terms[z.columns].to_numpy()
    objective = brute_force.logistic_objective(
        z, y, c, terms["intercept"], coefficients
    )
    min_objective = brute_force.logistic_objective(
        z, y, c, *fit_logistic_newton(z, y, c)
    )
    assert np.allclose(result.objective, objective, rtol=1e-11)
    assert objective == pytest.approx(min_objective, rel=1e-9)


def test_logistic_study_scores_match_reference_model(spark, data_dir, matrix, output):
    x, y = matrix
    result = align_to_labels(training.logistic_study(spark, data_dir, output.path), y)
    test = result[result.split == "test"]
    assert len(test) == math.ceil(len(y) / 5)
    assert np.allclose(
        result.score,
        reference_logistic_scores(x, y, result.split == "train"),
        atol=1e-4,
    )
    assert pairwise_auc(test.label, test.score) > 0.95
    assert len(read_stored_result(output, "class_reports")) == 5

    features = select_labelled_features(
        read_table(spark, data_dir, "frames"), keep=["frame_id"]
    )
    rescored = align_to_labels(ModelSet.load(spark, output.path).score(features), y)
    assert np.allclose(rescored.score, result.score, rtol=1e-12)


def test_cross_validation_refits_both_models_on_shared_folds(
    spark, data_dir, matrix, folds
):
    x, y = matrix
    is_train = (
        align_to_labels(sampling.stratified_split(spark, data_dir), y).split == "train"
    )
    z = standardize(x, x[is_train])
    result = training.cross_validate_models(spark, data_dir).collect()
    assert len({(row.model, row.fold) for row in result}) == len(result) == 10
    for row in result:
        is_test = folds == row.fold
        assert (row.n_train, row.n_test) == ((~is_test).sum(), is_test.sum())
        assert row.n_test_pos == y[is_test].sum()
        assert row.accuracy > 0.85 and row.recall > 0.85
        if row.model == "logistic":
            intercept, coefficients = fit_logistic_newton(
                z[~is_test], y[~is_test], c=0.1
            )
            is_correct = (z[is_test] @ coefficients + intercept > 0) == y[is_test]
            assert row.accuracy == pytest.approx(is_correct.mean())


def test_cross_validation_by_play_does_not_leak_plays_across_folds(spark, odd_dir):
    x, y = brute_force.read_imputed_features(odd_dir)
    frames = read_table(spark, odd_dir, "frames")
    match_id_with_nulls = F.when(frames.frame_id % 2 == 0, frames.match_id)
    scores = cross_validate_by_play(frames.withColumn("match_id", match_id_with_nulls))
    tree, logistic = (
        align_to_labels(scores.where(f"model = '{m}'"), y) for m in ("tree", "logistic")
    )
    assert tree.fold.equals(logistic.fold)
    assert tree.groupby("play_id").fold.nunique().max() == 1
    assert set(tree.fold[tree.play_id.isna()]) == {1, 2, 3, 4, 5}
    z = standardize(x, x)
    for is_test in (tree.fold == fold for fold in range(1, 6)):
        intercept, coefficients = fit_logistic_newton(z[~is_test], y[~is_test], c=0.1)
        expected = sigmoid(z[is_test] @ coefficients + intercept)
        assert np.allclose(logistic.score[is_test], expected, atol=1e-4)


def test_both_models_generalize_to_unseen_plays(spark, data_dir, matrix):
    result = to_pandas(training.cross_validate_by_play(spark, data_dir))
    assert set((result.n_pos + result.n_neg).groupby(result.model).sum()) == {
        len(matrix[1])
    }
    assert len(result) == 10 and result.auc.min() > 0.9 and result.accuracy.min() > 0.85


def test_depth_search_matches_exhaustive_trees(spark, data_dir, matrix, folds):
    x, y = matrix
    result = to_pandas(training.tree_depth_search(spark, data_dir)).set_index(
        "max_depth"
    )
    assert sorted(result.index) == [2, 4, 6, 8, 10] and set(result.n_frames) == {len(y)}
    assert (result.max_leaves <= 2**result.index).all()
    assert result.index[result.is_best].tolist() == [result.mean_auc.idxmax()]
    for depth in result.index:
        fold_metrics = []
        for is_test in (folds == fold for fold in range(1, 6)):
            scores = GreedyTree(x[~is_test], y[~is_test], depth).predict(x[is_test])
            fold_metrics.append(
                [
                    pairwise_auc(y[is_test], scores),
                    np.mean((scores > 0.5) == y[is_test]),
                ]
            )
        actual = result.loc[depth, ["mean_auc", "mean_accuracy"]].tolist()
        assert actual == pytest.approx(np.mean(fold_metrics, axis=0), abs=0.02)


def test_both_models_predict_goals_without_event_time(spark, data_dir):
    x, y = brute_force.read_labelled_features(data_dir)
    scores = training.study_without_clock(spark, data_dir)
    tree, logistic = (
        align_to_labels(scores.where(f"model = '{m}'"), y) for m in ("tree", "logistic")
    )
    is_train = tree.split == "train"
    assert logistic.split.equals(tree.split)
    x = x.drop(columns="event_time").fillna(x[is_train].median())
    assert np.allclose(
        logistic.score, reference_logistic_scores(x, y, is_train), atol=1e-4
    )
    assert_scores_are_train_shares(tree, "score")
    assert pairwise_auc(y[~is_train], logistic.score[~is_train]) > 0.73
    assert pairwise_auc(y[~is_train], tree.score[~is_train]) > 0.63


def test_study_without_clock_has_no_test_set_leakage(spark, tiny_dir, tmp_path):
    def get_train_scores(input_dir):
        scores = to_pandas(
            training.study_without_clock(spark, input_dir).where("split = 'train'")
        )
        return scores.set_index(["frame_id", "model"]).score.sort_index()

    baseline = get_train_scores(tiny_dir)
    frames = pd.read_parquet(f"{tiny_dir}/frames.parquet", dtype_backend="pyarrow")
    frames["event_time"] = math.nan
    frames.loc[
        ~frames.frame_id.isin(baseline.index.levels[0]), ["ball_pos_y", "p0_boost"]
    ] = 1e4
    frames.to_parquet(tmp_path / "frames.parquet")
    pd.testing.assert_series_equal(
        get_train_scores(str(tmp_path)), baseline, rtol=1e-9, atol=0
    )


def test_forecast_uses_separate_model_per_team(spark, odd_dir, output):
    feed = brute_force.read_features(odd_dir, "frame_feed")[list(FEATURES)]
    result = to_pandas(training.both_teams_forecast(spark, odd_dir, output.path))
    assert sorted(result.frame_id) == sorted(feed.index)
    assert sorted(read_stored_result(output, "forecasts").frame_id) == sorted(
        feed.index
    )
    for team, label in LABELS.items():
        x, y = brute_force.read_labelled_features(odd_dir, label)
        x, x_new = x.fillna(x.median()), feed.loc[result.frame_id].fillna(x.median())
        intercept, coefficients = fit_logistic_newton(standardize(x, x), y, c=0.1)
        scores = result[f"score_{team.lower()}"]
        expected = sigmoid(standardize(x_new, x) @ coefficients + intercept)
        assert np.allclose(scores, expected, atol=1e-4)
        assert (result[f"prediction_{team.lower()}"] == (scores > 0.5)).all()
