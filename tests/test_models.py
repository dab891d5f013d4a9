"""Tests for fitting, scoring and saving models on small synthetic datasets."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from framelens.models.explain import feature_importance
from framelens.models.logistic import LogisticSettings, logistic_learner
from framelens.models.matrix import ModelMatrix
from framelens.models.saved import ModelSet, node_table
from framelens.models.scoring import score_with_all_models
from framelens.models.structures import TREE, ClassCounts, LogisticModel, Split, Tree
from framelens.models.tree import TreeSettings, extract_tree_structure, tree_learner
from framelens.operators.preparation import (
    FeaturePreprocessor,
    ScalingParams,
    fit_medians,
)
from framelens.plans.training import cross_validate
from tests.brute_force import assign_leaves, fit_logistic_newton, sigmoid, standardize
from tests.support import rows, table, to_pandas

STUMP = Tree(
    {1: Split("x", 1.0)},
    {1: ClassCounts(90, 10), 2: ClassCounts(81, 1), 3: ClassCounts(9, 9)},
)


def make_model_matrix(df, features) -> ModelMatrix:
    keyed_df = df.selectExpr("*", "monotonically_increasing_id() AS key")
    return ModelMatrix(
        keyed_df, ["key"], df.count(), FeaturePreprocessor.fit(df, features)
    )


def fit_tree(df) -> Tree:
    with tree_learner(make_model_matrix(df, ["x"]), seed=1) as learner:
        return learner.fit(TreeSettings())


def fit_logistic(df, features) -> LogisticModel:
    with logistic_learner(make_model_matrix(df, features), seed=1) as learner:
        return learner.fit(LogisticSettings())


def test_preprocessor_imputes_median_and_scales_constant_feature_to_zero(spark):
    df = table(spark, x=[1.0, 2.0, 3.0, 10.0, None], flat=[0.1] * 4 + [math.nan])
    preprocessor = FeaturePreprocessor.fit(df, ["x", "flat"])
    assert preprocessor.fill_values == {"x": 2.5, "flat": 0.1}
    assert preprocessor.scales["x"] == pytest.approx((3.7, np.std([1, 2, 3, 10, 2.5])))
    assert {row[1] for row in rows(preprocessor.apply(df))} == {0.0}


def test_fit_medians_error_lists_fully_missing_features(spark):
    df = table(spark, x=[1.0, 2.0], gone=[math.nan, None], lost=[math.inf, None])
    with pytest.raises(ValueError, match="missing in every row: gone, lost"):
        fit_medians(df, df.columns)


def test_sibling_leaves_with_same_class_keep_distinct_scores(spark):
    positives = {0.0: 5, 1.0: 30, 2.0: 100}
    df = table(
        spark,
        x=[x for x in positives for _ in range(100)],
        label=[int(i < n) for n in positives.values() for i in range(100)],
    )
    tree = fit_tree(df)
    assert tree.splits == {1: ("x", 1.5), 2: ("x", 0.5)}
    assert [tree.counts[leaf] for leaf in (4, 5, 3)] == [(95, 5), (70, 30), (0, 100)]
    assert tree.score(4) < tree.score(5) < 0.5


@pytest.mark.parametrize(("n_rows", "n_splits"), [(49, 0), (50, 1)])
def test_node_split_requires_minimum_row_count(spark, n_rows, n_splits):
    df = spark.range(n_rows).selectExpr("double(id) AS x", "int(id > 24) AS label")
    assert len(fit_tree(df).splits) == n_splits


def test_single_class_yields_single_leaf_and_fails_logistic_fit(spark):
    df = spark.range(100).selectExpr("double(id) AS x", "0 AS label")
    tree = fit_tree(df)
    assert (tree.counts, tree.score(1)) == ({1: (100, 0)}, 0.0)
    with pytest.raises(ValueError, match="both classes"):
        fit_logistic(df, ["x"])


def test_extracted_splits_reproduce_mllib_leaf_assignments(spark):
    df = spark.range(500).selectExpr(
        "randn(1) * 1e-9 AS a", "randn(2) * 1e9 AS b", "rand(3) AS label"
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    model = DecisionTreeRegressor(maxDepth=6, leafCol="leaf").fit(assembled_df)
    scored = to_pandas(model.transform(assembled_df).select("a", "b", "leaf"))
    splits, leaves = extract_tree_structure(spark, model, ["a", "b"])
    assert len(leaves) > 10
    assert [leaves[int(index)] for index in scored.leaf] == assign_leaves(
        splits, scored
    ).tolist()


def make_noisy_fold_matrix(spark, n_rows: int) -> ModelMatrix:
    df = spark.range(n_rows).selectExpr(
        "id",
        "sin(id) AS a",
        "double(id % 11 - 3) AS b",
        "greatest(cos(3 * id), 0) AS c",
        "1D AS flat",
        "int(sin(id) * (id % 11) + cos(3 * id) + 3 * sin(id * id) > 4) AS label",
        "int(1 + id % 5) AS fold",
    )
    fill_values = dict.fromkeys(["a", "b", "flat", "c"], 0.0)
    return ModelMatrix(df, ["id"], n_rows, FeaturePreprocessor(fill_values, scales={}))


@pytest.mark.parametrize("n_rows", [900, 40_000])
def test_batch_trained_trees_match_individual_mllib_trees(spark, n_rows):
    matrix = make_noisy_fold_matrix(spark, n_rows)
    conditions = [F.col("fold") != 1, F.col("fold") > 3]
    with tree_learner(matrix, seed=7) as learner:
        trees = learner.fit_each(
            conditions, TreeSettings(max_depth=5, min_split=0, max_bins=32)
        )
        assembler = VectorAssembler(inputCols=matrix.features, outputCol="features")
        for tree, condition in zip(trees, conditions, strict=True):
            train_df = learner.rows.where(condition)
            train_pdf = to_pandas(train_df)
            n_neg, n_pos = np.bincount(train_pdf.label)
            weighted_df = train_df.withColumn(
                "weight", F.expr(f"if(label = 1, {n_neg}D, {n_pos}D)")
            )
            params = {
                "maxDepth": 5,
                "minInstancesPerNode": 20,
                "maxBins": 32,
                "minInfoGain": 1e-12,
            }
            regressor = DecisionTreeRegressor(weightCol="weight", seed=7, **params)
            model = regressor.fit(assembler.transform(weighted_df))
            assert (
                tree.splits == extract_tree_structure(spark, model, matrix.features)[0]
            )
            leaf_counts = pd.crosstab(
                assign_leaves(tree.splits, train_pdf), train_pdf.label
            )
            assert [
                list(tree.counts[n]) for n in sorted(tree.leaves)
            ] == leaf_counts.values.tolist()


def test_tree_cv_job_count_does_not_scale_with_folds(spark):
    matrix = make_noisy_fold_matrix(spark, 3_000)
    sc = spark.sparkContext
    job_counts = {}
    for n_folds in (1, 5):
        job_group = f"trees of {n_folds} folds"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            assert len(cross_validate(matrix, range(1, n_folds + 1), [TREE])) == n_folds
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        job_counts[n_folds] = len(sc.statusTracker().getJobIdsForGroup(job_group))
    assert 0 < job_counts[5] < 1.5 * job_counts[1]


def test_logistic_fit_handles_collinear_and_constant_features(spark):
    a, b, noise = np.random.default_rng(5).normal(size=(3, 800))
    x = pd.DataFrame(
        {"a": a, "b": 1e6 + b, "mean": (a + b) / 2, "copy": a, "flat": 3.0}
    )
    y = (a - b + noise > 2).astype(int)
    df = table(spark, **x, label=y)
    model = fit_logistic(df, list(x))
    intercept, coefficients = fit_logistic_newton(standardize(x, x), y, c=0.1)
    assert list(model.terms.values()) == pytest.approx(
        [intercept, *coefficients], abs=1e-4
    )


def test_scores_tree_and_logistic_models_together(spark):
    models = {
        "stump": STUMP,
        "rising": LogisticModel(0.0, {"x": 2.0}, {"x": ScalingParams(1.0, 4.0)}),
        "falling": LogisticModel(0.5, {"x": -1.0}, {"x": ScalingParams(-3.0, 2.0)}),
        "level": LogisticModel(-1.0, {}, {}),
    }
    scores = score_with_all_models(table(spark, x=[1.0, 3.0]), models).collect()
    actual = {
        (r.model, r.x): (r.leaf, pytest.approx(r.score), r.prediction) for r in scores
    }
    assert actual == {
        ("stump", 1.0): (2, 0.1, 0),
        ("stump", 3.0): (3, 0.9, 1),
        ("rising", 1.0): (None, 0.5, 0),
        ("rising", 3.0): (None, sigmoid(1.0), 1),
        ("falling", 1.0): (None, sigmoid(-1.5), 0),
        ("falling", 3.0): (None, sigmoid(-2.5), 0),
        ("level", 1.0): (None, sigmoid(-1.0), 0),
        ("level", 3.0): (None, sigmoid(-1.0), 0),
    }
    assert score_with_all_models(table(spark, x=[1.0]), {}).count() == 0


def test_deep_tree_can_be_scored_and_filtered(spark):
    internal_nodes = [2 ** (depth + 1) - 1 for depth in range(30)]
    splits = {
        node: Split("x", float(depth)) for depth, node in enumerate(internal_nodes)
    }
    nodes = [
        1,
        *(child for node in internal_nodes for child in (2 * node, 2 * node + 1)),
    ]
    tree = Tree(splits, dict.fromkeys(nodes, ClassCounts(1, 1)))
    scores = score_with_all_models(
        spark.range(40).selectExpr("double(id) AS x"), {"deep": tree}
    )
    assert scores.where(f"leaf = {2**31 - 1}").count() == 10


def test_zero_gain_split_has_zero_importance(spark):
    counts = {1: ClassCounts(70, 21), 2: ClassCounts(30, 9), 3: ClassCounts(40, 12)}
    nodes = node_table(spark, {"idle": Tree(STUMP.splits, counts), "stump": STUMP})
    assert rows(feature_importance(nodes, ["w", "x"])) == [
        ("idle", "w", 0, 0.0, 1),
        ("idle", "x", 1, 0.0, 2),
        ("stump", "w", 0, 0.0, 2),
        ("stump", "x", 1, 1.0, 1),
    ]


def test_model_set_save_load_round_trip(spark, output):
    scales = {"x": ScalingParams(0.1 + 0.2, 1 / 3)}
    models = {"stump": STUMP, "line": LogisticModel(-1 / 7, {"x": math.pi}, scales)}
    saved = ModelSet(FeaturePreprocessor({"x": 2.5}, scales), models)
    saved.save(output)
    assert ModelSet.load(spark, output.path) == saved
