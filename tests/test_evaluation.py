"""Tests for metrics and ROC curves against known values and exact results."""

import numpy as np
import pytest

from framelens.operators import metrics
from framelens.operators.stumps import find_best_stumps
from framelens.operators.thresholds import find_best_threshold, score_calibration
from framelens.queries import evaluation
from framelens.telemetry import OUTCOMES
from tests.support import assert_same_rows, rows, table, to_pandas

GROUP_KEYS = ["model"]


def make_scores_df(spark, labels, scores):
    scores_df = table(spark, model=["m"] * len(labels), label=labels, score=scores)
    return metrics.filter_valid_scores(scores_df)


def assert_close_to_exact_curves(approximate, exact):
    assert set(approximate.model) == set(exact.model)
    for model, curve in approximate.sort_values("fpr_pct").groupby("model"):
        ref = exact[exact.model == model].sort_values(["fp", "tp"])
        assert curve.fpr_pct.tolist() == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert (set(curve.n_neg), set(curve.n_pos)) == ({ref.fp.max()}, {ref.tp.max()})
        assert np.abs(curve.auc - np.trapezoid(ref.tpr, ref.fpr)).max() <= 0.001
        # The exact curve crosses each line fpr + tpr = c once; that point is nearest in both axes.
        nearest_tpr = np.interp(
            curve.fpr_pct / 100 + curve.tpr, ref.fpr + ref.tpr, ref.tpr
        )
        assert np.abs(curve.tpr - nearest_tpr).max() <= 0.001


def test_metrics_with_no_positive_predictions(spark):
    counts = metrics.confusion_counts(
        make_scores_df(spark, [0, 0, 1, 1], [0.1, 0.5, 0.2, 0.5]), GROUP_KEYS
    )
    assert [row[3] for row in rows(metrics.confusion_matrix(counts, GROUP_KEYS))] == [
        2,
        0,
        2,
        0,
    ]
    assert_same_rows(
        rows(metrics.classification_report(counts, GROUP_KEYS, OUTCOMES).drop("model")),
        [
            ("No Score", 0.5, 1.0, 2 / 3, 2),
            ("Score", 0.0, 0.0, 0.0, 2),
            ("accuracy", None, None, 0.5, 4),
            ("macro avg", 0.25, 0.5, 1 / 3, 4),
            ("weighted avg", 0.25, 0.5, 1 / 3, 4),
        ],
    )


def test_fold_statistics_use_population_stddev(spark):
    folds = table(spark, model=["m", "m"], accuracy=[0.8, 0.9])
    assert_same_rows(
        rows(metrics.cv_summary(folds, GROUP_KEYS)), [("m", 2, 0.85, 0.05)]
    )
    assert_same_rows(
        rows(metrics.cv_error_rates(folds, GROUP_KEYS)),
        [("m", 0.8, 0.2, 0.15, 0.05), ("m", 0.9, 0.1, 0.15, 0.05)],
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_roc_curves_are_close_to_exact(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_close_to_exact_curves(
        to_pandas(evaluation.approx_roc_curve(spark, folder)),
        to_pandas(evaluation.roc_curve(spark, folder)),
    )


def test_calibration_bins_are_right_closed_and_clamp_out_of_range_scores(spark):
    df = make_scores_df(spark, [0, 0, 1, 1, 0], [-1.0, 0.5, 0.5, 0.75, 1.25])
    assert_same_rows(
        rows(score_calibration(df, GROUP_KEYS, bins=2)),
        [("m", 0, 3, 1, 0.0, 1 / 3), ("m", 1, 2, 1, 1.0, 0.5)],
    )


def test_best_threshold_breaks_f1_ties_by_highest_threshold(spark, with_many_slices):
    df = make_scores_df(spark, [1, 0, 0, 1, 0], [0.9, 0.7, 0.6, 0.6, 0.1])
    assert_same_rows(
        rows(find_best_threshold(df, GROUP_KEYS)), [("m", 0.9, 1.0, 0.5, 2 / 3, 0.75)]
    )


def test_best_stump_breaks_ties_by_lowest_threshold(spark, with_many_slices):
    df = spark.range(200).selectExpr(
        "int(id % 2) AS label", "double(id DIV 2) AS x", "1D AS flat"
    )
    assert_same_rows(
        rows(find_best_stumps(df, ["x", "flat"], min_leaf=20)),
        [("x", 9.5, 0.0, 20, 10)],
    )
