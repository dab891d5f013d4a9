"""Queries that fit, validate and tune the decision tree and logistic regression models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.models.explain import describe_nodes
from framelens.models.saved import ModelSet, node_table
from framelens.models.scoring import score_with_all_models
from framelens.models.structures import LOGISTIC, TREE
from framelens.models.validation import held_out_scores
from framelens.operators.metrics import (
    confusion_accuracy,
    confusion_total,
    confusion_counts,
)
from framelens.operators.roc import evaluate
from framelens.plans import learning_curve as curves
from framelens.plans import training
from framelens.plans.features import FEATURES
from framelens.plans.forecast import forecast_goals, train_team_models
from framelens.plans.matrix import prepare_matrix, write_model_matrix
from framelens.plans.refresh import refresh_models
from framelens.plans.settings import DEFAULTS
from framelens.plans.study import explain_tree, study_models
from framelens.runtime import create_local_df
from framelens.sources.results import ResultFolder
from framelens.sources.tables import read_table

SEARCHED_DEPTHS = (2, 4, 6, 8, 10)
PENALTY_EXPONENTS = (-3, -2, -1, 0)
TRAIN_PERCENTAGES = (7, 25, 50, 100)


def model_matrix_prepare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build imputed, standardised train and test matrices from the archive.

    Returns one row per labelled frame, with ``features`` for trees and ``scaled`` for linear models.
    Medians are fitted on all labelled frames; means and scales on the training set only.
    """
    output = ResultFolder.at(spark, output_dir, "model-matrix")
    return write_model_matrix(read_table(spark, data_dir, "frames"), output)


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted Gini decision tree on the full archive and return its nodes.

    The tree has a maximum depth of eight and at least 20 frames per leaf. Node n has children
    2n and 2n + 1. ``score`` is the node's positive fraction under balanced class weights.
    """
    fitted = training.fit_on_full_dataset(read_table(spark, data_dir, "frames"), TREE)
    return describe_nodes(
        node_table(spark, fitted.models), DEFAULTS.tree.max_depth
    ).select(
        "node",
        "feature",
        "threshold",
        "n_neg",
        "n_pos",
        F.col("pos_share").alias("score"),
    )


def top_feature_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 15 features of a tree fitted on the full archive and save them with its nodes.

    A feature's importance is its fraction of the tree's total decrease in Gini impurity.
    """
    fitted = training.fit_on_full_dataset(read_table(spark, data_dir, "frames"), TREE)
    results = explain_tree(spark, fitted.models[TREE], FEATURES)
    results["tree_nodes"] = node_table(spark, fitted.models)
    output = ResultFolder.at(spark, output_dir, "importances")
    return output.write_results(results)["tree_top_features"]


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted, L2-regularised logistic regression on the full archive.

    Returns the coefficients, whose magnitudes are comparable because features are standardised.
    ``objective`` is the minimised value of the objective function.
    """
    matrix = prepare_matrix(read_table(spark, data_dir, "frames"), scales=True)
    [(model, objective)] = training.fit_penalty_path(matrix, [DEFAULTS.logistic.c])
    return create_local_df(
        spark,
        [
            (term, value, matrix.n_rows, objective)
            for term, value in model.terms.items()
        ],
        "term string, coefficient double, n_frames bigint, objective double",
    )


def logistic_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 regularisation path of the logistic regression coefficients.

    Fits one model per C from 0.001 to 1. Coefficients that do not stabilise indicate nearly
    collinear features.
    """
    matrix = prepare_matrix(read_table(spark, data_dir, "frames"), scales=True)
    penalty_path = training.fit_penalty_path(
        matrix, [10.0**exponent for exponent in PENALTY_EXPONENTS]
    )
    return create_local_df(
        spark,
        [
            (exponent, term, value, objective)
            for exponent, (model, objective) in zip(
                PENALTY_EXPONENTS, penalty_path, strict=True
            )
            for term, value in model.terms.items()
        ],
        "log10_c int, term string, coefficient double, objective double",
    )


def tree_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a decision tree on the training set and save its evaluation results.

    Returns train and test scores. See ``plans.study.study_models`` for the saved outputs.
    """
    output = ResultFolder.at(spark, output_dir, "tree-study")
    study = study_models(read_table(spark, data_dir, "frames"), output, [TREE])
    return study.scores().select(
        "frame_id", "label", "split", "leaf", "score", "prediction"
    )


def logistic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression on the training set and save its evaluation results.

    Returns train and test scores. See ``plans.study.study_models`` for the saved outputs.
    """
    output = ResultFolder.at(spark, output_dir, "logistic-study")
    study = study_models(read_table(spark, data_dir, "frames"), output, [LOGISTIC])
    return study.scores().select("frame_id", "label", "split", "score", "prediction")


def study_without_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score both models without the time-remaining feature or test set leakage.

    Time remaining is unknown during a play, so the scores reflect achievable live performance.
    """
    live_features = [name for name in FEATURES if name != "event_time"]
    settings = replace(DEFAULTS, features=live_features, fill_from_train=True)
    frames = read_table(spark, data_dir, "frames")
    matrix = prepare_matrix(frames, settings, split=True, scales=True)
    train_matrix = replace(matrix, rows=matrix.rows.where(F.col("split") == "train"))
    scores = score_with_all_models(
        matrix.rows, training.fit_models(train_matrix, settings=settings)
    )
    return scores.select("model", "frame_id", "label", "split", "score", "prediction")


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' held-out accuracy and recall on five shared stratified folds.

    Models are refitted per fold. Consistent metrics show that results are not specific to one split.
    """
    frames = read_table(spark, data_dir, "frames")
    matrix = prepare_matrix(frames, split=True, folds=True, scales=True)
    scores = held_out_scores(
        matrix, training.cross_validate(matrix, DEFAULTS.fold_numbers)
    )
    n_test = confusion_total()
    n_test_pos = F.col("tp") + F.col("fn")
    return confusion_counts(scores, ["model", "fold"]).select(
        "model",
        "fold",
        (matrix.n_rows - n_test).alias("n_train"),
        n_test.alias("n_test"),
        n_test_pos.alias("n_test_pos"),
        confusion_accuracy().alias("accuracy"),
        F.try_divide("tp", n_test_pos).alias("recall"),
    )


def cross_validate_by_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' accuracy and AUC using five-fold cross-validation grouped by play.

    The drop relative to ``cross_validate_models`` reflects leakage between neighbouring frames.
    """
    scores = training.cross_validate_by_play(read_table(spark, data_dir, "frames"))
    results = evaluate(scores, ["model", "fold"])
    return results.select("model", "fold", "n_pos", "n_neg", "accuracy", "auc")


def tree_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated AUC and accuracy for five maximum tree depths and flag the best.

    All depths use the same five folds. Ties go to the smaller depth.
    """
    return training.search_tree_depth(
        read_table(spark, data_dir, "frames"), SEARCHED_DEPTHS
    )


def both_teams_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a logistic model for each team, then reload both to score new frames.

    Returns one row per distinct feed frame. The two scores are independent and need not sum to 1.
    """
    output = ResultFolder.at(spark, output_dir, "forecast")
    models_folder = output.subfolder("models")
    train_team_models(read_table(spark, data_dir, "frames"), models_folder)
    forecasts = forecast_goals(read_table(spark, data_dir, "frame_feed"), models_folder)
    return output.write("forecasts", forecasts)


def learning_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both models on increasing fractions of the training set to measure the effect of sampling.

    Returns one row per model and fraction, all using the same test set. Every fit's scores are saved.
    """
    output = ResultFolder.at(spark, output_dir, "learning-curve")
    return curves.learning_curve(
        read_table(spark, data_dir, "frames"), TRAIN_PERCENTAGES, output
    )


def model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain both models, compare them with the saved models on new frames, and publish the best.

    Returns one row per model. Later runs can load the best via a ``ModelRegistry`` on ``published``.
    """
    table_names = ("frames", "frame_feed", "outcome_feed")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    output = ResultFolder.at(spark, output_dir, "model-refresh")
    return refresh_models(*tables, ModelSet.load(spark, data_dir), output)
