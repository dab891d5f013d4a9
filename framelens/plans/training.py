"""Fit, cross-validate and tune decision tree and logistic regression models on a model matrix."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import case_when
from framelens.models.logistic import logistic_learner
from framelens.models.matrix import ModelMatrix
from framelens.models.saved import ModelSet
from framelens.models.structures import BOTH_KINDS, LOGISTIC, TREE, LogisticModel, Model
from framelens.models.tree import tree_learner
from framelens.models.validation import Trial, held_out_scores, is_held_out, run_fits
from framelens.operators.metrics import cv_summary
from framelens.operators.ranking import sort_results
from framelens.operators.roc import evaluate
from framelens.operators.sampling import assign_group_folds
from framelens.plans.matrix import prepare_matrix
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.telemetry import FRAME_KEY, PLAY_KEY

_LEARNERS = {TREE: tree_learner, LOGISTIC: logistic_learner}


def fit_models(
    matrix: ModelMatrix,
    kinds: Sequence[str] = BOTH_KINDS,
    settings: StudySettings = DEFAULTS,
) -> dict[str, Model]:
    """Fit each model type on all rows of the matrix."""

    def fit(kind: str) -> Model:
        with _LEARNERS[kind](matrix, settings.seed) as learner:
            return learner.fit(settings.of_model(kind))

    return dict(
        zip(
            kinds, run_fits(matrix, [partial(fit, kind) for kind in kinds]), strict=True
        )
    )


def fit_on_full_dataset(
    frames: DataFrame, kind: str, settings: StudySettings = DEFAULTS
) -> ModelSet:
    """Fit one model type on all labelled frames and bundle it with its preprocessor for saving."""
    matrix = prepare_matrix(frames, settings, scales=kind == LOGISTIC)
    return ModelSet(matrix.preparation, fit_models(matrix, [kind], settings))


def cross_validate(
    matrix: ModelMatrix,
    folds: Sequence[int],
    kinds: Sequence[str] = BOTH_KINDS,
    settings: StudySettings = DEFAULTS,
) -> dict[Trial, Model]:
    """Fit each model type once per fold, holding that fold out.

    Fits of the same type share one cached dataset, and tree fits also share their passes over it.
    """
    train_conditions = [~is_held_out(fold) for fold in folds]

    def fit_per_fold(kind: str) -> list[Model]:
        with _LEARNERS[kind](matrix, settings.seed) as learner:
            if kind == TREE:
                return learner.fit_each(train_conditions, settings.tree)
            fit_fns = [learner.where(condition).fit for condition in train_conditions]
            return run_fits(
                matrix, [partial(fit, settings.of_model(kind)) for fit in fit_fns]
            )

    fitted_models = run_fits(matrix, [partial(fit_per_fold, kind) for kind in kinds])
    return {
        Trial(kind, fold): model
        for kind, models in zip(kinds, fitted_models, strict=True)
        for fold, model in zip(folds, models, strict=True)
    }


def cross_validate_by_play(
    frames: DataFrame, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Return both models' ``held_out_scores`` from k-fold cross-validation grouped by play.

    Consecutive frames are nearly identical, so assigning folds per frame leaks training data into
    the held-out fold. A frame with a null ``play_id`` forms its own group.
    """
    matrix = prepare_matrix(
        frames, replace(settings, key=(*FRAME_KEY, *PLAY_KEY)), scales=True
    )
    group_key = [*PLAY_KEY, F.when(F.isnull("play_id"), F.col("frame_id"))]
    matrix = replace(
        matrix,
        rows=assign_group_folds(matrix.rows, group_key, settings.folds, settings.seed),
    )
    return held_out_scores(
        matrix, cross_validate(matrix, settings.fold_numbers, settings=settings)
    )


def fit_penalty_path(
    matrix: ModelMatrix, c_values: Sequence[float], settings: StudySettings = DEFAULTS
) -> list[tuple[LogisticModel, float]]:
    """Fit the regularisation path on all rows, returning (model, objective) for each ``c``."""
    with logistic_learner(matrix, settings.seed) as learner:
        fit_fns = [
            partial(learner.minimise, replace(settings.logistic, c=c)) for c in c_values
        ]
        return run_fits(matrix, fit_fns)


def search_tree_depth(
    frames: DataFrame, depths: Sequence[int], settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Cross-validate the tree at each maximum depth and flag the one with the best mean AUC.

    A greedy tree contains every shallower one, so each fold is fitted once and then pruned.
    """
    matrix = prepare_matrix(frames, settings, folds=True)
    max_depth_settings = replace(
        settings, tree=replace(settings.tree, max_depth=max(depths))
    )
    unpruned_trees = cross_validate(
        matrix, settings.fold_numbers, [TREE], max_depth_settings
    )

    depth_by_model = {f"depth {depth}": depth for depth in depths}
    max_leaves_by_model = {}
    models_by_trial = {}
    for name, depth in depth_by_model.items():
        pruned_trees = {
            Trial(name, trial.fold): tree.pruned(depth)
            for trial, tree in unpruned_trees.items()
        }
        max_leaves_by_model[name] = max(
            len(tree.leaves) for tree in pruned_trees.values()
        )
        models_by_trial |= pruned_trees

    summary = cv_summary(
        evaluate(held_out_scores(matrix, models_by_trial), ["model", "fold"]),
        ["model"],
        max_depth=case_when("model", depth_by_model),
        n_frames=F.sum(F.col("n_pos") + F.col("n_neg")),
        mean_auc=F.avg("auc"),
        std_auc=F.stddev_pop("auc"),
        max_leaves=case_when("model", max_leaves_by_model),
    )
    is_best = (F.col("rank") == 1).alias("is_best")
    return sort_results(summary, "mean_auc", tie_break="max_depth").select(
        "max_depth",
        "n_frames",
        "mean_auc",
        "std_auc",
        "mean_accuracy",
        "max_leaves",
        is_best,
    )
