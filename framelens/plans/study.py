"""End-to-end goal study: predict from one frame whether a team scores in the next ten seconds."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.functions.columns import case_when
from framelens.functions.labels import predicted_label, recode_labels
from framelens.models.explain import describe_nodes, feature_importance
from framelens.models.matrix import ModelMatrix
from framelens.models.saved import ModelSet, node_table
from framelens.models.scoring import score_with_all_models
from framelens.models.structures import BOTH_KINDS, LOGISTIC, TREE, Model, Tree
from framelens.models.validation import (
    TEST_FOLD,
    Trial,
    held_out_scores,
    model_comparison,
)
from framelens.operators import metrics
from framelens.operators.classes import class_balance
from framelens.operators.ranking import top_k
from framelens.operators.roc import roc_curve
from framelens.operators.sampling import stratified_sample
from framelens.plans.ingest import LINE_KEY, ingest_exports
from framelens.plans.matrix import prepare_matrix
from framelens.plans.profiles import write_outcome_profiles
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.plans.training import cross_validate
from framelens.runtime import materialize, run_parallel
from framelens.sources.results import ResultFolder
from framelens.telemetry import OUTCOMES

# Maximum node depth and number of features included in a tree explanation.
EXPLAINED_DEPTH = 3
TOP_FEATURES = 15


@dataclass(frozen=True)
class StudyResult:
    """The model matrix, the models fitted on its training split, and their stored summary."""

    matrix: ModelMatrix
    models: dict[str, Model]
    summary: DataFrame

    def scores(self) -> DataFrame:
        """Score all train and test rows of the matrix with each model."""
        return score_with_all_models(self.matrix.rows, self.models)


def run_goal_study(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    seed: int = DEFAULTS.seed,
    sample_size: int | None = None,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Run the whole study on a folder of CSV exports and return one summary row per model.

    Writes the typed frames and the quarantine under ``ingest``, the seven outcome profiles under
    ``profiles`` and the results of ``study_models`` under ``models``; a rerun overwrites them.
    If ``sample_size`` is set, the study runs on a stratified sample of that many frames.
    """
    settings = replace(settings, key=LINE_KEY, seed=seed)
    output = ResultFolder(spark, output_folder)
    frames = ingest_exports(input_folder, output.subfolder("ingest")).frames
    n_source = None
    if sample_size is not None:
        n_source = frames.count()
        sample_df = stratified_sample(
            frames, settings.key, settings.label, sample_size, seed
        )
        frames = materialize(sample_df, "sample")
    models_folder = output.subfolder("models")
    study_result, _ = run_parallel(
        spark,
        [
            partial(
                study_models, frames, models_folder, BOTH_KINDS, settings, n_source
            ),
            partial(
                write_outcome_profiles,
                frames,
                output.subfolder("profiles"),
                settings.key,
            ),
        ],
    )
    return study_result.summary


def study_models(
    frames: DataFrame,
    output: ResultFolder,
    kinds: Sequence[str] = BOTH_KINDS,
    settings: StudySettings = DEFAULTS,
    n_source: int | None = None,
) -> StudyResult:
    """Fit, test, cross-validate and explain the given model types using the same split and folds.

    The held-out scores are written first, and every metric is computed from that narrow table.
    Models fitted on the training split are saved with the results for use with ``ModelSet.load``.
    If ``frames`` is a sample, ``n_source`` is the pre-sampling row count to report in the summary.
    """
    matrix = prepare_matrix(
        frames, settings, split=True, folds=True, scales=LOGISTIC in kinds
    )
    models_by_trial = cross_validate(
        matrix, [TEST_FOLD, *settings.fold_numbers], kinds, settings
    )
    models = {kind: models_by_trial[Trial(kind, TEST_FOLD)] for kind in kinds}

    scored = output.write("held_out_scores", held_out_scores(matrix, models_by_trial))
    is_test = F.col("fold") == TEST_FOLD
    group_cols = ["model"]
    confusion_counts = metrics.confusion_counts(scored.where(is_test), group_cols)
    fold_accuracies = metrics.fold_accuracies(scored.where(~is_test), group_cols)
    results = {
        "summary": partial(
            _summarize_study, scored, n_source or matrix.n_rows, matrix.n_rows, settings
        ),
        "class_balance": class_balance(matrix.rows, "label", by=["split"]),
        "roc_curves": partial(roc_curve, scored.where(is_test), group_cols),
        "confusion_matrices": metrics.confusion_matrix(confusion_counts, group_cols),
        "class_reports": metrics.classification_report(
            confusion_counts, group_cols, OUTCOMES
        ),
        "fold_results": metrics.cv_error_rates(fold_accuracies, group_cols),
        **ModelSet(matrix.preparation, models).tables(output.spark),
    }
    if TREE in models:
        results |= explain_tree(output.spark, models[TREE], settings.features)
    return StudyResult(matrix, models, output.write_results(results)["summary"])


def explain_tree(
    spark: SparkSession, tree: Tree, features: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the decision rules of a fitted tree's top levels and its most important features."""
    nodes = node_table(spark, {TREE: tree})
    importances = feature_importance(nodes, features).select("feature", "importance")
    top_features = top_k(importances, "importance", tie_break="feature", k=TOP_FEATURES)
    return {
        "tree_top_nodes": describe_top_nodes(nodes),
        "tree_top_features": top_features.select("rank", "feature", "importance"),
    }


def describe_top_nodes(nodes: DataFrame) -> DataFrame:
    """Return the rule, row fraction, class balance and prediction of nodes in the top levels."""
    top_nodes = describe_nodes(nodes, EXPLAINED_DEPTH).drop("n_neg", "n_pos")
    return top_nodes.withColumn(
        "outcome", recode_labels(predicted_label("pos_share"), OUTCOMES)
    )


def _summarize_study(
    scored: DataFrame, n_source: int, n_rows: int, settings: StudySettings
) -> DataFrame:
    shared_params = {"class_weight": "balanced", "seed": settings.seed}
    params_by_kind = {
        kind: json.dumps(asdict(settings.of_model(kind)) | shared_params)
        for kind in BOTH_KINDS
    }
    n_frames = F.lit(n_rows).cast("bigint")
    return model_comparison(scored, settings.folds).select(
        "model",
        F.lit(settings.label).alias("target"),
        F.lit(len(settings.features)).alias("n_features"),
        F.lit(n_source).cast("bigint").alias("n_source"),
        n_frames.alias("n_frames"),
        (n_frames - F.col("n_test")).alias("n_train"),
        "n_test",
        "test_accuracy",
        "test_auc",
        "cv_mean_accuracy",
        "cv_std_accuracy",
        "cv_mean_error",
        case_when("model", params_by_kind).alias("parameters"),
    )
