"""Retrain on the label-corrected archive and publish the model that does best on new frames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.labels import is_binary
from framelens.models.registry import ModelRegistry
from framelens.models.saved import ModelSet
from framelens.operators.classes import class_counts
from framelens.operators.roc import evaluate
from framelens.plans.features import select_labelled_features
from framelens.plans.matrix import prepare_matrix
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.plans.training import fit_models
from framelens.runtime import create_local_df, scratch_tables
from framelens.sources.results import ResultFolder
from framelens.telemetry import MEASUREMENTS

NEW, SAVED = "new", "saved"

_COMPARISON_SCHEMA = (
    "origin string, model string, n_train bigint, n_pos bigint, n_neg bigint, tp bigint, "
    "fp bigint, auc double, is_published boolean"
)


def refresh_models(
    archive: DataFrame,
    frame_feed: DataFrame,
    outcome_feed: DataFrame,
    saved_models: ModelSet,
    output: ResultFolder,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Fit both model types, compare them with ``saved_models`` and publish the best by AUC.

    A frame's latest revision in ``outcome_feed`` overrides its archived label, even if the new
    label is null. Frames in ``frame_feed`` form the holdout set, and the remaining archived frames
    form the training set. Ties are broken in favour of saved models, then by model name.

    Writes ``new_models``, ``trial_scores``, the returned ``comparison``, and the ``ModelRegistry``
    in ``published``. Raises ``ValueError`` without writing output if either set is missing a class.
    """
    label = settings.label
    with scratch_tables(output.spark, "refresh") as write_temp:
        latest_label = F.max_by(label, "revision").alias("verdict")
        corrections = write_temp(
            outcome_feed.groupBy("frame_id").agg(
                latest_label, F.lit(True).alias("judged")
            )
        )
        feed_df = frame_feed.select("frame_id", *MEASUREMENTS).dropDuplicates(
            ["frame_id"]
        )
        archived_labels = archive.select("frame_id", label)
        holdout_df = _apply_label_corrections(
            feed_df.join(archived_labels, "frame_id", "left"), corrections, label
        )
        holdout_df = write_temp(
            select_labelled_features(holdout_df, keep=["frame_id"], label=label)
        )
        _require_both_classes(holdout_df, "label", "trial")

        archive_only_df = archive.join(feed_df.select("frame_id"), "frame_id", "anti")
        train_df = write_temp(
            _apply_label_corrections(archive_only_df, corrections, label)
        )
        _require_both_classes(train_df, label, "training")
        matrix = prepare_matrix(train_df, settings, scales=True)
        candidates = {
            NEW: ModelSet(matrix.preparation, fit_models(matrix, settings=settings))
        }
        candidates[NEW].save(output.subfolder("new_models"))
        candidates[SAVED] = saved_models
        scores = output.write(
            "trial_scores", _score_candidate_models(holdout_df, candidates)
        )

    results = evaluate(scores, ["origin", "model"]).collect()
    best = min(results, key=lambda row: (-row.auc, row.origin != SAVED, row.model))
    best_model_set = candidates[best.origin]
    champion = ModelSet(
        best_model_set.preparation, {best.model: best_model_set.models[best.model]}
    )
    ModelRegistry(output.subfolder("published")).publish(champion)
    n_train = {NEW: matrix.n_rows, SAVED: None}
    comparison_rows = [
        (
            r.origin,
            r.model,
            n_train[r.origin],
            r.n_pos,
            r.n_neg,
            r.tp,
            r.fp,
            r.auc,
            r is best,
        )
        for r in results
    ]
    return output.write(
        "comparison", create_local_df(output.spark, comparison_rows, _COMPARISON_SCHEMA)
    )


def _apply_label_corrections(
    frames: DataFrame, corrections: DataFrame, label: str
) -> DataFrame:
    """Apply label corrections and keep the frames whose resulting label is 0 or 1."""
    corrected_label = F.when(F.col("judged"), F.col("verdict")).otherwise(F.col(label))
    joined_df = frames.join(corrections, "frame_id", "left")
    return joined_df.select(
        "frame_id", *MEASUREMENTS, corrected_label.alias(label)
    ).where(is_binary(label))


def _require_both_classes(frames: DataFrame, label: str, dataset_name: str) -> None:
    if len(class_counts(frames, label)) < 2:
        raise ValueError(
            f"cannot refresh the models: the {dataset_name} frames lack a class"
        )


def _score_candidate_models(
    holdout_df: DataFrame, candidates: dict[str, ModelSet]
) -> DataFrame:
    columns = ["model", "frame_id", "label", "score", "prediction"]
    score_dfs = [
        model_set.score(holdout_df).select(F.lit(origin).alias("origin"), *columns)
        for origin, model_set in candidates.items()
    ]
    return reduce(DataFrame.union, score_dfs)
