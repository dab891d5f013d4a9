"""Learning curves: model performance on increasingly large samples of one training set."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.labels import is_binary, percentage
from framelens.models.saved import ModelSet
from framelens.models.validation import run_fits
from framelens.operators.roc import evaluate
from framelens.operators.sampling import (
    StratifiedSampler,
    allocate_largest_remainder,
    stratified_split,
)
from framelens.plans.features import select_labelled_features
from framelens.plans.matrix import prepare_matrix
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.plans.training import fit_models
from framelens.runtime import run_parallel
from framelens.sources.results import ResultFolder


def learning_curve(
    frames: DataFrame,
    percentages: Sequence[int],
    output: ResultFolder,
    settings: StudySettings = DEFAULTS,
) -> DataFrame:
    """Fit both models on a stratified sample per percentage and evaluate on a shared test set.

    Imputation medians and scaling parameters are fitted separately for each sample. Writes
    ``scores``, which covers each model's training sample and the test set, and the returned
    ``summary``. Raises ``ValueError`` if a sample is missing a class.
    """
    key = settings.key
    label = settings.label
    seed = settings.seed
    split_df = stratified_split(
        frames.where(is_binary(label)), key, label, settings.test_share, seed
    )
    is_train = F.col("split") == "train"
    train = StratifiedSampler.of(split_df.where(is_train), key, label, seed)
    conditions = run_parallel(
        output.spark, [partial(_sample_condition, train, pct) for pct in percentages]
    )
    prepare = partial(prepare_matrix, settings=settings, scales=True)
    matrices = run_parallel(
        output.spark, [partial(prepare, train.rows.where(c)) for c in conditions]
    )
    largest_matrix = max(matrices, key=lambda matrix: matrix.n_rows)
    fitted_models = run_fits(
        largest_matrix, [partial(fit_models, m, settings=settings) for m in matrices]
    )

    score_dfs = []
    for pct, is_sampled, matrix, models in zip(
        percentages, conditions, matrices, fitted_models, strict=True
    ):
        eval_df = split_df.where(~is_train | is_sampled)
        features_df = select_labelled_features(
            eval_df, settings.features, [*key, "split"], label
        )
        scored_df = (
            ModelSet(matrix.preparation, models)
            .score(features_df)
            .withColumn("pct", F.lit(pct))
        )
        score_dfs.append(
            scored_df.select(
                "model", "pct", "split", *key, "label", "score", "prediction"
            )
        )
    stored_df = output.write("scores", reduce(DataFrame.union, score_dfs))
    return output.write("summary", _summarize_learning_curve(stored_df, frames.count()))


def _sample_condition(train: StratifiedSampler, pct: int) -> Column:
    sample_size = -(-pct * train.size // 100)
    if (
        sum(map(bool, allocate_largest_remainder(train.counts, sample_size).values()))
        < 2
    ):
        raise ValueError(f"a draw of {pct}% of {train.size} train frames lacks a class")
    return train.sample(sample_size) if sample_size < train.size else F.lit(True)


def _summarize_learning_curve(scores: DataFrame, n_source: int) -> DataFrame:
    def get_metric(split: str, metric: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(metric)))

    n_train, n_test = (
        get_metric(split, "n_neg") + get_metric(split, "n_pos")
        for split in ("train", "test")
    )
    metrics_df = evaluate(scores, ["model", "pct", "split"])
    return metrics_df.groupBy("model", "pct").agg(
        F.lit(n_source).cast("bigint").alias("n_source"),
        n_train.alias("n_train"),
        get_metric("train", "n_neg").alias("n_train_neg"),
        get_metric("train", "n_pos").alias("n_train_pos"),
        percentage(get_metric("train", "n_pos"), n_train).alias("train_pos_pct"),
        n_test.alias("n_test"),
        get_metric("train", "auc").alias("train_auc"),
        get_metric("test", "auc").alias("test_auc"),
        get_metric("test", "accuracy").alias("test_accuracy"),
    )
