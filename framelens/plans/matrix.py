"""Build the model matrix from frames: imputation, train/test split and standardisation."""

from functools import partial

from pyspark.sql import Column, DataFrame

from framelens.models.matrix import ModelMatrix
from framelens.models.saved import save_preparation
from framelens.operators.classes import class_balance
from framelens.operators.preparation import (
    Moments,
    FeaturePreprocessor,
    assemble_features,
    fill_missing,
    fit_medians,
    fit_moments,
    standard_scale,
)
from framelens.operators.sampling import StratifiedSampler
from framelens.plans.features import select_labelled_features
from framelens.plans.settings import DEFAULTS, StudySettings
from framelens.runtime import once, run_parallel
from framelens.sources.results import ResultFolder


def prepare_matrix(
    frames: DataFrame,
    settings: StudySettings = DEFAULTS,
    *,
    split: bool = False,
    folds: bool = False,
    scales: bool = False,
) -> ModelMatrix:
    """Derive the features and impute missing values with medians.

    ``split`` and ``folds`` add the ``split`` and ``fold`` columns. ``scales`` also fits the
    standardisation parameters, using only the training rows if there is a split. Each option adds
    a pass over the data; the passes run concurrently.
    """
    features_df = select_labelled_features(
        frames, settings.features, settings.key, settings.label
    )
    labels_df = select_labelled_features(frames, [], settings.key, settings.label)
    get_sampler = once(
        partial(StratifiedSampler.of, labels_df, settings.key, "label", settings.seed)
    )

    @once
    def build_split_column() -> dict[str, Column]:
        return {"split": get_sampler().split(settings.test_share)} if split else {}

    def build_fold_column() -> dict[str, Column]:
        return {"fold": get_sampler().folds(settings.folds)} if folds else {}

    def get_train_df() -> DataFrame:
        return (
            features_df.where(build_split_column()["split"] == "train")
            if split
            else features_df
        )

    def compute_medians() -> dict[str, float]:
        return fit_medians(
            get_train_df() if settings.fill_from_train else features_df,
            settings.features,
        )

    def compute_moments() -> dict[str, Moments]:
        return fit_moments(get_train_df(), settings.features) if scales else {}

    medians, moments, split_column, fold_column, sampler = run_parallel(
        frames.sparkSession,
        [
            compute_medians,
            compute_moments,
            build_split_column,
            build_fold_column,
            get_sampler,
        ],
    )
    return ModelMatrix(
        fill_missing(features_df, medians).withColumns(split_column | fold_column),
        settings.key,
        sampler.size,
        (
            FeaturePreprocessor.of(medians, moments)
            if scales
            else FeaturePreprocessor(medians, scales={})
        ),
    )


def write_model_matrix(
    frames: DataFrame, output: ResultFolder, settings: StudySettings = DEFAULTS
) -> DataFrame:
    """Write the train and test matrices with their preprocessing parameters and class balance.

    Returns the stored rows: key, ``label``, ``split`` and the arrays ``features`` and ``scaled``.
    """
    matrix = prepare_matrix(frames, settings, split=True, scales=True)
    assembled_df = (
        matrix.rows.transform(assemble_features, matrix.features, "features")
        .transform(standard_scale, matrix.preparation.scales)
        .transform(assemble_features, matrix.features, "scaled")
        .select(*matrix.key, "label", "split", "features", "scaled")
    )
    stored_df = output.write("model_matrix", assembled_df, partition_by=["split"])
    output.write("class_balance", class_balance(stored_df, "label", by=["split"]))
    save_preparation(matrix.preparation, output)
    return stored_df
