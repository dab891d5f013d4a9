"""Queries for feature engineering, summary statistics, imputation, scaling and export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.models.saved import save_preparation
from framelens.operators import preparation
from framelens.operators.classes import filter_class
from framelens.operators.drift import compare_distributions
from framelens.operators.preparation import (
    FeaturePreprocessor,
    assemble_features,
    fit_medians,
    fit_moments,
)
from framelens.operators.summaries import approx_medians, summarize_columns
from framelens.plans import features
from framelens.plans.feature_table import FeatureTable
from framelens.plans.features import (
    DERIVED_FEATURES,
    FEATURES,
    select_labelled_features,
    select_features,
)
from framelens.plans.profiles import outcome_name
from framelens.runtime import create_local_df, run_parallel
from framelens.sources.results import FORMATS, ResultFolder
from framelens.sources.tables import read_table
from framelens.telemetry import BALL_POSITION, FRAME_KEY, MEASUREMENTS, OUTCOMES


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine geometric features for each frame.

    These are ball speed, ball distance to each goal, and each team's mean boost, mean field depth
    and minimum distance to the ball. Team aggregates ignore missing players.
    """
    return features.engineer_features(read_table(spark, data_dir, "frames"), FRAME_KEY)


def player_ball_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player-to-ball distances per frame and flag each team's nearest player.

    Missing players have a null distance and are never flagged. Ties go to the lower player number.
    """
    return features.player_ball_distances(read_table(spark, data_dir, "frames"))


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's shape and each measurement's missing count, range and mean.

    Returns one row per measurement over all frames, as a sanity check on a newly loaded archive.
    """
    frames = read_table(spark, data_dir, "frames")
    n_cols = F.lit(len(frames.columns)).alias("n_cols")
    return summarize_columns(frames, MEASUREMENTS).select(
        "column_name", "n_rows", n_cols, "n_missing", "min_value", "max_value", "mean"
    )


def feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each feature's exact median and its post-imputation mean and scale.

    Reload them with ``models.saved.load_preparation``. Fails if a feature is entirely missing.
    """
    features_df = select_features(read_table(spark, data_dir, "frames"))
    medians, moments = run_parallel(
        spark,
        [
            partial(fit_medians, features_df, FEATURES),
            partial(fit_moments, features_df, FEATURES),
        ],
    )
    preprocessor = FeaturePreprocessor.of(medians, moments)
    save_preparation(preprocessor, ResultFolder.at(spark, output_dir, "statistics"))
    return create_local_df(
        spark,
        [
            (
                name,
                i,
                moments[name].n_missing,
                medians[name],
                *preprocessor.scales[name],
            )
            for i, name in enumerate(FEATURES)
        ],
        "feature string, feature_no int, n_missing bigint, "
        "median double, mean double, scale double",
    )


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians for imputing all features in a single pass.

    The rank error is at most 0.1%. Exact medians require two or more passes.
    """
    features_df = select_features(read_table(spark, data_dir, "frames"))
    return approx_medians(features_df, FEATURES).withColumnRenamed(
        "column_name", "feature"
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame's model features with missing values imputed using exact medians.

    Features are derived before imputation, so a missing player does not bias team aggregates
    towards the median. Fails if a feature is entirely missing.
    """
    features_df = select_features(read_table(spark, data_dir, "frames"), keep=FRAME_KEY)
    return preparation.median_impute(features_df, FEATURES)


def standard_scale_new_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an imputed, standardised feature vector for each frame in the feed.

    The preprocessor is fitted on the archive only. Redelivered frames are deduplicated, and
    ``n_filled`` is the number of imputed values in each vector.
    """
    preprocessor = FeaturePreprocessor.fit(
        select_features(read_table(spark, data_dir, "frames")), FEATURES
    )
    n_filled = sum(F.isnull(name).cast("int") for name in FEATURES)
    return (
        select_features(read_table(spark, data_dir, "frame_feed"), keep=FRAME_KEY)
        .distinct()
        .withColumn("n_filled", n_filled)
        .transform(preprocessor.apply)
        .transform(assemble_features, FEATURES, "features")
        .select("frame_id", "features", "n_filled")
    )


def outcome_class_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ball state partitioned by outcome and read back the scoring frames.

    Goals are rare, so partition pruning lets queries on scoring frames skip most of the data.
    """
    frames = read_table(spark, data_dir, "frames")
    ball_df = select_labelled_features(
        frames, [*BALL_POSITION, "ball_speed"], ["frame_id", "match_id"]
    )
    outcome_df = ball_df.select("*", outcome_name()).drop("label")
    output = ResultFolder.at(spark, output_dir, "outcome-extract")
    stored_df = output.write("ball_state", outcome_df, partition_by=["outcome"])
    return filter_class(stored_df, "outcome", OUTCOMES[1])


def feature_table_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the derived features to Parquet and CSV, then read back and summarise each export.

    Returns one row per format and feature. Summaries match if nulls and precision are preserved.
    """
    features_df = engineer_features(spark, data_dir)
    output = ResultFolder.at(spark, output_dir, "feature-export")

    def export(file_format: str) -> DataFrame:
        stored_df = output.write(f"features.{file_format}", features_df, file_format)
        summary = summarize_columns(stored_df, list(DERIVED_FEATURES))
        return summary.select(F.lit(file_format).alias("format"), "*")

    summaries = run_parallel(
        spark, [partial(export, file_format) for file_format in FORMATS]
    )
    return reduce(DataFrame.union, summaries).withColumnRenamed(
        "column_name", "feature"
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-feature drift between the archive and the frame feed.

    Compares missing rates, means and distributions (by the maximum distance between them).
    The feed is deduplicated by frame key first.
    """
    feed_df = select_features(read_table(spark, data_dir, "frame_feed"), keep=FRAME_KEY)
    archive_df = select_features(read_table(spark, data_dir, "frames"))
    datasets = {"archive": archive_df, "feed": feed_df.dropDuplicates(list(FRAME_KEY))}
    return compare_distributions(datasets, FEATURES)


def feature_table_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each day's new frames and verdicts into the stored feature table.

    Returns one row per archive or feed frame, labelled by its highest verdict revision. Reruns
    with the same ``output_dir`` merge only new or changed days.
    """
    output = ResultFolder.at(spark, output_dir, "feature-upsert")
    table = FeatureTable(spark, output.path_of("feature_table"))
    table.start_from(read_table(spark, data_dir, "frames"))
    table.catch_up(
        read_table(spark, data_dir, "frame_feed"),
        read_table(spark, data_dir, "outcome_feed"),
    )
    return table.read()
