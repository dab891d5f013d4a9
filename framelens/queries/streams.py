"""Streaming queries that process all available feed data and return the stored results.

Reruns with the same ``output_dir`` are incremental and process only newly added files.
"""

from pyspark.sql import DataFrame, SparkSession

from framelens.models.saved import ModelSet
from framelens.sources.results import ResultFolder
from framelens.streaming.feeds import read_frame_stream, read_verdict_stream
from framelens.streaming.frames import MatchMinutesJob, frame_features, goal_scores
from framelens.streaming.verdicts import ClassDistributionJob, ConfusionMatricesJob


def stream_frame_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the nine derived features for each incoming frame and write them exactly once."""
    output = ResultFolder.at(spark, output_dir, "frame-features")
    return frame_features(read_frame_stream(spark, data_dir), output).catch_up()


def stream_goal_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict team A's scoring probability for each incoming frame with every saved model.

    Returns one row per model and distinct frame, scored as in ``tree_score`` and ``logistic_score``.
    """
    output = ResultFolder.at(spark, output_dir, "goal-scores")
    models = ModelSet.load(spark, data_dir)
    return goal_scores(read_frame_stream(spark, data_dir), models, output).catch_up()


def stream_match_minutes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate ball speed, boost and goal threat by minute for each live match.

    Returns one row per match and UTC minute. Late frames update their minute; duplicates are ignored.
    """
    output = ResultFolder.at(spark, output_dir, "match-minutes")
    return MatchMinutesJob(read_frame_stream(spark, data_dir), output).catch_up()


def stream_class_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update both teams' class distributions as new and corrected verdicts arrive.

    Each frame is counted once at its highest revision, so a correction retracts the earlier count.
    """
    output = ResultFolder.at(spark, output_dir, "class-distribution")
    return ClassDistributionJob(read_verdict_stream(spark, data_dir), output).catch_up()


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each saved model's confusion matrix as frames and verdicts arrive in either order.

    Returns four cells per model. A frame counts only while its latest team A verdict is 0 or 1.
    """
    output = ResultFolder.at(spark, output_dir, "confusion-matrices")
    frames = read_frame_stream(spark, data_dir)
    verdicts = read_verdict_stream(spark, data_dir)
    return ConfusionMatricesJob(
        frames, verdicts, ModelSet.load(spark, data_dir), output
    ).catch_up()
