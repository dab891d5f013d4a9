"""Model error analysis by distance to goal and by play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.labels import count_positives
from framelens.models.saved import ModelSet
from framelens.models.scoring import with_model_names
from framelens.operators.binning import equal_width_bins, fit_bins
from framelens.operators.metrics import (
    CONFUSION_CELLS,
    confusion_total,
    confusion_counts,
)
from framelens.plans.features import select_labelled_features, select_features
from framelens.plans.profiles import DISTANCE_BINS
from framelens.telemetry import FRAME_KEY, PLAY_KEY


def errors_by_goal_distance(scored: DataFrame, frames: DataFrame) -> DataFrame:
    """Compute confusion counts, error rate and mean score per model and distance-to-goal-A bin."""
    distance_col = "dist_to_goal_a"
    distances = select_features(frames, [distance_col], FRAME_KEY).where(
        F.isnotnull(distance_col)
    )
    bins = fit_bins(distances, {distance_col: DISTANCE_BINS})
    # Pre-aggregate per frame so that heavily duplicated frames do not skew the join.
    per_frame = confusion_counts(
        scored, [*FRAME_KEY, "model"], total_score=F.sum("score")
    )
    n = F.sum(confusion_total())
    return (
        per_frame.join(
            equal_width_bins(distances, bins, {"bin": distance_col}), list(FRAME_KEY)
        )
        .groupBy("model", "bin")
        .agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
            ((F.sum("fp") + F.sum("fn")) / n).alias("error"),
            (F.sum("total_score") / n).alias("mean_score"),
        )
    )


def goal_warnings_by_play(frames: DataFrame, models: ModelSet) -> DataFrame:
    """Evaluate each model at the play level rather than the frame level.

    A play ends in a goal if any of its frames is labelled 1, and the goal counts as foreseen if any
    frame is a true positive. The lead time is the time remaining at the earliest true positive.
    A false alarm is a play with a positive prediction but no goal.
    """
    play_frames = frames.where(F.isnotnull("play_id"))
    # Scoring imputes ``event_time``, so copy it first: lead times must use recorded values only.
    features = select_labelled_features(play_frames, keep=PLAY_KEY).withColumn(
        "lead", F.col("event_time")
    )
    is_true_positive = (F.col("label") == 1) & (F.col("prediction") == 1)
    plays = (
        models.score(features)
        .groupBy("model_no", *PLAY_KEY)
        .agg(
            (count_positives("label") > 0).alias("has_goal"),
            (count_positives("prediction") > 0).alias("has_alarm"),
            F.some(is_true_positive).alias("is_foreseen"),
            F.max(F.when(is_true_positive, F.col("lead"))).alias("lead"),
        )
    )
    per_model = with_model_names(plays, models.models).groupBy("model")
    return per_model.agg(
        F.count("*").alias("n_plays"),
        F.count_if("has_goal").alias("n_goals"),
        F.count_if("is_foreseen").alias("n_foreseen"),
        F.avg("lead").alias("mean_lead_seconds"),
        F.count_if(F.col("has_alarm") & ~F.col("has_goal")).alias("n_false_alarms"),
    )
