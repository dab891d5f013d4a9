"""Outcome profiles: how frames shortly before a goal differ from all others.

Each profile aggregates raw frames into the data for one chart.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from framelens.functions.labels import is_binary, positive_pct, recode_labels
from framelens.operators import classes
from framelens.operators.binning import rate_by_bin, rates_by_shared_bin
from framelens.operators.boxes import QUARTILES, BoxPlots
from framelens.operators.density import class_density
from framelens.operators.hexagons import hexbin_counts
from framelens.operators.reshape import restore_series_names, stack_pairs
from framelens.operators.summaries import column_mean
from framelens.plans.features import select_labelled_features, select_features
from framelens.runtime import once
from framelens.sources.results import ResultFolder
from framelens.telemetry import (
    BOTH_LABELS,
    FRAME_KEY,
    LABEL_A,
    LABEL_B,
    LABELS,
    MEASUREMENTS,
    OUTCOMES,
    require_columns,
)

# Chart resolution.
DISTANCE_BINS = 25
TIME_BINS = 30
HEX_GRID_SIZE = 40
DENSITY_POINTS = 1_000

BIN_COUNTS = {
    "dist_to_goal_a": DISTANCE_BINS,
    "dist_to_goal_b": DISTANCE_BINS,
    "event_time": TIME_BINS,
}
FIELD_POSITION = ("ball_pos_x", "ball_pos_y")
TEAM_BOOSTS = {"team_a_avg_boost": LABEL_A, "team_b_avg_boost": LABEL_B}


def outcome_name() -> Column:
    """Return an ``outcome`` column that maps ``label`` to its display name."""
    return recode_labels("label", OUTCOMES).alias("outcome")


def class_distribution(frames: DataFrame) -> DataFrame:
    """Return how often each team does and does not score within ten seconds."""
    distribution = classes.class_distribution(frames, LABELS)
    return distribution.select("target", "label", outcome_name(), "n", "pct")


def ball_position_hexbin(frames: DataFrame) -> DataFrame:
    """Count ball positions per hexagonal bin, with one grid for each outcome of team A."""
    positions = select_labelled_features(frames, FIELD_POSITION)
    return hexbin_counts(positions, *FIELD_POSITION, HEX_GRID_SIZE, by=["label"])


def scoring_rate_hex_map(frames: DataFrame) -> DataFrame:
    """Return both teams' scoring rates by ball position on a shared hexagonal grid."""
    rate_exprs = {
        "rate_a_pct": positive_pct(LABEL_A),
        "rate_b_pct": positive_pct(LABEL_B),
    }
    return hexbin_counts(frames, *FIELD_POSITION, HEX_GRID_SIZE, **rate_exprs)


def ball_speed_density(frames: DataFrame) -> DataFrame:
    """Estimate the density of ball speed for each outcome of team A."""
    return _density_by_outcome(frames, "ball_speed")


def ball_height_density(frames: DataFrame) -> DataFrame:
    """Estimate the density of ball height for each outcome and add the mean over all frames."""
    overall_mean = column_mean(frames, "ball_pos_z").scalar()
    return _density_by_outcome(frames, "ball_pos_z").withColumn(
        "overall_mean", overall_mean
    )


def scoring_rate_by_goal_distance(frames: DataFrame) -> DataFrame:
    """Return each team's scoring rate, binned by the ball's distance to the goal it attacks."""
    distances = select_features(
        frames, ["dist_to_goal_a", "dist_to_goal_b"], BOTH_LABELS
    )
    targets = {"A": ("dist_to_goal_a", LABEL_A), "B": ("dist_to_goal_b", LABEL_B)}
    return rate_by_bin(distances, targets, DISTANCE_BINS)


def scoring_rate_by_time(frames: DataFrame) -> DataFrame:
    """Return both teams' scoring rates by time remaining in the play, using shared bins."""
    return rates_by_shared_bin(frames, "event_time", LABELS, TIME_BINS)


def stack_team_boosts(frames: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot to one row per frame and team, with its mean boost as ``value`` and its ``label``."""
    boosts = select_features(frames, list(TEAM_BOOSTS), [*keep, *BOTH_LABELS])
    return stack_pairs(boosts, list(TEAM_BOOSTS.items()), keep).where(
        is_binary("label")
    )


def boost_boxes(frames: DataFrame, key: Sequence[str] = FRAME_KEY) -> BoxPlots:
    """Build box plots of each team's mean boost, grouped by whether that team is about to score."""
    return BoxPlots.of(stack_team_boosts(frames, key), "value", ["series", "label"])


def boost_box_stats(box_plots: BoxPlots) -> DataFrame:
    """Return the quartiles and whiskers of the box plots from ``boost_boxes``."""
    return restore_series_names(box_plots.stats(), TEAM_BOOSTS, "feature").select(
        "feature", "label", outcome_name(), "n", "whisker_lo", *QUARTILES, "whisker_hi"
    )


def boost_box_outliers(
    box_plots: BoxPlots, key: Sequence[str] = FRAME_KEY
) -> DataFrame:
    """Return the frames outside the whiskers of the box plots from ``boost_boxes``."""
    outliers = restore_series_names(box_plots.outliers(), TEAM_BOOSTS, "feature")
    return outliers.select("feature", *key, "label", "value", "side")


def write_outcome_profiles(
    frames: DataFrame, output: ResultFolder, key: Sequence[str] = FRAME_KEY
) -> dict[str, DataFrame]:
    """Write the seven outcome profiles in overwrite mode and return the stored tables by name.

    The input is not cached, because each profile reads only a few columns of a columnar table.
    """
    require_columns(frames, [*key, *MEASUREMENTS, *BOTH_LABELS])
    get_box_plots = once(partial(boost_boxes, frames, key))
    return output.write_results(
        {
            "class_distribution": partial(class_distribution, frames),
            "ball_position_hexbin": partial(ball_position_hexbin, frames),
            "ball_speed_density": partial(ball_speed_density, frames),
            "scoring_rate_by_goal_distance": partial(
                scoring_rate_by_goal_distance, frames
            ),
            "scoring_rate_by_time": partial(scoring_rate_by_time, frames),
            "boost_box_stats": lambda: boost_box_stats(get_box_plots()),
            "boost_box_outliers": lambda: boost_box_outliers(get_box_plots(), key),
            "ball_height_density": partial(ball_height_density, frames),
        }
    )


def _density_by_outcome(frames: DataFrame, feature: str) -> DataFrame:
    return class_density(
        select_labelled_features(frames, [feature]), feature, ["label"], DENSITY_POINTS
    )
