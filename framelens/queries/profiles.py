"""Queries that profile the archive by outcome, each producing the data for one chart."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.operators import binning
from framelens.plans import profiles
from framelens.plans.features import select_features
from framelens.plans.profiles import BIN_COUNTS
from framelens.sources.results import ResultFolder
from framelens.sources.tables import read_table
from framelens.telemetry import FRAME_KEY

# Maps each stored profile to the column summed for its control total.
CONTROL_COLUMNS = {
    "class_distribution": "n",
    "ball_position_hexbin": "n",
    "ball_speed_density": "density",
    "scoring_rate_by_goal_distance": "rate_pct",
    "scoring_rate_by_time": "rate_pct",
    "boost_box_stats": "median",
    "boost_box_outliers": "value",
    "ball_height_density": "density",
}


def outcome_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all outcome profiles and report the row count and control total of each.

    Returns one row per dataset, computed from the written output. Reruns overwrite all profiles.
    """
    output = ResultFolder.at(spark, output_dir, "profiles")
    stored_profiles = profiles.write_outcome_profiles(
        read_table(spark, data_dir, "frames"), output
    )
    control_totals = [
        stored_profiles[name].select(
            F.lit(name).alias("result"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(column), F.lit(0.0)).alias("total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, control_totals)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's class distribution for scoring within ten seconds.

    Disputed labels get a row with no outcome name. Unlabelled frames count only towards the total.
    """
    return profiles.class_distribution(read_table(spark, data_dir, "frames"))


def ball_position_hexbin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ball positions per hexagonal cell, separately for scoring and non-scoring frames.

    Each team A outcome has its own grid, 40 cells wide. Empty cells are omitted.
    """
    return profiles.ball_position_hexbin(read_table(spark, data_dir, "frames"))


def scoring_rate_hex_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' scoring rates across the field on a shared hexagonal grid.

    ``n`` counts all frames in a cell. Each rate uses only the frames labelled for that team.
    """
    return profiles.scoring_rate_hex_map(read_table(spark, data_dir, "frames"))


def ball_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ball speed density for scoring and non-scoring frames.

    Evaluates a Gaussian kernel density estimate at 1,000 points per team A outcome. Each curve
    integrates to 1, so the outcomes are comparable despite the class imbalance.
    """
    return profiles.ball_speed_density(read_table(spark, data_dir, "frames"))


def ball_height_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ball height density per outcome and include the overall mean height.

    Uses the same method as ``ball_speed_density``. The mean includes unlabelled frames.
    """
    return profiles.ball_height_density(read_table(spark, data_dir, "frames"))


def scoring_rate_by_goal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring rate by the ball's distance to that team's target goal.

    Uses 25 equal-width bins over each distance's observed range, one row per team and non-empty bin.
    """
    return profiles.scoring_rate_by_goal_distance(read_table(spark, data_dir, "frames"))


def scoring_rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's scoring rate by time remaining in the play.

    The teams share 30 equal-width bins. Returns one row per team and non-empty bin.
    """
    return profiles.scoring_rate_by_time(read_table(spark, data_dir, "frames"))


def boost_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each team's mean boost, grouped by that team's outcome.

    Quartiles are exact. Whiskers extend to the furthest values within 1.5 * IQR of the quartiles.
    """
    return profiles.boost_box_stats(
        profiles.boost_boxes(read_table(spark, data_dir, "frames"))
    )


def boost_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames whose team mean boost is outside the whiskers for their outcome class.

    Returns one row per team feature and outlier frame, indicating which side it falls on.
    """
    return profiles.boost_box_outliers(
        profiles.boost_boxes(read_table(spark, data_dir, "frames"))
    )


def equal_width_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each frame to equal-width bins for both goal distances and time remaining.

    The bins match those of the scoring rate profiles, so they can be used as join keys.
    """
    features_df = select_features(
        read_table(spark, data_dir, "frames"), list(BIN_COUNTS), FRAME_KEY
    )
    bin_columns = dict(
        zip(["dist_a_bin", "dist_b_bin", "time_bin"], BIN_COUNTS, strict=True)
    )
    binned_df = binning.equal_width_bins(
        features_df, binning.fit_bins(features_df, BIN_COUNTS), bin_columns
    )
    return binned_df.select(*FRAME_KEY, *bin_columns)


def bin_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges, midpoint and frame count per distance and time bin, including empty bins."""
    features_df = select_features(
        read_table(spark, data_dir, "frames"), list(BIN_COUNTS)
    )
    return binning.bin_midpoints(features_df, BIN_COUNTS)
