"""Per-match profiles. The data can be skewed: most matches are small, but one may dominate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.labels import positive_pct
from framelens.operators.boxes import QUARTILES
from framelens.operators.quantiles import approx_quantiles, quantiles_of_many_groups
from framelens.operators.reshape import restore_series_names
from framelens.plans.features import select_features
from framelens.plans.profiles import TEAM_BOOSTS, stack_team_boosts
from framelens.telemetry import BOTH_LABELS, LABEL_A, LABEL_B, PLAY_KEY, TEAMS

QUARTILE_RANK_ERROR = 0.002


def match_outcome_profile(frames: DataFrame) -> DataFrame:
    """Return each match's size, class balance, exact median ball speed and mean team boosts."""
    features_df = select_features(
        frames.where(F.isnotnull("match_id")),
        ["ball_speed", *TEAM_BOOSTS],
        keep=["match_id", *PLAY_KEY, *BOTH_LABELS],
    )
    match_stats = features_df.groupBy("match_id").agg(
        F.count("*").alias("n_frames"),
        F.count_distinct("play_id").alias("n_plays"),
        positive_pct(LABEL_A).alias("pos_a_pct"),
        positive_pct(LABEL_B).alias("pos_b_pct"),
        F.avg("team_a_avg_boost").alias("mean_boost_a"),
        F.avg("team_b_avg_boost").alias("mean_boost_b"),
    )
    median_speeds = quantiles_of_many_groups(
        features_df, "ball_speed", ["match_id"], {"median": 0.5}
    )
    return match_stats.join(median_speeds, "match_id", "left").select(
        "match_id",
        "n_frames",
        "n_plays",
        "pos_a_pct",
        "pos_b_pct",
        F.col("median").alias("median_ball_speed"),
        "mean_boost_a",
        "mean_boost_b",
    )


def approx_match_boost_quartiles(frames: DataFrame) -> DataFrame:
    """Return approximate quartiles of each team's mean boost, grouped by match and outcome."""
    boosts = stack_team_boosts(frames, keep=["match_id"])
    group_cols = ["match_id", "series", "label"]
    quartiles = approx_quantiles(
        boosts, "value", group_cols, QUARTILES, QUARTILE_RANK_ERROR
    )
    return restore_series_names(quartiles, TEAMS, "team").select(
        "match_id", "team", "label", "n", "min_value", *QUARTILES, "max_value"
    )
