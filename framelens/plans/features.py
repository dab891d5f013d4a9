"""The features of a frame. All are computed within the row, before anything is filled in."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.geometry import (
    distance_to_point,
    nearest_distance,
    pair_distance,
    vector_norm,
)
from framelens.functions.labels import is_binary
from framelens.functions.missing import finite, row_mean
from framelens.operators.projection import break_method
from framelens.telemetry import (
    BALL_POSITION,
    BALL_VELOCITY,
    GOALS,
    LABEL_A,
    PAD_TIMERS,
    PLAYER_BOOSTS,
    PLAYER_POSITIONS,
    PLAYERS,
    TEAMS,
)


def _mean_boost(team: str) -> Column:
    return row_mean([PLAYER_BOOSTS[player] for player in TEAMS[team]])


def _mean_y(team: str) -> Column:
    return row_mean([PLAYER_POSITIONS[player][1] for player in TEAMS[team]])


def _min_distance_to_ball(team: str) -> Column:
    return nearest_distance(
        BALL_POSITION, [PLAYER_POSITIONS[player] for player in TEAMS[team]]
    )


# How to build the column of each derived feature.
DERIVED_FEATURES = {
    "ball_speed": partial(vector_norm, BALL_VELOCITY),
    "dist_to_goal_a": partial(distance_to_point, BALL_POSITION, GOALS["A"]),
    "dist_to_goal_b": partial(distance_to_point, BALL_POSITION, GOALS["B"]),
    "team_a_avg_boost": partial(_mean_boost, "A"),
    "team_b_avg_boost": partial(_mean_boost, "B"),
    "team_a_avg_y": partial(_mean_y, "A"),
    "team_b_avg_y": partial(_mean_y, "B"),
    "team_a_min_dist": partial(_min_distance_to_ball, "A"),
    "team_b_min_dist": partial(_min_distance_to_ball, "B"),
}

# The 28 model inputs, in model order.
FEATURES = (
    *BALL_POSITION,
    *BALL_VELOCITY,
    *DERIVED_FEATURES,
    "event_time",
    *PLAYER_BOOSTS,
    *PAD_TIMERS,
)

# More features than this make too much generated code for one method.
MAX_FEATURES_PER_METHOD = 5


def select_features(
    frames: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()
) -> DataFrame:
    """The ``keep`` columns, then the named features, raw or derived, with null for missing."""
    derived = {
        name: DERIVED_FEATURES[name]() for name in features if name in DERIVED_FEATURES
    }
    columns = [
        name if name in derived else finite(name).alias(name) for name in features
    ]
    if len(features) <= MAX_FEATURES_PER_METHOD:
        return frames.withColumns(derived).select(*keep, *columns)
    return (
        frames.transform(break_method)
        .withColumns(derived)
        .transform(break_method)
        .select(*keep, *columns)
        .transform(break_method)
    )


def select_labelled_features(
    frames: DataFrame,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = (),
    label: str = LABEL_A,
) -> DataFrame:
    """``select_features`` of the frames whose label is 0 or 1, with that value as ``label``."""
    labelled = frames.where(is_binary(label)).withColumn("label", F.col(label))
    return select_features(labelled, features, [*keep, "label"])


def engineer_features(
    frames: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """The ``keep`` columns, by default all, then the nine derived features."""
    return select_features(
        frames, list(DERIVED_FEATURES), frames.columns if keep is None else keep
    )


def player_ball_distances(frames: DataFrame) -> DataFrame:
    """Six rows per frame: each player's distance to the ball, and who is nearest in each team.

    The nearest player is picked before the frame is split into rows, so nothing is shuffled.
    """
    distances = [
        pair_distance(BALL_POSITION, position) for position in PLAYER_POSITIONS
    ]
    measured = frames.select(
        "frame_id", *(distances[p].alias(f"distance{p}") for p in PLAYERS)
    )
    cells = []
    for team, players in TEAMS.items():
        distance_of = {p: F.col(f"distance{p}") for p in players}
        least = F.least(*distance_of.values())
        nearest = F.coalesce(*(F.when(distance_of[p] == least, p) for p in players))
        for p in players:
            cells += [F.lit(p), F.lit(team), distance_of[p], nearest.eqNullSafe(p)]
    per_player = F.stack(F.lit(len(PLAYERS)), *cells)
    return measured.select(
        "frame_id", per_player.alias("player", "team", "distance", "is_nearest")
    )
