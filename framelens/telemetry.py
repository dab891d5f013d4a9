"""Column names and constants for a frame: one snapshot of a three-a-side ball game."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

FRAME_KEY = ("frame_id",)

# A play runs from a kickoff to a goal or a stoppage. Its id is unique across matches, and some of
# its frames may have a null match id.
PLAY_KEY = ("play_id",)

# Labels for whether each team scores within ten seconds of the frame, and the two class names.
LABEL_A = "team_a_scoring_within_10sec"
LABEL_B = "team_b_scoring_within_10sec"
BOTH_LABELS = (LABEL_A, LABEL_B)
LABELS = {"A": LABEL_A, "B": LABEL_B}
OUTCOMES = {0: "No Score", 1: "Score"}

# Each team's players and the centre of the goal line it attacks.
TEAMS = {"A": (0, 1, 2), "B": (3, 4, 5)}
GOALS = {"A": (0.0, 102.5, 0.0), "B": (0.0, -102.5, 0.0)}

PLAYERS = TEAMS["A"] + TEAMS["B"]
BALL_POSITION = tuple(f"ball_pos_{axis}" for axis in "xyz")
BALL_VELOCITY = tuple(f"ball_vel_{axis}" for axis in "xyz")
PLAYER_POSITIONS = tuple(
    tuple(f"p{player}_pos_{axis}" for axis in "xyz") for player in PLAYERS
)
PLAYER_BOOSTS = tuple(f"p{player}_boost" for player in PLAYERS)
PAD_TIMERS = tuple(f"boost{pad}_timer" for pad in range(6))

MEASUREMENTS = (
    "event_time",
    *BALL_POSITION,
    *BALL_VELOCITY,
    *(
        name
        for player in PLAYERS
        for name in (*PLAYER_POSITIONS[player], PLAYER_BOOSTS[player])
    ),
    *PAD_TIMERS,
)


def require_columns(frames: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any ``columns`` missing from ``frames`` (case-insensitive)."""
    present = {name.lower() for name in frames.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise ValueError(f"required columns are absent: {', '.join(missing)}")
