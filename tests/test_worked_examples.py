"""Query tests on small synthetic tables with hand-calculated expected results."""

import math
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from framelens.plans.ingest import EXPORT_LAYOUT
from framelens.queries.catalog import named_queries
from framelens.telemetry import LABEL_A, LABEL_B
from tests.odd_tables import as_csv_lines
from tests.support import assert_same_rows, rows

# Nodes 3 and 4 predict a goal, but node 4 is unreachable because it requires a negative speed.
TREE_NODES = [
    ("t", 1, "ball_speed", 10.0, 80, 20),
    ("t", 2, "ball_speed", -1.0, 60, 5),
    ("t", 3, "", 0.0, 20, 15),
    ("t", 4, "", 0.0, 0, 5),
    ("t", 5, "", 0.0, 60, 0),
]


@pytest.fixture
def check(spark, tiny_dir, tmp_path):
    """Return a helper that runs a query on the given tables and asserts the expected rows.

    Input rows can be tuples or dicts. Omitted columns default to null.
    """

    def assert_query_result(
        query_name: str, expected: list[tuple], columns: str = "*", **tables: list
    ) -> None:
        inputs = pq.read_table(f"{tiny_dir}/saved_inputs.parquet").to_pylist()
        default_tables = {
            "saved_inputs": inputs,
            "saved_trees": TREE_NODES,
            "saved_coefficients": [],
        }
        for table, records in (default_tables | tables).items():
            schema = pq.read_schema(f"{tiny_dir}/{table}.parquet")
            records = [
                r if isinstance(r, dict) else dict(zip(schema.names, r))
                for r in records
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        result_df = named_queries()[query_name](spark, str(tmp_path))
        assert_same_rows(rows(result_df.select(*columns.split())), expected)

    return assert_query_result


def at(prefix: str, *coordinates: float) -> dict:
    return {f"{prefix}_{axis}": value for axis, value in zip("xyz", coordinates)}


def make_frame(
    frame_id: int, speed: float | None = None, label: int | None = None, **overrides
) -> dict:
    return {
        "frame_id": frame_id,
        **at("ball_vel", speed, 0, 0),
        LABEL_A: label,
        **overrides,
    }


def score(
    model: str, label: int, value: float, fold: int | None = 0, frame_id: int = 0
) -> dict:
    return {
        "frame_id": frame_id,
        "model": model,
        "fold": fold,
        "label": label,
        "score": value,
    }


def make_timestamp(day: int = 1, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2026, 3, day, 12, minute, second, tzinfo=UTC)


def test_match_profile_ignores_missing_and_invalid_values(check):
    frames = [
        make_frame(1, 1, 1, match_id=7, play_id=1, p0_boost=10, p1_boost=30),
        make_frame(2, 2, 0, match_id=7, play_id=1, p2_boost=50),
        make_frame(3, 3, -1, match_id=7, play_id=2),
        make_frame(4, 10, None, match_id=7, **{LABEL_B: 0}),
        make_frame(5, math.inf, match_id=8),
        make_frame(6, 1, 1),
    ]
    expected = [
        (7, 4, 2, 50.0, 0.0, 2.5, 35.0, None),
        (8, 1, 0, None, None, None, None, None),
    ]
    check("match_outcome_profile", expected, frames=frames)


def test_errors_by_goal_distance_uses_right_closed_bins(check):
    frames = [
        make_frame(d, **at("ball_pos", 0, 102.5 - d, 0)) for d in (0, 4, 5, 100)
    ] + [make_frame(9)]
    valid_rows = [
        (0, 1, 0.9),
        (0, 1, 0.9),
        (4, 1, 0.5),
        (4, 0, 0.1),
        (5, 0, 0.6),
        (100, 0, 0.2),
    ]
    invalid_rows = [(9, 1, 0.9), (77, 1, 0.9), (5, -1, 0.9), (5, 1, math.nan)]
    scores = [
        score("m", label, value, frame_id=i)
        for i, label, value in valid_rows + invalid_rows
    ]
    expected = [
        ("m", 0, 1, 0, 1, 2, 0.25, 0.6),
        ("m", 1, 0, 1, 0, 0, 1.0, 0.6),
        ("m", 24, 1, 0, 0, 0, 0.0, 0.2),
    ]
    check("errors_by_goal_distance", expected, frames=frames, score_log=scores)


def test_nearest_player_breaks_ties_by_lowest_index_and_ignores_missing_positions(
    check,
):
    players = at("p0_pos", 1, 1, 8) | at("p1_pos", 4, 5, 1) | at("p2_pos", 1, -4, 1)
    frames = [
        make_frame(
            1, **at("ball_pos", 1, 1, 1), **players, **at("p3_pos", 1, 1, math.nan)
        )
    ]
    team_a = [(1, 0, "A", 7.0, False), (1, 1, "A", 5.0, True), (1, 2, "A", 5.0, False)]
    team_b = [(1, player, "B", None, False) for player in (3, 4, 5)]
    check("player_ball_distances", team_a + team_b, frames=frames)


def test_models_rank_by_auc_nulls_last_then_by_name_in_code_point_order(check):
    scores = [
        score(name, label, 0.1 + label / 10) for name in ("b", "Z") for label in (0, 1)
    ]
    scores += [score("c", 0, 0.7), score("c", 1, 0.7), score("A", 1, 0.9, fold=None)]
    scores += [score("A", 1, 0.9, 1), score("A", 0, 0.9, 2), score("A", 0, 0.5, 2)]
    expected = [
        ("A", 0, None, None, 3, 0.75, 0.25, 0.25, 4),
        ("Z", 2, 0.5, 1.0, 0, None, None, None, 1),
        ("b", 2, 0.5, 1.0, 0, None, None, None, 2),
        ("c", 2, 0.5, 0.5, 0, None, None, None, 3),
    ]
    check("model_comparison", expected, score_log=scores)


def test_rejected_csv_lines_report_first_validation_failure(check):
    def make_csv_line(**overrides: str) -> str:
        return ",".join(
            (dict.fromkeys(EXPORT_LAYOUT.columns, "1") | overrides).values()
        )

    header = ",".join(EXPORT_LAYOUT.columns)
    malformed = make_csv_line(event_time="ERR", boost1_timer="inf", **{LABEL_A: "2"})
    bad_labels = make_csv_line(**{LABEL_A: "NA", LABEL_B: "2"})
    exports = {
        "full": [
            header,
            malformed + ",",
            malformed,
            bad_labels,
            "",
            make_csv_line(p0_boost="NA", **{LABEL_A: "1.0"}),
        ],
        "short": [header.replace("event_time", "x").replace("ball_pos_y", "y"), "1"],
    }
    expected = [
        ("full", 2, "cell_count", None),
        ("full", 3, "bad_number", "boost1_timer"),
        ("full", 4, "bad_label", LABEL_A),
        ("short", 2, "missing_column", "ball_pos_y"),
    ]
    columns = "file_name line_no reason bad_column"
    check("csv_rejected_lines", expected, columns, csv_lines=as_csv_lines(exports))


def test_schema_inference_uses_all_lines_with_expected_field_count(check):
    lines = ["Id,gap,huge,none,word", f"+1,1,{2**63},,1", "cut", "", '"2",NA,1,nan,1f']
    expected = [
        ("a", 1, "Id", "bigint", 5, 2, 0),
        ("a", 2, "gap", "double", 5, 2, 1),
        ("a", 3, "huge", "double", 5, 2, 0),
        ("a", 4, "none", "double", 5, 2, 2),
        ("a", 5, "word", "string", 5, 2, 0),
        ("b", 1, "alone", "string", 1, 0, 0),
    ]
    check(
        "csv_schema_inference",
        expected,
        csv_lines=as_csv_lines({"a": lines, "b": ["alone"]}),
    )


def test_minute_windows_deduplicate_frames(check):
    first_frame = make_frame(
        1,
        2,
        match_id=1,
        recorded_at=make_timestamp(),
        p0_boost=40,
        **at("ball_pos", 0, 100, 0),
    )
    feed = [
        *[first_frame] * 3,
        make_frame(
            2,
            6,
            match_id=1,
            recorded_at=make_timestamp(second=59),
            **at("ball_pos", 0, 0, 0),
        ),
        make_frame(3, match_id=1, recorded_at=make_timestamp(minute=1)),
        make_frame(4, 9, recorded_at=make_timestamp()),
        make_frame(5, 9, match_id=1),
    ]
    feed = [row | {"sent_at": make_timestamp()} for row in feed]
    expected = [
        (1, make_timestamp(), 2, 4.0, 40.0, None, 2.5, 102.5),
        (1, make_timestamp(minute=1), 1, None, None, None, None, None),
    ]
    check("stream_match_minutes", expected, frame_feed=feed)


def test_upsert_prefers_feed_frames_and_highest_outcome_revision_regardless_of_sent_at(
    check,
):
    def make_outcome(frame_id: int, revision: int, day: int, label: int | None) -> dict:
        return make_frame(
            frame_id, label=label, revision=revision, sent_at=make_timestamp(day)
        )

    feed_frames = [
        make_frame(i, speed, sent_at=make_timestamp(2))
        for i, speed in [(2, 20), (4, 4), (5, 5)]
    ]
    outcomes = [(3, 2, 1, None), (3, 1, 2, 0), (4, 0, 1, -1), (9, 0, 1, 1)]
    expected = [
        (1, 1.0, None, 1),
        (2, 20.0, None, 1),
        (3, 3.0, 2, None),
        (4, 4.0, 0, -1),
        (5, 5.0, None, None),
    ]
    check(
        "feature_table_upsert",
        expected,
        f"frame_id ball_speed revision {LABEL_A}",
        frames=[make_frame(1, 1, 1), make_frame(2, 2, 1), make_frame(3, 3, 1)],
        frame_feed=feed_frames * 2,
        outcome_feed=[make_outcome(*values) for values in outcomes],
    )
