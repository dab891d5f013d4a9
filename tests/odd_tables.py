"""Edge-case test tables with deliberate corruption. Added rows, names and CSVs are synthetic."""

import math
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from framelens.telemetry import LABEL_A, LABEL_B, MEASUREMENTS

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]
SPECIAL_CHARS_NAME = 'it\'s \\ "${env:HOME}" ü'


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the tables in ``source``, injecting edge cases that respect their key constraints."""
    names = ["frames", "frame_feed", "outcome_feed", "score_log", "csv_lines"]
    names += ["saved_inputs", "saved_trees", "saved_coefficients"]
    originals = {name: pq.read_table(source / f"{name}.parquet") for name in names}
    tables = {name: table.to_pylist() for name, table in originals.items()}
    rng = Random(7)
    _corrupt_frames(tables["frames"], rng)
    _corrupt_feeds(tables["frame_feed"], tables["outcome_feed"], tables["frames"], rng)
    _corrupt_scores(tables["score_log"], rng)
    _add_edge_case_models(tables["saved_trees"], tables["saved_coefficients"])
    tables["csv_lines"] += as_csv_lines(edge_case_exports())
    for name, rows in tables.items():
        rng.shuffle(rows)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(rows[part::3], originals[name].schema)
            pq.write_table(table, folder / f"part-{part}.parquet")


def edge_case_exports() -> dict[str, list[str]]:
    """Return CSV files covering edge cases in numeric parsing and field splitting."""
    header = ",".join([*MEASUREMENTS, LABEL_A, LABEL_B])
    other_cells = ",".join(["1.5"] * (len(MEASUREMENTS) - 1))
    first_cells = [
        "1e999",
        "-.5",
        "5.",
        ".",
        "+",
        "1e",
        "1d",
        "0x1p3",
        "Infinity",
        "NAN",
        "null",
    ]
    first_cells += [
        ' "7" ',
        '""',
        '"NA"',
        "1 2",
        "\t3",
        "٣",
        "-0",
        "9223372036854775808",
    ]
    labels = ["1.0,0.0", "+1,-0", "2,0", "0,", ",-1", "0.5,x", '"1", 0 ']
    long_quoted_cell = '"' + 'a ""b"", ' * 5_000 + '"'
    return {
        "odd cells+1.csv": [
            header.upper(),
            *(f"{cell},{other_cells},0,1" for cell in first_cells),
            *(f"1,{other_cells},{pair}" for pair in labels),
            "",
            " ",
            header,
            f"1,{other_cells},0,0,",
        ],
        "remarks.csv": [
            f' "Re,mark" ,{header}',
            *[f"{long_quoted_cell},1,{other_cells},1,0"] * 2,
        ],
        "other.csv": [
            "id,big,gaps,none",
            "+1,9223372036854775807,1,",
            "-2,9223372036854775808,,NA",
        ],
    }


def random_exports(count: int, seed: int) -> dict[str, list[str]]:
    """Generate short CSV files with shuffled headers and occasional unusual or malformed cells."""
    rng = Random(seed)
    unusual = [
        "",
        "NA",
        "nan",
        "-1",
        "1.0",
        "8.6e0",
        "+1",
        ".5",
        " 1 ",
        '"0"',
        '"1,2"',
        '"',
        "1f",
    ]
    unusual += [
        "ERR",
        "inf",
        "1e400",
        "1" * 19,
        "9" * 19,
        "1,",
        '"a ""b"""',
        "1.5.1",
        "--1",
    ]

    def generate_line(width: int) -> str:
        value_pools = rng.choices(
            [["0", "1"], ["2.25", "-0.5"], unusual], [85, 10, 5], k=width
        )
        return ",".join(map(rng.choice, value_pools))

    def generate_export() -> list[str]:
        names = [*MEASUREMENTS, LABEL_A, LABEL_B.upper(), "ping_ms"]
        header = rng.sample(names, len(names) - (rng.random() < 0.1))
        return [
            ",".join(header),
            *(generate_line(len(header)) for _ in range(rng.randrange(8))),
        ]

    return {f"random {i}.csv": generate_export() for i in range(count)}


def as_csv_lines(exports: dict[str, list[str]]) -> list[dict]:
    """Convert CSV files to rows of the ``csv_lines`` table."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in exports.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _corrupt_frames(frames: list[dict], rng: Random) -> None:
    for i, frame in enumerate(frames):
        frame["boost5_timer"] = 2.5
        if i % 3 == 0:
            frame |= {
                "match_id": 1,
                "ball_vel_x": 3.0,
                "ball_vel_y": -0.0,
                "ball_vel_z": 4.0,
            }
        _inject_missing_values(frame, ["match_id", "play_id", LABEL_A, LABEL_B], rng)
    frames[1] |= dict.fromkeys(MEASUREMENTS) | {"match_id": 2, LABEL_A: 1, LABEL_B: -1}
    frames[2] |= {LABEL_A: 7, "event_time": 1e7}


def _corrupt_feeds(
    feed: list[dict], outcomes: list[dict], frames: list[dict], rng: Random
) -> None:
    deduped = list({frame["frame_id"]: frame for frame in feed}.values())
    for frame in deduped:
        _inject_missing_values(frame, ["match_id", "recorded_at"], rng)
    overlapping_row = deduped[1] | {"frame_id": frames[5]["frame_id"]}
    id_outliers = [
        deduped[2] | {"frame_id": frame_id} for frame_id in (-3, 2**62 + 1, 2**62 + 2)
    ]
    feed[:] = [*deduped, *[deduped[0]] * 100, overlapping_row, *id_outliers]
    outcomes += [outcomes[0]] * 100
    for frame in [*id_outliers, frames[5], frames[6]]:
        for revision, label in [(90, 1), (91, rng.choice([None, -1, 0, 1]))]:
            overrides = {
                "frame_id": frame["frame_id"],
                "revision": revision,
                LABEL_A: label,
            }
            outcomes.append(rng.choice(outcomes) | overrides)


def _corrupt_scores(scores: list[dict], rng: Random) -> None:
    for row in rng.sample(scores, 80):
        row["score"] = rng.choice([*MISSING_VALUES, 0.5, 0.0, -0.0, -2.0, 30.0])
        row[rng.choice(["fold", "match_id", "label"])] = rng.choice([None, -1, 1, 9])
    base_row = scores[0] | {"score": 0.25, "label": 0}
    scores += [base_row] * 400
    scores.append(base_row | {"model": "never usable", "score": None})
    scores.append(
        base_row | {"model": SPECIAL_CHARS_NAME, "fold": None, "frame_id": -1}
    )


def _add_edge_case_models(trees: list[dict], coefficients: list[dict]) -> None:
    trees.append(
        {
            "model": SPECIAL_CHARS_NAME,
            "node": 1,
            "feature": "",
            "threshold": 0.0,
            "n_neg": 9,
            "n_pos": 1,
        }
    )
    coefficients.append({"model": "steep", "term": "intercept", "coefficient": 0.0})
    coefficients.append({"model": "steep", "term": "boost0_timer", "coefficient": -1e5})


def _inject_missing_values(row: dict, other_columns: list[str], rng: Random) -> None:
    for name in [*MEASUREMENTS, *other_columns]:
        if rng.random() < 0.06:
            row[name] = rng.choice(MISSING_VALUES) if name in MEASUREMENTS else None
