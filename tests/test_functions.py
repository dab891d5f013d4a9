"""Unit tests for column functions. All CSV text is synthetic."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from framelens.functions import cells
from framelens.functions.columns import array_literal, case_when
from framelens.functions.geometry import (
    distance_to_point,
    nearest_distance,
    vector_norm,
)
from framelens.functions.labels import predicted_label, recode_labels
from framelens.functions.missing import finite, is_finite, row_mean
from framelens.telemetry import OUTCOMES
from tests.odd_tables import SPECIAL_CHARS_NAME
from tests.support import rows, table


@pytest.fixture
def value_of(spark):
    return lambda column: spark.range(1, numPartitions=1).select(column).first()[0]


def numbers(*values):
    return [F.lit(value).cast("double") for value in values]


def test_vector_norm_and_distance_to_point(value_of):
    assert value_of(vector_norm(numbers(3, 4, 12))) == 13.0
    assert value_of(distance_to_point(numbers(0, 0, 0), (0, -102.5, 0))) == 102.5


@pytest.mark.parametrize("missing", [None, math.nan, -math.inf])
def test_vector_norm_is_null_for_missing_coordinate(value_of, missing):
    assert value_of(vector_norm(numbers(3, missing, 12))) is None


def test_nearest_distance_skips_missing_points(value_of):
    candidates = [numbers(3, 4), numbers(None, 0), numbers(0, 2)]
    assert value_of(nearest_distance(numbers(0, 0), candidates)) == 2.0
    assert value_of(nearest_distance(numbers(0, 0), candidates[:1])) == 5.0
    assert value_of(nearest_distance(numbers(math.nan, 0), candidates)) is None


def test_row_mean_skips_missing_values(value_of):
    assert value_of(row_mean(numbers(10, math.nan, 20))) == 15.0
    assert value_of(row_mean(numbers(None, math.nan, -math.inf))) is None


def test_null_nan_and_infinity_are_treated_as_missing(spark):
    df = table(spark, x=[1.5, None, math.nan, math.inf, -math.inf])
    assert rows(df.select(finite("x"))) == [(1.5,), *[(None,)] * 4]
    assert rows(df.where(is_finite("x"))) == [(1.5,)]


def test_recode_labels_maps_unknown_labels_to_null(value_of):
    names = [value_of(recode_labels(F.lit(label), OUTCOMES)) for label in (0, 1, 2)]
    assert names == ["No Score", "Score", None]
    assert value_of(case_when(F.lit(0), {})) is None


def test_score_at_threshold_predicts_negative_class(value_of):
    assert [value_of(predicted_label(score)) for score in numbers(0.5, 0.500001)] == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("element_type", "values"),
    [
        ("double", [0.1 + 0.2, -5e-324, 1e308, math.inf, None]),
        ("bigint", [-(2**63), 2**63 - 1]),
        ("string", ["", SPECIAL_CHARS_NAME]),
        ("array<int>", [[1], [], None]),
        ("int", []),
    ],
)
def test_array_literal_round_trip(value_of, element_type, values):
    assert value_of(array_literal(values, element_type)) == values


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("1,,x,", ["1", "", "x", ""]),
        (' 1 , " a,""b"" " ,""', ["1", 'a,"b"', ""]),
        ('1,"cut, off', ["1", '"cut', "off"]),
        ('"', ['"']),
    ],
)
def test_split_cells_trims_and_unquotes_values(value_of, line, expected):
    assert value_of(cells.split_cells(F.lit(line))) == expected


def test_parse_number_handles_valid_null_and_invalid_values(spark):
    valid = {"-.5": -0.5, "+1E2": 100.0, "5.": 5.0, "": None, "NA": None, "NaN": None}
    invalid = ["12.5f", "0x1A", "inf", "1e", ".", "1,2", "NAN", "٣", "1e999"]
    df = table(spark, cell=[*valid, *invalid])
    parsed = dict(df.select("cell", cells.parse_number(df.cell)).collect())
    assert {cell: parsed[cell] for cell in valid} == valid
    assert not any(math.isfinite(parsed[cell]) for cell in invalid)


def test_parse_number_fast_path_matches_strict_parsing(spark):
    texts = [
        "".join(text) for n in range(6) for text in product("01.-eEdxp_\t", repeat=n)
    ]
    df = table(
        spark,
        cell=[*texts, "1F", "1D", "0X1P1", "-nan", "+NaN", "1\x7f", "1\xa0", "1 1"],
    )
    strict = finite(cells.parse_number(df.cell))
    fast_path = finite(
        cells.parse_number(df.cell, cells.has_unsafe_cast_chars(df.cell))
    )
    assert rows(df.where(~strict.eqNullSafe(fast_path))) == []


def test_line_type_signature_preserves_inferred_types(value_of):
    preserved = "9223372036854775808,1e999,12.5f, 7,NA,x1,1.2.3"
    assert (
        value_of(cells.line_type_signature(F.lit(f"-12.75,42,{preserved},3.5")))
        == f"0.,0,{preserved},0."
    )
    assert value_of(cells.line_type_signature(F.lit("8.6e0,1"))) == "8.6e0,0"
