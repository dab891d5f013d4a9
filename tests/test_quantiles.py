"""Tests for exact and approximate quantiles, using NumPy as the reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from framelens.operators import quantiles
from framelens.operators.boxes import BoxPlots
from framelens.plans.features import FEATURES
from framelens.queries.features import approx_feature_medians
from framelens.queries.matches import approx_match_boost_quartiles
from framelens.telemetry import LABELS
from tests.brute_force import read_features
from tests.support import rows, table

PROBABILITIES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "normal": rng.normal(size=2_001),
        "mostly zero": np.r_[np.zeros(500), -np.zeros(500), rng.normal(size=300)],
        "narrow and far out": 1e9 + rng.uniform(size=1_500) * 1e-3,
        "adjacent doubles": 1 + rng.integers(0, 3, 400) * math.ulp(1.0),
        "all magnitudes": rng.choice([-1, 1], 600) * 10 ** rng.uniform(-320, 308, 600),
        "single": np.array([4.0]),
        "even": np.array([1.0, 2.0, 3.0, 10.0]),
    }


def assert_exact_quantiles(quantile_fn, spark, groups):
    names = [name for name, values in groups.items() for _ in values]
    df = table(
        spark,
        name=[*names, "even", "even", "only missing", None],
        x=[*np.concatenate(list(groups.values())), math.nan, math.inf, None, 1.0],
    )
    actual = {
        row.name: row for row in quantile_fn(df, "x", ["name"], PROBABILITIES).collect()
    }
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        assert actual[name].n == len(values)
        for column, p in PROBABILITIES.items():
            assert actual[name][column] == pytest.approx(
                np.quantile(values, p), rel=1e-15, abs=0
            )


def test_exact_quantiles(spark, groups):
    assert_exact_quantiles(quantiles.exact_quantiles, spark, groups)


def test_exact_quantiles_with_multiple_passes(spark, groups, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_VALUES_TO_SORT", 10)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_PASS", 16)
    assert_exact_quantiles(quantiles.exact_quantiles, spark, groups)


def test_order_statistics_preserve_bigint_precision(spark):
    numbers = [-(2**63), -1, 2**63 - 3, 2**63 - 2, 2**63 - 1]
    df = table(spark, group=[0] * 5, value=numbers[::-1])
    result = quantiles.order_statistics(
        df, ["group"], F.sequence(F.lit(0), F.col("n") - 1)
    )
    assert rows(result.select("rank", "value")) == list(enumerate(numbers))


def test_quantiles_with_mixed_group_sizes(spark, groups, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_SMALL_GROUP", 1_000)
    assert_exact_quantiles(quantiles.quantiles_of_many_groups, spark, groups)


def test_large_group_count_exceeds_broadcast_limit(
    spark, groups, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(quantiles, "MAX_SMALL_GROUP", 1_000)
    assert_exact_quantiles(quantiles.quantiles_of_many_groups, spark, groups)


def test_box_plot_with_one_outlier(spark):
    boxes = BoxPlots.of(
        table(spark, g=[0] * 6, x=[1.0, 2.0, 3.0, 4.0, 100.0, None]), "x", ["g"]
    )
    assert rows(boxes.stats()) == [(0, 5, 1.0, 2.0, 3.0, 4.0, 4.0, 1)]
    assert rows(boxes.outliers()) == [(0, 100.0, "high")]


def test_upper_whisker_is_clamped_to_q3(spark):
    df = table(spark, g=[0] * 4, x=[0.0, 0.0, 0.0, 100.0])
    [box] = BoxPlots.of(df, "x", ["g"]).stats().collect()
    assert box.whisker_hi == box.q3 == 25.0


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_feature_medians_are_within_rank_error_bound(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    frames = read_features(input_dir)
    result = approx_feature_medians(spark, input_dir).collect()
    assert sorted(row.feature for row in result) == sorted(FEATURES)
    for row in result:
        values = frames[row.feature].dropna()
        assert (row.n, row.n_missing) == (len(values), len(frames) - len(values))
        assert (
            max((values < row.median).sum(), (values > row.median).sum())
            <= 0.501 * row.n
        )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_match_quartiles_are_within_rank_error_bound(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    frames = read_features(input_dir)
    expected = {
        (match, team, label): values.dropna()
        for team, column in LABELS.items()
        for (match, label), values in frames.groupby(["match_id", column])[
            f"team_{team.lower()}_avg_boost"
        ]
        if label in (0, 1) and values.notna().any()
    }
    result = approx_match_boost_quartiles(spark, input_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        values = expected[row[:3]]
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.min_value <= row.q1 <= row.median <= row.q3 <= row.max_value
        for p, quartile in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            assert (values < quartile).sum() <= (p + 0.005) * row.n + 1
            assert (values > quartile).sum() <= (1.005 - p) * row.n + 1
