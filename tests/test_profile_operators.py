"""Tests for binning, hexbins, density estimates and summaries against pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest

from framelens.operators.binning import (
    bin_midpoints,
    equal_width_bins,
    fit_bins,
    rate_by_bin,
)
from framelens.operators.density import EXACT_DEGREE, APPROX_DEGREE, class_density
from framelens.operators.hexagons import hexbin_counts
from framelens.operators.summaries import summarize_columns, table_shape
from framelens.queries.screening import approx_class_density
from tests.brute_force import kernel_density, read_labelled_features
from tests.support import assert_same_rows, rows, table, to_pandas


def assign_bins(spark, values, n_bins):
    df = table(spark, place=range(len(values)), x=values)
    return [
        row[2]
        for row in rows(equal_width_bins(df, fit_bins(df, {"x": n_bins}), {"bin": "x"}))
    ]


@pytest.mark.parametrize(
    ("values", "count"),
    [
        ([0.0, 2.0, 4.0, 10.0], 5),
        ([5.0, 5.0], 5),
        ([0.0, 0.0], 30),
        ([-3.0, 8.0], 1),
        ([i / 100 for i in range(11)], 10),
        ([i * 0.7 / 75 - 0.1 for i in range(76)], 25),
    ],
)
def test_bins_match_pandas_cut_including_edges(spark, values, count):
    assert (
        assign_bins(spark, values, count)
        == pd.cut(values, count, labels=False).tolist()
    )


def test_binning_handles_range_of_adjacent_doubles(spark):
    values = [1 + i * math.ulp(1.0) for i in range(4)]
    edges = [1 + i * ((values[-1] - 1) / 25) for i in range(1, 25)]
    assert assign_bins(spark, values, 25) == [
        sum(edge < x for edge in edges) for x in values
    ]


def test_binning_includes_empty_bins_and_skips_fully_missing_columns(spark):
    df = table(spark, x=[0.0, 10.0, math.inf], y=[math.nan] * 3, label=[0, 1, 1])
    assert_same_rows(
        rows(
            bin_midpoints(df, {"x": 5, "y": 5}).select("feature", "bin", "bin_mid", "n")
        ),
        [
            ("x", 0, 0.995, 1),
            ("x", 1, 3.0, 0),
            ("x", 2, 5.0, 0),
            ("x", 3, 7.0, 0),
            ("x", 4, 9.0, 1),
        ],
    )
    assert rows(rate_by_bin(df, {"y": ("y", "label")}, 5)) == []


def test_hexbin_assigns_points_to_nearest_centre(spark):
    x, y = np.random.default_rng(2).normal(size=(2, 500))
    cells = hexbin_counts(table(spark, x=x, y=y), "x", "y", 7)
    u = 14 * (x - x.min()) / np.ptp(x)
    v = 8 * (y - y.min()) / np.ptp(y)
    centres = np.array(
        [(i, j) for i in range(15) for j in range(9) if (i + j) % 2 == 0]
    )
    distances = (u[:, None] - centres[:, 0]) ** 2 + 3 * (
        v[:, None] - centres[:, 1]
    ) ** 2
    nearest, counts = np.unique(distances.argmin(axis=1), return_counts=True)
    expected = [(*centres[i], n) for i, n in zip(nearest, counts)]
    assert rows(cells.select("hex_u", "hex_v", "n")) == expected


def test_hexbin_centres_grid_on_single_distinct_point(spark):
    [cell] = hexbin_counts(
        table(spark, x=[0.0, 0.0], y=[5.0, 5.0]), "x", "y", 8
    ).collect()
    assert tuple(cell) == pytest.approx((8, 4, 0.0, 5.0, 2))


@pytest.mark.parametrize(
    ("degree", "error"), [(EXACT_DEGREE, 1e-10), (APPROX_DEGREE, 0.005)]
)
def test_class_density_matches_brute_force_kde(spark, degree, error):
    rng = np.random.default_rng(3)
    samples = {
        "two values": np.array([0.0, 2.0]),
        "skewed and tied": rng.exponential(size=3_000).round(1),
        "far outlier": np.r_[rng.normal(size=3_000), 1e5],
        "constant": np.full(5, 1.5),
    }
    names = [name for name, values in samples.items() for _ in values]
    df = table(spark, name=names, x=np.concatenate(list(samples.values())))
    curves = to_pandas(class_density(df, "x", ["name"], 24, degree)).sort_values("i")
    assert set(curves.name) == samples.keys() - {"constant"}
    for name, curve in curves.groupby("name"):
        values = samples[name]
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 24
        )
        exact = kernel_density(values, grid)
        assert np.allclose(curve.x, grid, rtol=1e-12, atol=1e-9)
        assert np.abs(curve.density - exact).max() <= error * exact.max()


def test_approx_density_error_is_within_one_percent_of_peak(spark, odd_dir):
    x, y = read_labelled_features(odd_dir)
    curves = to_pandas(approx_class_density(spark, odd_dir))
    assert set(curves.feature) == set(x.columns[x.nunique() > 1])
    for (feature, label), curve in curves.groupby(["feature", "label"]):
        exact = kernel_density(
            x.loc[y == label, feature].dropna().to_numpy(), curve.x.to_numpy()
        )
        assert sorted(curve.i) == list(range(1_000))
        assert curve.density.min() >= 0
        assert np.abs(curve.density - exact).max() <= 0.01 * exact.max()


def test_shape_summary_and_hexbin_handle_empty_table(spark):
    empty_df = table(spark, a=[1.0], b=[2.0]).limit(0)
    assert rows(table_shape(empty_df)) == [(0, 2)]
    assert rows(summarize_columns(empty_df, ["a"])) == [("a", 0, 0, None, None, None)]
    assert rows(hexbin_counts(empty_df, "a", "b", 5)) == []
