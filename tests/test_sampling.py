"""Tests that samples, splits and folds are exactly sized, unbiased and partition-independent."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framelens.operators import sampling
from framelens.operators.classes import with_balanced_weights, class_counts
from framelens.queries import sampling as queries
from tests.brute_force import read_labelled_features
from tests.support import run_sql_definition, rows, table, to_pandas

KEY = ["id"]
CLASS_SIZES = st.dictionaries(st.integers(0, 5), st.integers(1, 300), min_size=1)


@pytest.fixture(scope="module")
def population(spark):
    """Return a DataFrame with 9,442 negative, 558 positive and 50 unlabelled rows."""
    return spark.range(10_050).selectExpr(
        "id", "if(id < 10000, int(id < 558), NULL) AS label"
    )


@given(CLASS_SIZES, st.floats(0, 1))
def test_quotas_sum_to_sample_size_and_are_proportional(counts, fraction):
    total = sum(counts.values())
    sample_size = int(fraction * total)
    quotas = sampling.allocate_largest_remainder(counts, sample_size)
    assert sum(quotas.values()) == sample_size
    assert all(abs(quotas[c] - sample_size * n / total) < 1 for c, n in counts.items())


def test_largest_remainder_breaks_ties_by_lowest_label():
    assert sampling.allocate_largest_remainder({1: 5, 0: 5}, 3) == {0: 2, 1: 1}


@given(CLASS_SIZES, st.integers(2, 7))
def test_fold_sizes_match_round_robin_assignment(counts, n_folds):
    labels = [c for c in sorted(counts) for _ in range(counts[c])]
    expected = {
        c: [labels[fold::n_folds].count(c) for fold in range(n_folds)] for c in counts
    }
    assert sampling.allocate_round_robin(counts, n_folds) == expected


def test_sample_has_exact_class_counts_and_is_determined_by_seed(population):
    sample = sampling.stratified_sample(population, KEY, "label", 700, seed=42)
    assert class_counts(sample, "label") == {0: 661, 1: 39}
    reordered = population.repartition(5).sortWithinPartitions("id", ascending=False)
    assert rows(
        sampling.stratified_sample(reordered, KEY, "label", 700, seed=42)
    ) == rows(sample)
    other_sample = sampling.stratified_sample(population, KEY, "label", 700, seed=43)
    assert len(set(rows(other_sample)) & set(rows(sample))) < 100


def test_sample_is_unchanged_when_hash_cutoffs_are_outside_expected_range(
    population, monkeypatch
):
    expected = rows(sampling.stratified_sample(population, KEY, "label", 700, seed=42))
    monkeypatch.setattr(
        sampling, "as_fraction", lambda hashed: F.when(hashed > 0, 9).otherwise(8)
    )
    assert (
        rows(sampling.stratified_sample(population, KEY, "label", 700, seed=42))
        == expected
    )


def test_splits_and_folds_are_exact_balanced_and_independent(population):
    split = sampling.stratified_split(population, KEY, "label", 0.2, seed=42)
    result = to_pandas(sampling.stratified_folds(split, KEY, "label", 5, seed=42))
    assert pd.crosstab(result.label, result.split).values.tolist() == [
        [1888, 7554],
        [112, 446],
    ]
    assert result.fold.value_counts().to_dict() == dict.fromkeys(range(1, 6), 2_000)
    assert result.groupby("fold").label.sum().tolist() == [111, 111, 112, 112, 112]
    for grouping in (result.split, result.id // 2_000, result.id % 5):
        fold_fractions = pd.crosstab(grouping, result.fold, normalize="index")
        assert np.allclose(fold_fractions, 0.2, atol=0.04)


def test_sample_supports_multiclass_string_labels_and_composite_key(spark):
    df = spark.range(90).selectExpr(
        "string(id % 7) AS a", "id DIV 7 AS b", "chr(97 + id DIV 40) AS c"
    )
    sample = sampling.stratified_sample(df, ["a", "b"], "c", 9, seed=1)
    assert class_counts(sample, "c") == {"a": 4, "b": 4, "c": 1}


def test_class_with_fewer_rows_than_folds(spark):
    df = table(spark, id=range(8), label=[0] * 7 + [1])
    folds = to_pandas(sampling.stratified_folds(df, KEY, "label", 5, seed=1))
    assert folds.groupby("label").fold.apply(sorted).tolist() == [
        [1, 1, 2, 2, 3, 4, 5],
        [3],
    ]


def test_capped_sample_keeps_all_rows_of_small_classes_and_drops_unlisted_classes(
    population,
):
    both_classes = sampling.capped_class_sample(
        population, KEY, "label", {0: 500, 1: 600}, seed=1
    )
    assert class_counts(both_classes, "label") == {0: 500, 1: 558}
    positives_only = sampling.capped_class_sample(
        population, KEY, "label", {1: 1}, seed=1
    )
    assert class_counts(positives_only, "label") == {1: 1}


@pytest.mark.parametrize(
    ("ids", "labels", "size", "message"),
    [
        ([1, 2, 3, 4], [0, 0, 1, 1], 4, "must have"),
        ([1, 2, 3, 4], [0, 0, 0, 1], 2, "class 1 has fewer than two rows"),
        ([1, 1, 2, 2], [0, 0, 1, 1], 2, "not a unique key"),
    ],
)
def test_stratified_sample_rejects_invalid_input(spark, ids, labels, size, message):
    with pytest.raises(ValueError, match=message):
        sampling.stratified_sample(
            table(spark, id=ids, label=labels), KEY, "label", size, seed=1
        )


def test_balanced_weights(spark):
    weighted = with_balanced_weights(table(spark, label=[0] * 94 + [1] * 6), "label")
    assert dict(rows(weighted)) == pytest.approx({0: 100 / 188, 1: 100 / 12})


def test_stratified_sample_query_returns_seven_percent(spark, odd_dir):
    _, labels = read_labelled_features(odd_dir)
    sample = dict(rows(queries.stratified_sample(spark, odd_dir)))
    size = math.ceil(7 * len(labels) / 100)
    assert Counter(sample.values()) == sampling.allocate_largest_remainder(
        Counter(labels), size
    )
    assert sample.items() <= labels.to_dict().items()


def test_every_labelled_frame_gets_one_split_and_one_fold(spark, odd_dir):
    _, labels = read_labelled_features(odd_dir)
    split = rows(queries.stratified_split(spark, odd_dir))
    folds = rows(queries.stratified_folds(spark, odd_dir))
    assert (
        [row[:2] for row in split]
        == [row[:2] for row in folds]
        == sorted(labels.items())
    )
    assert Counter(row[2] for row in split)["test"] == math.ceil(len(labels) / 5)
    expected_counts = Counter(
        (label, i % 5 + 1) for i, label in enumerate(sorted(labels))
    )
    assert Counter(row[1:] for row in folds) == expected_counts


def test_capped_sample_and_position_hexbin_are_consistent(spark, data_dir):
    x, labels = read_labelled_features(data_dir)
    sample = to_pandas(queries.capped_class_sample(spark, data_dir)).set_index(
        "frame_id"
    )
    assert sample.index.is_unique
    assert sample.label.value_counts().to_dict() == {0: 10_000, 1: labels.sum()}
    position_cols = ["ball_pos_x", "ball_pos_y"]
    pd.testing.assert_frame_equal(
        sample[position_cols], x.loc[sample.index, position_cols]
    )
    cells = to_pandas(queries.capped_ball_position_hexbin(spark, data_dir))
    assert cells.groupby("label").n.sum().to_dict() == Counter(sample.dropna().label)
    assert cells.groupby("label").share.sum().tolist() == pytest.approx([1, 1])
    assert cells.groupby(["hex_u", "hex_v"])[["cx", "cy"]].nunique().max().tolist() == [
        1,
        1,
    ]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_sampled_rates_are_within_sampling_error(spark, tables, request):
    input_dir = request.getfixturevalue(tables)
    exact = run_sql_definition("scoring_rate_by_goal_distance", input_dir).to_pandas()
    exact = exact[exact.target == "A"].set_index("bin").reindex(range(25), fill_value=0)
    sampled = to_pandas(
        queries.sampled_rate_by_goal_distance(spark, input_dir)
    ).set_index("bin")
    assert sorted(sampled.index) == list(range(25))
    expected = exact.n * sampled.n_sample / len(read_labelled_features(input_dir)[1])
    assert ((sampled.n - expected).abs() <= 5 * expected**0.5 + 5).all()
    assert ((sampled.rate_pct - exact.rate_pct).abs() * sampled.n**0.5).max() <= 250
    assert (sampled.rate_pct.isna() == (sampled.n == 0)).all()
