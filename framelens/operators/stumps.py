"""Decision stumps: the threshold on each feature that best separates two classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import cumulative_window
from framelens.operators.cumulative import (
    CLASSES,
    class_count_aggregates,
    add_cumulative_counts,
    assign_range_slices,
)
from framelens.operators.lookup import LookupTable
from framelens.operators.quantiles import magnitude_bucket
from framelens.operators.reshape import restore_series_names, stack_columns
from framelens.runtime import materialize

# Gains within this tolerance are ties, which are broken by the lowest threshold.
GAIN_TOLERANCE = 1e-12

BUCKET_RESOLUTION = 4_096


def find_best_stumps(
    df: DataFrame, features: Sequence[str], min_leaf: int
) -> DataFrame:
    """Find the best split per feature that leaves at least ``min_leaf`` rows on each side.

    Candidate thresholds are the midpoints of adjacent values. ``df`` must have a binary ``label``
    and no missing values. The gain is the decrease in class-balanced weighted Gini impurity.
    Returns ``feature``, ``threshold``, ``gain``, ``n_left`` and ``n_left_pos``.
    """
    values = _collapse_pruned_buckets(
        stack_columns(df, features, keep=["label"]), min_leaf
    )
    counts = materialize(
        values.groupBy("series", "value").agg(*class_count_aggregates()), "stumps"
    )

    value, next_value, left_neg, left_pos = map(
        F.col, ["value", "next.value", "cum_neg", "cum_pos"]
    )
    midpoint = (value + next_value) / 2
    stump_cols = {
        # The midpoint of two adjacent doubles may round up to the value that belongs on the right.
        "threshold": F.when(midpoint < next_value, midpoint).otherwise(value),
        "gain": _gini_gain(left_pos, left_neg),
        "n_left": left_neg + left_pos,
        "n_left_pos": left_pos,
    }
    best_stumps = (
        add_cumulative_counts(
            assign_range_slices(counts, spread_like=counts), ["series"]
        )
        .where((F.least("n_neg", "n_pos") > 0) & _satisfies_min_leaf(min_leaf))
        .withColumns(stump_cols)
        .transform(_prune_candidates, ["series", "slice"])
        .transform(_prune_candidates, ["series"])
        .groupBy("series")
        .agg(*(F.min_by(name, value).alias(name) for name in stump_cols))
    )
    return restore_series_names(best_stumps, features, "feature")


def _collapse_pruned_buckets(values: DataFrame, min_leaf: int) -> DataFrame:
    """Collapse a bucket to one value if no threshold within or adjacent to it can be optimal.

    The gain is convex in the two left-side class counts, so within a bucket it is bounded by its
    value at the four extremes of those counts. A bucket is pruned if a split between two buckets
    exceeds that bound. All rows are retained, but far fewer distinct values remain to be sorted.
    """
    bucketed = values.withColumn(
        "bucket", magnitude_bucket(F.col("value"), BUCKET_RESOLUTION)
    )
    series_window = Window.partitionBy("series")
    cum_window = cumulative_window(["series"], "bucket")
    left_neg = F.col("cum_neg")
    left_pos = F.col("cum_pos")
    corner_gains = [
        _gini_gain(pos, neg)
        for pos in (left_pos - F.col("pos"), left_pos)
        for neg in (left_neg - F.col("neg"), left_neg)
    ]
    best_gain = F.max(
        F.when(_satisfies_min_leaf(min_leaf), _gini_gain(left_pos, left_neg))
    ).over(series_window)
    pruned_buckets = (
        bucketed.groupBy("series", "bucket")
        .agg(*class_count_aggregates(), F.min("value").alias("stand_in"))
        .withColumns({f"cum_{c}": F.sum(c).over(cum_window) for c in CLASSES})
        .withColumns({f"n_{c}": F.sum(c).over(series_window) for c in CLASSES})
        .withColumn("shortfall", best_gain - F.greatest(*corner_gains))
        .where(F.col("shortfall") > 2 * GAIN_TOLERANCE)
        .select("series", "bucket", "stand_in")
    )
    return (
        LookupTable.of(pruned_buckets)
        .join(bucketed, ["series", "bucket"], "left")
        .select("series", F.coalesce("stand_in", "value").alias("value"), "label")
    )


def _satisfies_min_leaf(min_leaf: int) -> Column:
    n_left = F.col("cum_neg") + F.col("cum_pos")
    return F.least(n_left, F.col("n_neg") + F.col("n_pos") - n_left) >= max(min_leaf, 1)


def _gini_gain(left_pos: Column, left_neg: Column) -> Column:
    pos_frac = F.try_divide(left_pos, "n_pos")
    neg_frac = F.try_divide(left_neg, "n_neg")
    return (
        0.5
        - _weighted_gini(pos_frac, neg_frac)
        - _weighted_gini(1 - pos_frac, 1 - neg_frac)
    )


def _weighted_gini(pos_frac: Column, neg_frac: Column) -> Column:
    return F.coalesce(
        F.try_divide(pos_frac * neg_frac, pos_frac + neg_frac), F.lit(0.0)
    )


def _prune_candidates(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep candidates within tolerance of the best gain that improve on all lower thresholds."""
    gain = F.col("gain")
    window = Window.partitionBy(*keys).orderBy("value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_near_best = gain >= F.max(gain).over(full_window) - GAIN_TOLERANCE
    is_improvement = F.coalesce(gain > F.max(gain).over(preceding_window), F.lit(True))
    flagged = candidates.withColumn("contends", is_near_best & is_improvement)
    return flagged.where(F.col("contends")).drop("contends")
