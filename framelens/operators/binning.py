"""Equal-width, right-closed bins over a column's observed range, and positive rates per bin."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns, array_literal
from framelens.functions.labels import count_positives, is_binary, percentage
from framelens.functions.missing import is_finite
from framelens.operators.reshape import (
    restore_series_names,
    stack_columns,
    stack_pairs,
    with_empty_groups,
)

# Extend the first bin by this fraction of the range so that it includes the minimum.
EDGE_MARGIN = 0.001


@dataclass(frozen=True)
class Bins:
    """``count`` right-closed bins, where edge i is ``start + i * width``."""

    start: float
    width: float
    count: int
    lowest_edge: float

    @classmethod
    def spanning(cls, min_value: float, max_value: float, count: int) -> Self:
        """Create bins from ``min_value`` to ``max_value``, padding both ends if they are equal."""
        if count < 1:
            raise ValueError(f"the number of bins must be positive, not {count}")
        if min_value < max_value:
            span = max_value - min_value
            return cls(min_value, span / count, count, min_value - EDGE_MARGIN * span)
        margin = EDGE_MARGIN * (abs(min_value) or 1.0)
        start = min_value - margin
        end = max_value + margin
        return cls(start, (end - start) / count, count, start)

    @property
    def edges(self) -> list[float]:
        """The ``count + 1`` bin edges."""
        return [
            self.lowest_edge,
            *(self.start + i * self.width for i in range(1, self.count + 1)),
        ]

    @property
    def has_distinct_edges(self) -> bool:
        """Whether the bin width is large relative to the floating-point error in the edges."""
        return self.width > 16 * math.ulp(abs(self.start) + self.count * self.width)


def fit_bins(df: DataFrame, counts: Mapping[str, int]) -> dict[str, Bins]:
    """Fit ``counts[column]`` bins per column in one scan, omitting those with no finite values."""
    columns = list(counts)
    values = stack_columns(df, columns).where(is_finite("value"))
    ranges = values.groupBy("series").agg(F.min("value"), F.max("value"))
    return {
        columns[series]: Bins.spanning(float(lo), float(hi), counts[columns[series]])
        for series, lo, hi in sorted(ranges.collect())
    }


def equal_width_bins(
    df: DataFrame, bins: Mapping[str, Bins], outputs: Mapping[str, str]
) -> DataFrame:
    """Add zero-based bin index columns. ``outputs`` maps each output name to its input column.

    Missing values get a null index. Values outside the fitted range are clamped to the nearest bin.
    """
    index_cols = {
        output: F.when(
            is_finite(column), _bin_index(F.col(column), [bins.get(column)], 0)
        )
        for output, column in outputs.items()
    }
    return df.withColumns(index_cols)


def bin_midpoints(df: DataFrame, counts: Mapping[str, int]) -> DataFrame:
    """Compute histograms, including empty bins. ``counts`` maps each column to its number of bins.

    Returns ``feature``, ``bin``, ``bin_lo``, ``bin_hi``, ``bin_mid`` and the row count ``n``.
    """
    fitted_bins = fit_bins(df, counts)
    bins = [fitted_bins.get(column) for column in counts]
    bin_keys = [
        (series, i) for series, b in enumerate(bins) if b for i in range(b.count)
    ]
    histogram = (
        _assign_bins(stack_columns(df, counts), bins)
        .groupBy("series", "bin")
        .agg(F.count("*").alias("n"))
        .transform(with_empty_groups, ["series", "bin"], bin_keys, counts=["n"])
        .select("series", "bin", *alias_columns(_bin_bounds(bins)), "n")
    )
    return restore_series_names(histogram, counts, "feature")


def rate_by_bin(
    df: DataFrame,
    targets: Mapping[str, tuple[str, str]],
    num_bins: int,
    name: str = "target",
) -> DataFrame:
    """Compute the positive rate per bin for each (column, binary label) pair in ``targets``.

    Bins are fitted on all rows, but only labels 0 and 1 are counted. All targets share two scans.
    Returns ``name``, ``bin``, ``bin_mid``, ``n``, ``n_pos`` and ``rate_pct`` for non-empty bins.
    """
    pairs = list(targets.values())
    fitted_bins = fit_bins(df, {column: num_bins for column, _ in pairs})
    bins = [fitted_bins.get(column) for column, _ in pairs]
    rates = (
        _assign_bins(stack_pairs(df, pairs).where(is_binary("label")), bins)
        .groupBy("series", "bin")
        .agg(
            _bin_bounds(bins)["bin_mid"].alias("bin_mid"),
            F.count("*").alias("n"),
            count_positives().alias("n_pos"),
        )
        .withColumn("rate_pct", percentage("n_pos", "n"))
    )
    return restore_series_names(rates, targets, name)


def rates_by_shared_bin(
    df: DataFrame, column: str, labels: Mapping[str, str], num_bins: int
) -> DataFrame:
    """Run ``rate_by_bin`` on one set of bins. ``labels`` maps target names to label columns."""
    return rate_by_bin(
        df, {target: (column, label) for target, label in labels.items()}, num_bins
    )


def _bin_index(
    value: Column, bins: Sequence[Bins | None], series: Column | int
) -> Column:
    """Return the number of inner edges of ``bins[series]`` that are strictly below ``value``."""

    def get_bin_param(
        getter: Callable[[Bins], object], element_type: str = "double"
    ) -> Column:
        return array_literal([b and getter(b) for b in bins], element_type)[series]

    if not all(b.has_distinct_edges for b in bins if b):
        inner_edges = get_bin_param(lambda b: b.edges[1:-1], "array<double>")
        return F.array_size(F.filter(inner_edges, lambda edge: edge < value))
    start = get_bin_param(lambda b: b.start)
    width = get_bin_param(lambda b: b.width)
    # Division finds the nearest edge, but is too imprecise to tell which side the value is on.
    nearest_edge = F.rint((value - start) / width)
    index = nearest_edge - F.when(value > start + nearest_edge * width, 0.0).otherwise(
        1.0
    )
    min_index = get_bin_param(lambda b: 0)
    max_index = get_bin_param(lambda b: b.count - 1)
    return F.greatest(min_index, F.least(index, max_index)).cast("int")


def _assign_bins(stacked_df: DataFrame, bins: Sequence[Bins | None]) -> DataFrame:
    """Filter to finite values and add ``bin``, using the bins fitted for each ``series``."""
    index = _bin_index(F.col("value"), bins, F.col("series"))
    return stacked_df.where(is_finite("value")).withColumn("bin", index)


def _bin_bounds(bins: Sequence[Bins | None]) -> dict[str, Column]:
    edges = array_literal([b and b.edges for b in bins], "array<double>")[
        F.col("series")
    ]
    lo = edges[F.col("bin")]
    hi = edges[F.col("bin") + 1]
    return {"bin_lo": lo, "bin_hi": hi, "bin_mid": (lo + hi) / 2}
