"""Gaussian kernel density estimation with a per-value cost independent of the grid size.

This is the fast Gauss transform in its Taylor form (Yang, Duraiswami, Gumerov and Davis, 2003).
Values are binned into narrow cells. For a value at offset d and a grid point at offset t from a
cell's centre, both in bandwidths,

    exp(-(t - d)^2 / 2) = exp(-t^2 / 2) * sum over k of t^k * [d^k / k! * exp(-d^2 / 2)].

The bracketed term does not depend on t, so a plain aggregation sums it per cell and power. Only
these coefficients, rather than the individual values, are then expanded over the grid.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.operators.lookup import LookupTable
from framelens.operators.quantiles import select_finite_values

# Truncation error is below double-precision rounding error at degree 12, and within 0.5% at 2.
EXACT_DEGREE = 12
APPROX_DEGREE = 2

# In bandwidths: the maximum cell width, and the distance at which the kernel underflows to zero.
MAX_CELL_WIDTH = 0.25
KERNEL_CUTOFF = 39.0


def class_density(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    num_points: int,
    degree: int = EXACT_DEGREE,
) -> DataFrame:
    """Estimate each group's density at ``num_points`` evenly spaced grid points.

    The grid extends half the group's range past its minimum and maximum, and the bandwidth follows
    Scott's rule. Missing values and groups with fewer than two distinct values are skipped.
    Returns ``by``, the grid index ``i``, its coordinate ``x`` and ``density``.
    """
    if num_points < 2 or degree < 0 or degree % 2:
        raise ValueError(
            "a density needs two or more points, and an even degree to stay positive"
        )
    values = select_finite_values(df, column, by)
    curve_params = LookupTable.of(_compute_curve_params(values, by, num_points))
    cells = _aggregate_cell_terms(curve_params.join(values, by), by, degree)
    grid = curve_params.table.select(
        *by, F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))), F.lit(0.0)
    )
    kernel_sums = (
        _compute_kernel_contributions(
            curve_params.join(cells, by), by, num_points, degree
        )
        .union(grid)
        .groupBy(*by, "i")
        .agg(F.sum("mass").alias("mass"))
    )
    normaliser = F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return curve_params.join(kernel_sums, by).select(
        *by,
        "i",
        (F.col("start") + F.col("i") * F.col("step")).alias("x"),
        (F.col("mass") / normaliser).alias("density"),
    )


def _compute_curve_params(
    values: DataFrame, by: Sequence[str], num_points: int
) -> DataFrame:
    """Compute each group's row count, bandwidth, grid start and step, and cell width."""
    n = F.count("*")
    span = F.max("value") - F.min("value")
    curve_params = values.groupBy(*by).agg(
        n.alias("n"),
        (F.stddev_samp("value") * F.pow(n, -0.2)).alias("bandwidth"),
        (F.min("value") - span / 2).alias("start"),
        (2 * span / (num_points - 1)).alias("step"),
    )
    # On a coarse grid, even the point of highest density may be far out in the kernel tails.
    # Narrower cells keep the Taylor series accurate at that distance.
    bandwidth = F.col("bandwidth")
    step = F.col("step")
    max_grid_distance = F.least(step / bandwidth / 2, F.lit(KERNEL_CUTOFF))
    shrink_factor = F.greatest(max_grid_distance / 2, F.lit(1.0))
    return curve_params.where(step > 0).withColumn(
        "cell_width", MAX_CELL_WIDTH * bandwidth / shrink_factor
    )


def _aggregate_cell_terms(
    values: DataFrame, by: Sequence[str], degree: int
) -> DataFrame:
    """Compute the Taylor coefficients ``term0``, ``term1``, ... for each non-empty ``cell``."""
    offset = F.col("value") - F.col("start")
    width = F.col("cell_width")
    d = F.col("d")
    terms, weighted_power = [], F.col("kernel")
    for k in range(degree + 1):
        terms.append((F.sum(weighted_power) / math.factorial(k)).alias(f"term{k}"))
        weighted_power *= d
    return (
        values.withColumn("cell", F.floor(offset / width + 0.5))
        .withColumn("d", (offset - F.col("cell") * width) / F.col("bandwidth"))
        .withColumn("kernel", F.exp(-d * d / 2))
        .groupBy(*by, "cell")
        .agg(*terms)
    )


def _compute_kernel_contributions(
    cells: DataFrame, by: Sequence[str], num_points: int, degree: int
) -> DataFrame:
    """Compute the kernel ``mass`` each cell adds to each grid point ``i`` within the cutoff."""
    bandwidth = F.col("bandwidth")
    step = F.col("step")
    t = F.col("t")
    centre = F.col("cell") * F.col("cell_width")
    cutoff = KERNEL_CUTOFF * bandwidth
    min_index = F.greatest(F.floor((centre - cutoff) / step), F.lit(0)).cast("int")
    max_index = F.least(F.ceil((centre + cutoff) / step), F.lit(num_points - 1)).cast(
        "int"
    )
    polynomial = F.col(f"term{degree}")
    for k in reversed(range(degree)):
        polynomial = F.col(f"term{k}") + t * polynomial
    return (
        cells.withColumn("i", F.explode(F.sequence(min_index, max_index)))
        .withColumn("t", (F.col("i") * step - centre) / bandwidth)
        .select(*by, "i", (F.exp(-t * t / 2) * polynomial).alias("mass"))
    )
