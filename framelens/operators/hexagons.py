"""Hexagonal binning of 2D points."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns
from framelens.functions.missing import is_finite
from framelens.operators.lookup import LookupTable

# A zero-width range is widened by this fraction of its value; x is always padded slightly.
FLAT_RANGE_MARGIN = 0.1
X_PADDING = 1e-9


def hexbin_counts(
    df: DataFrame,
    x: str,
    y: str,
    grid_size: int,
    by: Sequence[str] = (),
    shared_grid: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Count points per hexagon on a grid ``grid_size`` cells wide that spans each group's extent.

    Returns ``by``; ``hex_u`` and ``hex_v``, twice the centre's grid coordinates; the centre ``cx``
    and ``cy`` in data units; the count ``n``; and any additional named ``aggregates``.
    Empty cells and points with a missing coordinate are omitted. With ``shared_grid``, all groups
    use a single grid that spans their combined extent.
    """
    points = df.where(is_finite(x) & is_finite(y))
    grid_keys = () if shared_grid else by
    grids = LookupTable.of(
        points.groupBy(*grid_keys).agg(*_grid_aggregates(x, y, grid_size))
    )
    x0, x_step, y0, y_step = map(F.col, ["_x0", "_x_step", "_y0", "_y_step"])
    return (
        grids.join(points, grid_keys)
        .withColumns({"_u": (F.col(x) - x0) / x_step, "_v": (F.col(y) - y0) / y_step})
        .withColumns(_nearest_centre(F.col("_u"), F.col("_v")))
        .groupBy(*by, "hex_u", "hex_v")
        .agg(
            (F.first(x0) + F.col("hex_u") / 2 * F.first(x_step)).alias("cx"),
            (F.first(y0) + F.col("hex_v") / 2 * F.first(y_step)).alias("cy"),
            F.count("*").alias("n"),
            *alias_columns(aggregates),
        )
    )


def _grid_aggregates(x: str, y: str, grid_size: int) -> list[Column]:
    """Return aggregates for the grid origin and steps, sized to keep hexagons nearly regular."""
    (x_lo, x_hi), (y_lo, y_hi) = _extent(x), _extent(y)
    padding = X_PADDING * (x_hi - x_lo)
    x_lo, x_hi = x_lo - padding, x_hi + padding
    grid_rows = max(1, int(grid_size / math.sqrt(3)))
    return [
        x_lo.alias("_x0"),
        ((x_hi - x_lo) / grid_size).alias("_x_step"),
        y_lo.alias("_y0"),
        ((y_hi - y_lo) / grid_rows).alias("_y_step"),
    ]


def _extent(column: str) -> tuple[Column, Column]:
    lo, hi = F.min(column), F.max(column)
    magnitude = F.when(lo == 0, 1.0).otherwise(F.abs(lo))
    margin = F.when(lo < hi, 0.0).otherwise(FLAT_RANGE_MARGIN * magnitude)
    return lo - margin, hi + margin


def _nearest_centre(u: Column, v: Column) -> dict[str, Column]:
    """Find the nearest hexagon centre on two rectangular lattices offset by half a step in u, v."""
    base_dist_sq = F.pow(u - F.rint(u), 2) + 3 * F.pow(v - F.rint(v), 2)
    offset_dist_sq = F.pow(u - F.floor(u) - 0.5, 2) + 3 * F.pow(v - F.floor(v) - 0.5, 2)
    is_base_closer = base_dist_sq < offset_dist_sq
    return {
        name: F.when(is_base_closer, 2 * F.rint(coord))
        .otherwise(2 * F.floor(coord) + 1)
        .cast("int")
        for name, coord in [("hex_u", u), ("hex_v", v)]
    }
