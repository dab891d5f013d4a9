"""Norms and distances for vectors stored as one column per axis.

The result is null if any coordinate is missing.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName, as_column

Vector = Sequence[ColumnOrName]


def vector_norm(vector: Vector) -> Column:
    """Return the Euclidean norm of ``vector``."""
    norm = F.sqrt(sum(F.pow(component, 2.0) for component in vector))
    # Equivalent to ``finite(norm)``, but evaluates the norm only once.
    infinity = F.lit(math.inf)
    return F.nullif(F.nanvl(norm, infinity), infinity)


def pair_distance(left: Vector, right: Vector) -> Column:
    """Return the Euclidean distance between two points in the same row."""
    return vector_norm(
        [as_column(a) - as_column(b) for a, b in zip(left, right, strict=True)]
    )


def distance_to_point(position: Vector, point: Sequence[float]) -> Column:
    """Return the distance from ``position`` to a fixed ``point``."""
    return pair_distance(position, [F.lit(coordinate) for coordinate in point])


def nearest_distance(position: Vector, candidates: Sequence[Vector]) -> Column:
    """Return the distance from ``position`` to the nearest candidate, ignoring missing ones."""
    distances = [pair_distance(position, candidate) for candidate in candidates]
    return F.least(*distances) if len(distances) > 1 else distances[0]
