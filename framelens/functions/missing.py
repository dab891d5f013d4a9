"""Missing-value helpers. A value is considered missing if it is null, NaN or infinite.

Spark's aggregates skip only nulls and order NaN above every number, so values are passed through
``finite`` before any computation.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Check whether ``value`` is finite, using a range to allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Cast ``value`` to double, replacing NaN and infinite values with null."""
    value = as_column(value).cast("double")
    return F.when(F.abs(value) < math.inf, value)


def row_mean(values: Sequence[ColumnOrName]) -> Column:
    """Return the row-wise mean of the non-missing ``values``, or null if all are missing."""
    terms = [(F.abs(value) < math.inf, as_column(value)) for value in values]
    total = sum(F.when(is_present, value).otherwise(0.0) for is_present, value in terms)
    count = sum(F.when(is_present, 1.0).otherwise(0.0) for is_present, _ in terms)
    return F.try_divide(total, count)
