"""Exact order statistics without sorting a group or holding it in memory.

Each pass builds a histogram, which Spark partially aggregates before the shuffle, and keeps only
the buckets that contain a target rank. The next pass subdivides those, until each has one distinct
value. Tens of millions of values typically take two passes, and a trillion take three.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns, cumulative_window
from framelens.functions.missing import is_finite
from framelens.operators.lookup import LookupTable

FIRST_PASS_RESOLUTION = 1_024
BUCKETS_PER_PASS = 65_536
MAX_VALUES_TO_SORT = 1_000_000
MAX_SMALL_GROUP = 100_000


def select_finite_values(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Select ``by`` and ``column`` as ``value``, dropping null keys and non-finite values."""
    values = df.select(*by, F.col(column).cast("double").alias("value")).where(
        is_finite("value")
    )
    for name in by:
        values = values.where(F.isnotnull(name))
    return values


def magnitude_bucket(value: Column, resolution: int) -> Column:
    """Return a bucket ID that is monotonic in ``value`` and covers all doubles without a data scan.

    There are ``resolution`` buckets per sign. For many orders of magnitude around 1, their relative
    width is about ``35 / resolution``. Square roots are used as they are much faster than a log.
    """
    eighth_root = F.sqrt(F.sqrt(F.sqrt(F.abs(value.cast("double")))))
    return F.floor(
        F.signum(value) * (resolution - resolution / (1 + eighth_root))
    ).cast("int")


def order_statistics(
    values: DataFrame,
    by: Sequence[str],
    ranks: Column,
    initial_buckets: Sequence[Column] = (),
) -> DataFrame:
    """Find the ``value`` at the given ranks within each group.

    ``ranks`` is an array of zero-based ranks and may reference the group size ``n``.
    ``initial_buckets`` are columns that together split the value range into intervals; a caller
    that knows roughly where the ranks fall can use them to save a pass.

    Returns ``by``, ``n``, ``rank``, ``value`` and ``ties``, the number of rows with that value.
    """
    if not by:
        raise ValueError("order statistics need at least one grouping column")
    value = F.col("value")
    lo = F.col("lo")
    hi = F.col("hi")
    histogram = (
        _histogram(
            values,
            by,
            initial_buckets or [magnitude_bucket(value, FIRST_PASS_RESOLUTION)],
        )
        .withColumn("n", F.sum("size").over(Window.partitionBy(*by)))
        .withColumns({"before": F.lit(0), "ranks": F.array_distinct(ranks)})
    )
    passes = []
    while True:
        passes.append(LookupTable.of(_find_rank_buckets(histogram, by)))
        unresolved = passes[-1].where(lo < hi)
        if unresolved.table.isEmpty():
            break
        candidates = unresolved.join(values, by).where(value.between(lo, hi))
        histogram = _histogram(
            candidates, [*by, "n", "before", "ranks"], _refine_buckets()
        )

    resolved = reduce(DataFrame.union, [lookup.table for lookup in passes]).where(
        lo == hi
    )
    if all(lookup.is_small for lookup in passes):
        resolved = resolved.coalesce(1)
    return resolved.select(
        *by,
        "n",
        F.explode("ranks").alias("rank"),
        lo.alias("value"),
        F.col("size").alias("ties"),
    )


def exact_quantiles(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for a small number of large groups.

    Quantile p is linearly interpolated at position p * (n - 1). Missing values are ignored.
    Returns ``by``, ``n`` and one column per named probability.
    """
    positions = {name: float(p) * (F.col("n") - 1) for name, p in probabilities.items()}
    ranks = F.array(*map(F.floor, positions.values()), *map(F.ceil, positions.values()))
    order_stats = order_statistics(select_finite_values(df, column, by), by, ranks)
    quantiles = [
        _interpolate_quantile(pos).alias(name) for name, pos in positions.items()
    ]
    return order_stats.groupBy(*by, "n").agg(*quantiles)


def quantiles_of_many_groups(
    df: DataFrame, column: str, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute the same result as ``exact_quantiles``, optimized for mostly small groups.

    Group sizes are counted first. Small groups use Spark's ``percentile``, which holds a group in
    memory but needs only one shuffle. Large groups use the multi-pass histogram algorithm.
    """
    values = select_finite_values(df, column, by)
    group_sizes = values.groupBy(*by).count()
    large_keys = LookupTable.of(
        group_sizes.where(F.col("count") > MAX_SMALL_GROUP).select(*by)
    )
    if large_keys.table.isEmpty():
        return _builtin_quantiles(values, by, probabilities, F.percentile)
    small_df = _builtin_quantiles(
        large_keys.join(values, by, "anti"), by, probabilities, F.percentile
    )
    large_df = exact_quantiles(
        large_keys.join(values, by, "semi"), "value", by, probabilities
    )
    return small_df.unionByName(large_df)


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Estimate quantiles in one pass with mergeable sketches, to within ``rank_error * n`` ranks.

    Returns ``by``, the exact ``n``, ``min_value`` and ``max_value``, and the named quantiles.
    """
    values = select_finite_values(df, column, by)
    percentile_fn = partial(F.percentile_approx, accuracy=round(1 / rank_error))
    return _builtin_quantiles(
        values,
        by,
        probabilities,
        percentile_fn,
        min_value=F.min("value"),
        max_value=F.max("value"),
    )


def _builtin_quantiles(
    values: DataFrame,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    percentile_fn: Callable[[str, list[float]], Column],
    **extra_aggs: Column,
) -> DataFrame:
    percentiles = percentile_fn("value", [float(p) for p in probabilities.values()])
    quantiles = [percentiles[i].alias(name) for i, name in enumerate(probabilities)]
    return values.groupBy(*by).agg(
        F.count("*").alias("n"), *alias_columns(extra_aggs), *quantiles
    )


def _histogram(
    values: DataFrame, keys: Sequence[str], buckets: Sequence[Column]
) -> DataFrame:
    return values.groupBy(*keys, *buckets).agg(
        F.count("*").alias("size"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )


def _refine_buckets() -> list[Column]:
    """Split the range ``lo`` to ``hi`` into equal-width buckets, or by value if it has few rows."""
    value = F.col("value")
    lo = F.col("lo").cast("double")
    sub_bucket = F.floor(F.try_divide(value - lo, F.col("hi") - lo) * BUCKETS_PER_PASS)
    # Equal-width buckets alone would converge slowly on a range spanning many orders of magnitude.
    order_of_magnitude = [F.signum(value), F.floor(F.log2(F.abs(value.cast("double"))))]
    exact_value = F.when(
        (F.col("size") <= MAX_VALUES_TO_SORT) | sub_bucket.isNull(), value
    )
    return [sub_bucket, *order_of_magnitude, exact_value]


def _find_rank_buckets(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the buckets containing a target rank, with the count of lower values as ``before``."""
    before, size = F.col("before"), F.col("size")
    offset_in_parent = F.sum(size).over(cumulative_window([*by, "before"], "lo")) - size
    ranks_in_bucket = F.filter(
        "ranks", lambda rank: rank.between(before, before + size - 1)
    )
    return (
        histogram.select(*by, "n", "lo", "hi", "size", "before", "ranks")
        .withColumn("before", before + offset_in_parent)
        .withColumn("ranks", ranks_in_bucket)
        .where(F.size("ranks") > 0)
    )


def _interpolate_quantile(place: Column) -> Column:
    lower = F.max(F.when(F.col("rank") == F.floor(place), F.col("value")))
    upper = F.max(F.when(F.col("rank") == F.ceil(place), F.col("value")))
    fraction = place - F.floor(place)
    return F.when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
