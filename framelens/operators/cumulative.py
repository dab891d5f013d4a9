"""Cumulative class counts over sorted values, for groups of any size.

A window over a whole group would run in a single task, so values are range-partitioned into slices
with similar row counts. Windows run within each slice, and a second window over the slice totals
gives each slice its offset. Slice boundaries affect only load balancing, never the results.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns, cumulative_window
from framelens.functions.labels import count_negatives, count_positives
from framelens.runtime import get_shuffle_partitions

SLICES_PER_PARTITION = 8
MAX_SLICES = 32_768
SKETCHED_SHARE = 0.02

CLASSES = ("neg", "pos")


def class_count_aggregates() -> list[Column]:
    """Return the aggregates ``neg`` and ``pos``, which count rows with ``label`` 0 and 1."""
    return [count_negatives().alias("neg"), count_positives().alias("pos")]


def counts_by_value(
    df: DataFrame, column: str, by: Sequence[str], **counts: Column
) -> DataFrame:
    """Aggregate to one row per group and distinct value of ``column``, which must be finite.

    Returns ``by``, ``value``, its ``slice``, the ``class_count_aggregates`` and any additional
    named ``counts``. Rows with equal values are partially aggregated before the shuffle.
    """
    value = F.col(column).cast("double").alias("value")
    value_counts = df.groupBy(*by, value).agg(
        *class_count_aggregates(), *alias_columns(counts)
    )
    return assign_range_slices(value_counts, spread_like=df.select(value))


def assign_range_slices(value_counts: DataFrame, spread_like: DataFrame) -> DataFrame:
    """Bucket each ``value`` into a ``slice``, split at approximate quantiles of ``spread_like``."""
    bucketizer = Bucketizer(
        splits=_compute_slice_boundaries(spread_like),
        inputCol="value",
        outputCol="slice",
    )
    # Making the slice non-nullable stops joins from recomputing it in a filter on every input row.
    slice_id = F.coalesce(F.col("slice").cast("int"), F.lit(0))
    return bucketizer.transform(value_counts).withColumn("slice", slice_id)


def add_cumulative_counts(
    counts: DataFrame, by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Add running counts, group totals and the next row to the output of ``counts_by_value``.

    ``cum_neg`` and ``cum_pos`` count up to and including the value, ``n_neg`` and ``n_pos`` are the
    group totals, and ``next`` is a struct of the next row's ``value``, ``neg`` and ``pos``.
    """
    sort_order, first_by = (F.desc, F.max_by) if descending else (F.asc, F.min_by)
    slice_keys = [*by, "slice"]
    struct_fields = ("value", *CLASSES)

    offset_window = cumulative_window(by, sort_order("slice"))
    group_window = Window.partitionBy(*by)
    first_row = F.struct(
        *(first_by(name, "value").alias(name) for name in struct_fields)
    )
    slice_stats = (
        counts.groupBy(*slice_keys)
        .agg(*(F.sum(c).alias(c) for c in CLASSES), first_row.alias("head"))
        .select(
            *slice_keys,
            *(
                (F.sum(c).over(offset_window) - F.col(c)).alias(f"earlier_{c}")
                for c in CLASSES
            ),
            *(F.sum(c).over(group_window).alias(f"n_{c}") for c in CLASSES),
            F.lead("head")
            .over(group_window.orderBy(sort_order("slice")))
            .alias("next_head"),
        )
    )

    slice_window = cumulative_window(slice_keys, sort_order("value"))
    next_row = F.lead(F.struct(*struct_fields)).over(
        Window.partitionBy(*slice_keys).orderBy(sort_order("value"))
    )
    # A shuffle hash join leaves the rows partitioned by slice, which the windows need anyway.
    return counts.join(slice_stats.hint("shuffle_hash"), slice_keys).select(
        *counts.columns,
        *(
            (F.col(f"earlier_{c}") + F.sum(c).over(slice_window)).alias(f"cum_{c}")
            for c in CLASSES
        ),
        "n_neg",
        "n_pos",
        F.coalesce(next_row, "next_head").alias("next"),
    )


def _compute_slice_boundaries(values: DataFrame) -> list[float]:
    num_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(values.sparkSession), MAX_SLICES
    )
    boundaries = values.sample(SKETCHED_SHARE, seed=0).approxQuantile(
        "value",
        [i / num_slices for i in range(1, num_slices)],
        relativeError=1 / num_slices,
    )
    # Bucketizer requires at least one inner split, which a very small input may not produce.
    return sorted({-math.inf, 0.0, *boundaries, math.inf})
