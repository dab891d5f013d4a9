"""Table shape and single-pass summary statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.missing import finite
from framelens.operators.reshape import (
    restore_series_names,
    stack_columns,
    with_empty_groups,
)

# The sketch is exact for up to this many values. Beyond that, the median's rank error is within
# 0.02% with 99% confidence, and an error of 0.1% would be over ten standard deviations.
SKETCH_SIZE = 16_384

# Pre-merge sketches in this many groups so that no single task receives every partition's sketch.
NUM_MERGE_GROUPS = 1_024


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.select(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols")
    )


def column_mean(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``mean`` of the finite values of ``column``."""
    return df.select(F.avg(finite(column)).alias("mean"))


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each column.

    Returns ``column_name``, ``n_rows``, ``n_missing``, ``min_value``, ``max_value`` and ``mean``.
    """
    summary = (
        stack_columns(df, columns)
        .withColumn("value", finite("value"))
        .groupBy("series")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
        )
    )
    return _label_column_summary(summary, columns, counts=["n_rows", "n_missing"])


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the median of each column with a KLL sketch.

    Returns ``column_name``, the exact ``n`` and ``n_missing``, and the approximate ``median``.
    """
    sketches = [
        F.struct(
            F.count(x).alias("n"), F.kll_sketch_agg_double(x, SKETCH_SIZE).alias("kll")
        )
        for x in map(finite, columns)
    ]
    n = F.sum("sketch.n")
    merged = F.kll_merge_agg_double("sketch.kll", SKETCH_SIZE)
    medians = (
        df.withColumn("_lane", F.spark_partition_id() % NUM_MERGE_GROUPS)
        .groupBy("_lane")
        .agg(F.count("*").alias("n_rows"), F.array(*sketches).alias("sketches"))
        .select("n_rows", F.posexplode("sketches").alias("series", "sketch"))
        .groupBy("series")
        .agg(
            n.alias("n"),
            (F.sum("n_rows") - n).alias("n_missing"),
            F.when(n > 0, F.kll_sketch_get_quantile_double(merged, F.lit(0.5))).alias(
                "median"
            ),
        )
    )
    return _label_column_summary(medians, columns, counts=["n", "n_missing"])


def _label_column_summary(
    summary: DataFrame, columns: Sequence[str], counts: Sequence[str]
) -> DataFrame:
    series_keys = [(series,) for series in range(len(columns))]
    filled = with_empty_groups(summary, ["series"], series_keys, counts)
    return restore_series_names(filled, columns, "column_name")
