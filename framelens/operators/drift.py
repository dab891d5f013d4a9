"""Distribution drift between the same columns of two datasets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.operators.cumulative import counts_by_value, add_cumulative_counts
from framelens.operators.reshape import (
    restore_series_names,
    stack_columns,
    with_empty_groups,
)


def compare_distributions(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare ``columns``, whose values must be finite or null, across two named datasets.

    Returns one row per ``feature`` with each dataset's non-null count, null percentage and mean,
    in columns named after the dataset. ``ks_distance`` is the exact Kolmogorov-Smirnov statistic.
    Statistics that are undefined for lack of data are null.
    """
    left_df, right_df = (
        stack_columns(df.withColumn("label", F.lit(index)), columns, ["label"])
        for index, df in enumerate(datasets.values())
    )
    stacked_df = left_df.union(right_df)
    value = F.col("value")
    in_dataset = {name: F.col("label") == index for index, name in enumerate(datasets)}
    missing_pct = F.when(value.isNull(), 100.0).otherwise(0.0)
    summaries = stacked_df.groupBy("series").agg(
        *(
            F.count(F.when(in_dataset[name], value)).alias(f"n_{name}")
            for name in datasets
        ),
        *(
            F.avg(F.when(in_dataset[name], missing_pct)).alias(f"{name}_missing_pct")
            for name in datasets
        ),
        *(
            F.avg(F.when(in_dataset[name], value)).alias(f"{name}_mean")
            for name in datasets
        ),
    )

    counts = counts_by_value(stacked_df.where(value.isNotNull()), "value", ["series"])
    cdf_diff = F.abs(
        F.try_divide("cum_neg", "n_neg") - F.try_divide("cum_pos", "n_pos")
    )
    cumulative_counts = add_cumulative_counts(counts, ["series"])
    distances = cumulative_counts.groupBy("series").agg(
        F.max(cdf_diff).alias("ks_distance")
    )

    report = summaries.join(distances, "series", "left")
    series_keys = zip(range(len(columns)))
    count_cols = [f"n_{name}" for name in datasets]
    report = with_empty_groups(report, ["series"], series_keys, count_cols)
    return restore_series_names(report, columns, "feature")
