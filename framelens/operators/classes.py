"""Class counts, filters and weights for label columns."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import case_when
from framelens.functions.labels import (
    count_negatives,
    count_positives,
    percentage,
    positive_pct,
)
from framelens.operators.reshape import restore_series_names, stack_columns
from framelens.runtime import collect_at_most

Label = int | str

MAX_CLASSES = 100


def class_counts(df: DataFrame, label: str) -> dict[Label, int]:
    """Return the row count for each non-null value of ``label``."""
    counts = df.where(F.isnotnull(label)).groupBy(label).count()
    return dict(sorted(collect_at_most(counts, MAX_CLASSES, f"classes of {label}")))


def filter_class(df: DataFrame, label: str, value: Label) -> DataFrame:
    """Return the rows where ``label`` equals ``value``."""
    return df.where(F.col(label) == value)


def class_distribution(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Compute each class's count and percentage. ``labels`` maps target names to label columns.

    Returns ``target``, ``label``, ``n`` and ``pct``. Null labels get no row but count in the total.
    """
    stacked_df = stack_columns(df, labels.values())
    return class_distribution_from_counts(
        stacked_df.groupBy("series", "value").agg(F.count("*").alias("n")), labels
    )


def class_distribution_from_counts(
    counts: DataFrame, targets: Iterable[str]
) -> DataFrame:
    """The result of ``class_distribution`` from counts ``n`` per ``series`` and ``value``."""
    total = F.sum("n").over(Window.partitionBy("series"))
    distribution = counts.select(
        "series",
        F.col("value").alias("label"),
        "n",
        percentage("n", total).alias("pct"),
    )
    return restore_series_names(
        distribution.where(F.isnotnull("label")), targets, "target"
    )


def class_balance(df: DataFrame, label: str, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_neg``, ``n_pos`` and ``pos_pct`` per group for a binary label."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        count_negatives(label).alias("n_neg"),
        count_positives(label).alias("n_pos"),
        positive_pct(label).alias("pos_pct"),
    )


def with_balanced_weights(
    df: DataFrame, label: str, counts: Mapping[Label, int] | None = None
) -> DataFrame:
    """Add a ``weight`` column that gives each class equal total weight and sums to the row count.

    Pass the ``class_counts`` of ``df`` as ``counts`` to avoid recomputing them.
    """
    counts = class_counts(df, label) if counts is None else counts
    total = sum(counts.values())
    weights = {c: total / (len(counts) * n) for c, n in counts.items()}
    return df.withColumn("weight", case_when(label, weights).cast("double"))
