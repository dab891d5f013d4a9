"""Unpivot columns into rows so that a single scan and aggregation covers all of them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal
from framelens.runtime import create_local_df


def stack_columns(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``series`` (the column index) and ``value``.

    An index is faster to group and join on than a name; ``restore_series_names`` maps it back.
    """
    return df.select(*keep, F.posexplode(F.array(*columns)).alias("series", "value"))


def stack_pairs(
    df: DataFrame, pairs: Iterable[tuple[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot (value, label) column pairs like ``stack_columns``, adding a ``label`` column."""
    value_cols, label_cols = zip(*pairs, strict=True)
    stacked = stack_columns(
        df.withColumn("_labels", F.array(*label_cols)), value_cols, [*keep, "_labels"]
    )
    return stacked.withColumn("label", F.col("_labels")[F.col("series")]).drop(
        "_labels"
    )


def restore_series_names(df: DataFrame, names: Iterable[str], column: str) -> DataFrame:
    """Replace the ``series`` index with a leading ``column`` holding its entry in ``names``."""
    series_name = array_literal(names, "string")[F.col("series")]
    return df.select(series_name.alias(column), "*").drop("series")


def with_empty_groups(
    aggregated: DataFrame,
    by: Sequence[str],
    groups: Iterable[Sequence[int]],
    counts: Sequence[str],
) -> DataFrame:
    """Return a row per integer key in ``groups``, filling ``counts`` with 0 for empty groups."""
    keys = create_local_df(
        aggregated.sparkSession, groups, ", ".join(f"{name} int" for name in by)
    )
    return keys.join(aggregated, list(by), "left").fillna(0, list(counts))
