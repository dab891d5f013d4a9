"""Unweighted binary classification metrics.

The operators take scored rows, with a ``label`` and a ``prediction`` that are both 0 or 1.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns
from framelens.functions.labels import is_binary, predicted_label
from framelens.functions.missing import is_finite

# The four cells of a confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def confusion_aggregates() -> dict[str, Column]:
    """Return aggregates that count the rows in each of the ``CONFUSION_CELLS``."""
    return {
        cell: F.count_if(
            (F.col("label") == label) & (F.col("prediction") == prediction)
        )
        for cell, (label, prediction) in CONFUSION_CELLS.items()
    }


def confusion_total() -> Column:
    """Return the sum of the four confusion matrix counts."""
    return sum(map(F.col, CONFUSION_CELLS))


def confusion_accuracy() -> Column:
    """Compute accuracy from the confusion matrix counts."""
    return F.try_divide(F.col("tn") + F.col("tp"), confusion_total())


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Filter to rows with a binary ``label`` and a finite ``score``, and add ``prediction``."""
    return df.where(_is_valid_score_row()).withColumn(
        "prediction", predicted_label("score")
    )


def accuracy(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy from raw labels and scores, and count the invalid rows that were skipped.

    Returns ``by``, ``n``, ``n_skipped``, ``n_correct`` and ``accuracy`` (null if no row is valid).
    """
    is_valid = _is_valid_score_row()
    n = F.count_if(is_valid)
    n_correct = F.count_if(is_valid & (F.col("label") == predicted_label("score")))
    return df.groupBy(*by).agg(
        n.alias("n"),
        (F.count("*") - n).alias("n_skipped"),
        n_correct.alias("n_correct"),
        F.try_divide(n_correct, n).alias("accuracy"),
    )


def confusion_counts(
    scored_df: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute ``tn``, ``fp``, ``fn``, ``tp`` and any additional ``aggregates`` per group."""
    return scored_df.groupBy(*by).agg(
        *alias_columns(confusion_aggregates() | aggregates)
    )


def confusion_matrix(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Unpivot ``confusion_counts`` into ``label``, ``prediction`` and ``n``, including zeros."""
    rows = [
        (*map(F.lit, classes), F.col(cell)) for cell, classes in CONFUSION_CELLS.items()
    ]
    return counts.select(*by, _stack_rows(rows).alias("label", "prediction", "n"))


def classification_report(
    counts: DataFrame, by: Sequence[str], class_names: Mapping[int, str]
) -> DataFrame:
    """Compute ``precision``, ``recall``, ``f1`` and ``support`` from ``confusion_counts``.

    Returns one row per ``item``: both classes, 'accuracy' (in ``f1``), 'macro avg' and
    'weighted avg'. Per-class metrics with a zero denominator are 0.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    n_neg = tn + fp
    n_pos = tp + fn
    n = confusion_total()
    neg_metrics = class_metrics(hits=tn, false_alarms=fn, misses=fp)
    pos_metrics = class_metrics(hits=tp, false_alarms=fp, misses=fn)
    metric_pairs = list(zip(neg_metrics, pos_metrics, strict=True))
    rows = [
        (F.lit(class_names[0]), *neg_metrics, n_neg),
        (F.lit(class_names[1]), *pos_metrics, n_pos),
        (F.lit("accuracy"), F.lit(None), F.lit(None), confusion_accuracy(), n),
        (F.lit("macro avg"), *((neg + pos) / 2 for neg, pos in metric_pairs), n),
        (
            F.lit("weighted avg"),
            *((neg * n_neg + pos * n_pos) / n for neg, pos in metric_pairs),
            n,
        ),
    ]
    return counts.select(
        *by, _stack_rows(rows).alias("item", "precision", "recall", "f1", "support")
    )


def class_metrics(hits: Column, false_alarms: Column, misses: Column) -> list[Column]:
    """Return precision, recall and F1 for one class, using 0 where the denominator is zero."""
    ratios = [
        (hits, hits + false_alarms),
        (hits, hits + misses),
        (2 * hits, 2 * hits + false_alarms + misses),
    ]
    return [F.coalesce(F.try_divide(num, denom), F.lit(0.0)) for num, denom in ratios]


def fold_accuracies(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the held-out row count ``n`` and ``accuracy`` per group and ``fold``."""
    n = F.count("*")
    n_correct = F.count_if(F.col("label") == F.col("prediction"))
    return scored_df.groupBy(*by, "fold").agg(
        n.alias("n"), (n_correct / n).alias("accuracy")
    )


def cv_summary(folds: DataFrame, by: Sequence[str], **aggregates: Column) -> DataFrame:
    """Aggregate folds into ``n_folds``, ``mean_accuracy`` and the population ``std_accuracy``."""
    return folds.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.stddev_pop("accuracy").alias("std_accuracy"),
        *alias_columns(aggregates),
    )


def cv_error_rates(folds: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each fold's ``error`` and its group's ``mean_error`` and population ``std_error``."""
    error = 1 - F.col("accuracy")
    group_window = Window.partitionBy(*by)
    return folds.select(
        "*",
        error.alias("error"),
        F.avg(error).over(group_window).alias("mean_error"),
        F.stddev_pop(error).over(group_window).alias("std_error"),
    )


def _is_valid_score_row() -> Column:
    return is_binary("label") & is_finite("score")


def _stack_rows(rows: Sequence[Sequence[Column]]) -> Column:
    return F.stack(F.lit(len(rows)), *(cell for row in rows for cell in row))
