"""Calibration and threshold tuning for imbalanced classes, from ``label`` and ``score`` columns.

Balanced class weights make a model overestimate the minority class, so a score of 0.5 is neither a
50% probability nor the best decision threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import alias_columns
from framelens.functions.labels import count_positives
from framelens.operators.binning import Bins, equal_width_bins
from framelens.operators.cumulative import counts_by_value, add_cumulative_counts
from framelens.operators.metrics import class_metrics


def score_calibration(scored: DataFrame, by: Sequence[str], bins: int) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width, right-closed bins from 0 to 1.

    Returns ``by``, ``bin``, ``n``, ``n_pos``, ``mean_score`` and ``pos_rate`` for non-empty bins.
    """
    binned = equal_width_bins(
        scored, {"score": Bins.spanning(0.0, 1.0, bins)}, {"bin": "score"}
    )
    return binned.groupBy(*by, "bin").agg(
        F.count("*").alias("n"),
        count_positives().alias("n_pos"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("pos_rate"),
    )


def find_best_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the inclusive score threshold that maximizes F1, breaking ties by the highest one.

    Returns ``by``, ``threshold``, its ``precision``, ``recall`` and ``f1``, and the exact
    ``average_precision`` over all thresholds. Groups without positives are omitted.
    """
    tp, n_pos = F.col("cum_pos"), F.col("n_pos")
    precision, recall, f1 = class_metrics(tp, F.col("cum_neg"), misses=n_pos - tp)
    metrics = {
        "f1": f1,
        "threshold": F.col("value"),
        "precision": precision,
        "recall": recall,
    }
    return (
        add_cumulative_counts(counts_by_value(scored, "score", by), by, descending=True)
        .where(F.col("pos") > 0)
        .groupBy(*by)
        .agg(
            F.max(F.struct(*alias_columns(metrics))).alias("at"),
            F.sum(precision * F.col("pos") / n_pos).alias("average_precision"),
        )
        .select(
            *by,
            "at.threshold",
            "at.precision",
            "at.recall",
            "at.f1",
            "average_precision"
        )
    )
