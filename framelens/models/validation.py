"""Held-out scoring and model comparison for the test split and cross-validation folds."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal
from framelens.models.matrix import ModelMatrix
from framelens.models.scoring import score_by_model_index
from framelens.models.structures import Model
from framelens.operators.metrics import fold_accuracies
from framelens.operators.ranking import sort_results
from framelens.operators.roc import roc_auc
from framelens.runtime import MAX_PARALLEL_ACTIONS, run_parallel

T = TypeVar("T")

# Cross-validation folds are numbered from 1. Fold 0 is the final run, which is fitted on the train
# split and holds out the test split.
TEST_FOLD = 0

# Each concurrent fit caches its own copy of the rows. This limit takes about 0.5 GB per core.
CACHED_ROWS_PER_CORE = 2_000_000


class Trial(NamedTuple):
    """One fit of a named ``model``, with ``fold`` held out."""

    model: str
    fold: int


def is_held_out(fold: int) -> Column:
    """Return a predicate on the ``split`` or ``fold`` column that matches the held-out rows."""
    return F.col("split") == "test" if fold == TEST_FOLD else F.col("fold") == fold


def run_fits(matrix: ModelMatrix, fits: Sequence[Callable[[], T]]) -> list[T]:
    """Run several fits on one matrix in parallel, limited by the cluster's cache capacity."""
    spark = matrix.rows.sparkSession
    max_fits = (
        CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(matrix.n_rows, 1)
    )
    return run_parallel(spark, fits, limit=max(1, min(max_fits, MAX_PARALLEL_ACTIONS)))


def held_out_scores(matrix: ModelMatrix, trials: Mapping[Trial, Model]) -> DataFrame:
    """Score each row with every model for which it was held out, in a single pass.

    Returns ``model``, ``fold``, the matrix's key, ``label``, ``score`` and ``prediction``.
    """
    names, folds = zip(*trials, strict=True)
    indices = F.array(
        *(F.when(is_held_out(fold), i).otherwise(-1) for i, fold in enumerate(folds))
    )
    model_no = F.col("model_no")
    held_out_df = matrix.rows.withColumn("model_no", F.explode(indices)).where(
        model_no >= 0
    )
    return score_by_model_index(held_out_df, list(trials.values())).select(
        array_literal(names, "string")[model_no].alias("model"),
        array_literal(folds, "int")[model_no].alias("fold"),
        *matrix.key,
        "label",
        "score",
        "prediction",
    )


def model_comparison(scored_df: DataFrame, n_folds: int) -> DataFrame:
    """Summarise each model's test and cross-validation metrics, ranked by test ROC AUC.

    ``scored_df`` has the columns of ``held_out_scores``. Only the test fold and folds 1 to
    ``n_folds`` contribute to the metrics. With no rows, counts are 0 and metrics are null.
    """
    in_test = F.col("fold") == TEST_FOLD
    in_cv = F.col("fold").between(1, n_folds)
    n, accuracy = F.col("n"), F.col("accuracy")
    auc_df = roc_auc(scored_df.where(in_test), ["model"])
    comparison = (
        fold_accuracies(scored_df, ["model"])
        .join(auc_df, "model", "left")
        .groupBy("model")
        .agg(
            F.sum(F.when(in_test, n).otherwise(0)).alias("n_test"),
            F.max(F.when(in_test, accuracy)).alias("test_accuracy"),
            F.max("auc").alias("test_auc"),
            F.sum(F.when(in_cv, n).otherwise(0)).alias("n_cv"),
            F.avg(F.when(in_cv, accuracy)).alias("cv_mean_accuracy"),
            F.stddev_pop(F.when(in_cv, accuracy)).alias("cv_std_accuracy"),
        )
        .withColumn("cv_mean_error", 1 - F.col("cv_mean_accuracy"))
    )
    return sort_results(comparison, "test_auc", tie_break="model")
