"""Queries that evaluate models using the scores in the ``score_log`` table.

A row is valid if its label is 0 or 1 and its score is finite. A score above 0.5 predicts a goal.
Rows are not deduplicated. Folds are pooled unless a query reports on them separately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framelens.models import validation
from framelens.operators import metrics, roc, thresholds
from framelens.plans import errors
from framelens.plans.settings import DEFAULTS
from framelens.sources.tables import read_table
from framelens.telemetry import OUTCOMES

ROC_ERROR = 0.001
CALIBRATION_BINS = 10

_MODEL_KEY = ("model",)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and number of invalid rows."""
    return metrics.accuracy(read_table(spark, data_dir, "score_log"), _MODEL_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by true and predicted class, including zero counts."""
    counts = metrics.confusion_counts(_read_valid_scores(spark, data_dir), _MODEL_KEY)
    return metrics.confusion_matrix(counts, _MODEL_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, accuracy and averages."""
    counts = metrics.confusion_counts(_read_valid_scores(spark, data_dir), _MODEL_KEY)
    return metrics.classification_report(counts, _MODEL_KEY, OUTCOMES)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact ROC curve over all its distinct scores.

    One row per point, from the origin to (1, 1). A model with only one class has no curve.
    """
    return roc.roc_curve(_read_valid_scores(spark, data_dir), _MODEL_KEY)


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's 101-point ROC curve and AUC to within 0.001 in a single pass.

    The exact curve can have one point per score; this one is small enough to plot directly.
    """
    return roc.approx_roc_curve(
        _read_valid_scores(spark, data_dir), _MODEL_KEY, ROC_ERROR
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's exact area under the ROC curve.

    That is the chance that a frame before a goal outscores one that is not. Unlike accuracy, it
    does not reward a model for never predicting the rare class.
    """
    return roc.roc_auc(_read_valid_scores(spark, data_dir), _MODEL_KEY)


def auc_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's exact AUC and accuracy per match, to find where it performs poorly.

    The AUC is null for a match with only one class. Rows with a null ``match_id`` are excluded.
    """
    scores = _read_valid_scores(spark, data_dir).where(F.isnotnull("match_id"))
    return roc.evaluate(scores, ["model", "match_id"]).select(
        "model", "match_id", "n_pos", "n_neg", "accuracy", "auc"
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each model's cross-validation accuracy.

    Folds 1 to 5 are weighted equally regardless of size. Uses the population standard deviation.
    """
    return metrics.cv_summary(_fold_accuracies(spark, data_dir), _MODEL_KEY)


def cv_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's error rate per fold, with the mean and standard deviation over folds."""
    return metrics.cv_error_rates(_fold_accuracies(spark, data_dir), _MODEL_KEY).drop(
        "accuracy"
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all models on test and cross-validation metrics, ranked by AUC.

    Fold 0 is the test set. A metric with no input rows is null, and nulls rank last.
    """
    return validation.model_comparison(
        _read_valid_scores(spark, data_dir), DEFAULTS.folds
    )


def errors_by_goal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's false positives and false negatives by distance to goal.

    One row per model and distance bin. Scores with no matching row in ``frames`` are excluded.
    """
    frames = read_table(spark, data_dir, "frames")
    return errors.errors_by_goal_distance(_read_valid_scores(spark, data_dir), frames)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's observed goal rate in ten equal-width score bins.

    Scores can be interpreted as probabilities only where ``mean_score`` is close to ``pos_rate``.
    """
    return thresholds.score_calibration(
        _read_valid_scores(spark, data_dir), _MODEL_KEY, CALIBRATION_BINS
    )


def best_alert_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score threshold that maximises F1 for each model.

    Each of the model's scores is a candidate. ``average_precision`` summarises all thresholds.
    """
    return thresholds.find_best_threshold(
        _read_valid_scores(spark, data_dir), _MODEL_KEY
    )


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, data_dir, "score_log"))


def _fold_accuracies(spark: SparkSession, data_dir: str) -> DataFrame:
    cv_scores = _read_valid_scores(spark, data_dir).where(
        F.col("fold").between(1, DEFAULTS.folds)
    )
    return metrics.fold_accuracies(cv_scores, _MODEL_KEY)
