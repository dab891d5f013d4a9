"""Queries for univariate screening of all model features against team A's scoring label."""

from pyspark.sql import DataFrame, SparkSession

from framelens.operators.binning import rate_by_bin
from framelens.operators.boxes import BoxPlots
from framelens.operators.density import APPROX_DEGREE, class_density
from framelens.operators.preparation import median_impute
from framelens.operators.ranking import sort_results
from framelens.operators.reshape import restore_series_names, stack_columns
from framelens.operators.stumps import find_best_stumps
from framelens.plans.features import FEATURES, select_labelled_features, select_features
from framelens.plans.profiles import DENSITY_POINTS
from framelens.plans.settings import DEFAULTS
from framelens.sources.tables import read_table
from framelens.telemetry import LABEL_A

SCREENING_BINS = 25

_FEATURE_CLASS_KEY = ("series", "label")


def scoring_rate_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scoring rate per bin and rank each feature's bins by that rate.

    Uses 25 equal-width bins per unimputed feature. A flat rate indicates a weak predictor on its own.
    """
    features_df = select_features(read_table(spark, data_dir, "frames"), keep=[LABEL_A])
    targets = {name: (name, LABEL_A) for name in FEATURES}
    rates = rate_by_bin(features_df, targets, SCREENING_BINS, name="feature")
    return sort_results(rates, "rate_pct", tie_break="bin", by=["feature"])


def box_stats_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per feature and class.

    Missing values are ignored per feature. Differences between classes suggest a predictive feature.
    """
    box_plots = BoxPlots.of(
        _read_stacked_features(spark, data_dir), "value", _FEATURE_CLASS_KEY
    )
    return restore_series_names(box_plots.stats(), FEATURES, "feature")


def approx_class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the density per feature and class, with error within 1% of the curve's peak.

    Uses 1,000 points per curve, as in ``ball_speed_density``. Constant features have no curve.
    """
    stacked_df = _read_stacked_features(spark, data_dir)
    curves = class_density(
        stacked_df, "value", _FEATURE_CLASS_KEY, DENSITY_POINTS, APPROX_DEGREE
    )
    return restore_series_names(curves, FEATURES, "feature")


def best_stump_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision stump that best separates the classes for each imputed feature.

    Evaluates every threshold that leaves at least 20 frames per leaf. The gain, from 0 to 0.5,
    measures the impurity decrease from that single split.
    """
    imputed_df = median_impute(
        select_labelled_features(read_table(spark, data_dir, "frames")), FEATURES
    )
    return find_best_stumps(imputed_df, FEATURES, DEFAULTS.tree.min_leaf)


def _read_stacked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = select_labelled_features(read_table(spark, data_dir, "frames"))
    return stack_columns(features_df, FEATURES, keep=["label"])
