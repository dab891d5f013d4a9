"""Feature imputation and standardisation.

Fitting and applying the parameters are separate steps, so they can be fitted on one table, such as
the training set, and applied to any other, including a stream. Missing values are nulls or NaNs
here; pass raw measurements through ``functions.missing.finite`` first.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from framelens.functions.missing import finite
from framelens.operators.projection import break_method
from framelens.operators.quantiles import exact_quantiles
from framelens.operators.reshape import stack_columns
from framelens.runtime import create_local_df, run_parallel


class ScalingParams(NamedTuple):
    """Parameters for standardising a feature as (value - centre) / spread."""

    centre: float
    spread: float


class Moments(NamedTuple):
    """The count, mean and population variance of a feature's non-missing values."""

    n: int
    n_missing: int
    mean: float
    variance: float

    def scale_when_filled(self, fill_value: float) -> ScalingParams:
        """Return the mean and population stddev after imputation. Constants get a spread of 1."""
        missing_rate = self.n_missing / (self.n + self.n_missing)
        shift = fill_value - self.mean
        variance = (1 - missing_rate) * (self.variance + missing_rate * shift * shift)
        return ScalingParams(
            self.mean + missing_rate * shift, math.sqrt(variance) or 1.0
        )


def fit_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Compute each feature's exact median. Raises ``ValueError`` listing any with no values."""
    medians_df = exact_quantiles(
        stack_columns(df, features), "value", ["series"], {"median": 0.5}
    )
    medians = {features[row.series]: row.median for row in sorted(medians_df.collect())}
    empty_features = [name for name in features if name not in medians]
    if empty_features:
        raise ValueError(
            f"features are missing in every row: {', '.join(empty_features)}"
        )
    return medians


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace the missing values of each feature with its fill value."""
    return df.fillna(dict(fill_values))


def median_impute(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute missing feature values with medians computed from ``df``."""
    return fill_missing(df, fit_medians(df, features))


def fit_moments(df: DataFrame, features: Sequence[str]) -> dict[str, Moments]:
    """Compute each feature's pre-imputation moments in one pass, independently of the medians."""
    values = stack_columns(df, features).withColumn("value", finite("value"))
    n, min_value = F.count("value"), F.min("value")
    # Floating-point error in the sums must not give a constant feature a nonzero variance.
    has_variance = min_value < F.max("value")
    moments_df = values.groupBy("series").agg(
        n,
        F.count("*") - n,
        F.coalesce(F.when(has_variance, F.avg("value")), min_value, F.lit(0.0)),
        F.when(has_variance, F.var_pop("value")).otherwise(0.0),
    )
    return {
        features[series]: Moments(*stats)
        for series, *stats in sorted(moments_df.collect())
    }


def standard_scale(filled: DataFrame, scales: Mapping[str, ScalingParams]) -> DataFrame:
    """Replace each feature with its standardised value."""
    scaled_cols = {
        name: (F.col(name) - centre) / spread
        for name, (centre, spread) in scales.items()
    }
    return break_method(filled.withColumns(scaled_cols))


def assemble_features(df: DataFrame, features: Sequence[str], output: str) -> DataFrame:
    """Add an array column ``output`` containing ``features`` in order."""
    return df.withColumn(output, F.array(*features))


@dataclass(frozen=True)
class FeaturePreprocessor:
    """Fitted imputation and scaling parameters for a model's input features."""

    SCHEMA = "feature string, fill_value double, centre double, spread double"

    fill_values: Mapping[str, float]
    scales: Mapping[str, ScalingParams]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Self:
        """Fit the medians and post-imputation scaling parameters on ``df``."""
        tasks = [partial(fit_medians, df, features), partial(fit_moments, df, features)]
        return cls.of(*run_parallel(df.sparkSession, tasks))

    @classmethod
    def of(
        cls, fill_values: Mapping[str, float], moments: Mapping[str, Moments]
    ) -> Self:
        """Build a preprocessor from fill values and the moments of the rows to fit scaling on."""
        scales = {
            name: moments[name].scale_when_filled(fill)
            for name, fill in fill_values.items()
        }
        return cls(fill_values, scales)

    @classmethod
    def from_rows(cls, rows: Sequence[Row]) -> Self:
        """Restore a preprocessor from the rows produced by ``to_table``."""
        return cls(
            {row.feature: row.fill_value for row in rows},
            {row.feature: ScalingParams(row.centre, row.spread) for row in rows},
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame for saving, with one row per feature."""
        rows = [
            (name, fill_value, *self.scales.get(name, ScalingParams(0.0, 1.0)))
            for name, fill_value in self.fill_values.items()
        ]
        return create_local_df(spark, rows, self.SCHEMA)

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute, then standardise, the features of ``df``."""
        return standard_scale(fill_missing(df, self.fill_values), self.scales)
