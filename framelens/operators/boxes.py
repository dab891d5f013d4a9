"""Box plot statistics: exact quartiles, whiskers and outliers."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.functions.missing import is_finite
from framelens.operators.lookup import LookupTable
from framelens.operators.quantiles import exact_quantiles

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey fences are this many IQRs below Q1 and above Q3. Values within the tolerance of a fence
# count as inliers, so floating-point error cannot turn them into outliers.
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BoxPlots:
    """Per-group quartiles, used to compute both box plot statistics and outlier rows."""

    rows: DataFrame
    column: str
    by: Sequence[str]
    quartiles: LookupTable

    @classmethod
    def of(cls, df: DataFrame, column: str, by: Sequence[str]) -> Self:
        """Compute the exact quartiles of the finite values of ``column`` in each group."""
        quartiles = LookupTable.of(exact_quantiles(df, column, by, QUARTILES).drop("n"))
        return cls(df.where(is_finite(column)), column, by, quartiles)

    def stats(self) -> DataFrame:
        """Return ``n``, ``whisker_lo``, the quartiles, ``whisker_hi`` and ``n_outliers`` per group.

        A whisker ends at the most extreme value inside its fence, but never inside the box.
        """
        inlier_value = F.when(F.isnull("side"), F.col(self.column))
        return (
            self._with_side()
            .groupBy(*self.by)
            .agg(
                F.count("*").alias("n"),
                F.least(F.min(inlier_value), F.first("q1")).alias("whisker_lo"),
                *(F.first(name).alias(name) for name in QUARTILES),
                F.greatest(F.max(inlier_value), F.first("q3")).alias("whisker_hi"),
                F.count("side").alias("n_outliers"),
            )
        )

    def outliers(self) -> DataFrame:
        """Return the rows outside the fences, with ``side`` set to 'low' or 'high'."""
        return self._with_side().where(F.isnotnull("side")).drop(*QUARTILES)

    def _with_side(self) -> DataFrame:
        value = F.col(self.column)
        q1 = F.col("q1")
        q3 = F.col("q3")
        fence_offset = IQR_MULTIPLIER * (q3 - q1)
        is_low_outlier = value < q1 - fence_offset - FENCE_TOLERANCE
        is_high_outlier = value > q3 + fence_offset + FENCE_TOLERANCE
        side = F.when(is_low_outlier, "low").when(is_high_outlier, "high")
        return self.quartiles.join(self.rows, self.by).withColumn("side", side)
