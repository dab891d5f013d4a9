"""Training for class-balanced, L2-regularised logistic regression.

The objective is half the sum of squared coefficients, intercept excluded, plus ``c`` times the sum
of the rows' logistic losses under balanced class weights.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock
from typing import Self

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, PCAModel
from pyspark.sql import Column, DataFrame

from framelens.models.matrix import ModelMatrix, assemble_feature_vectors
from framelens.models.structures import LogisticModel
from framelens.operators.classes import with_balanced_weights, class_counts
from framelens.operators.preparation import ScalingParams, standard_scale
from framelens.operators.sampling import as_fraction, seeded_hash
from framelens.runtime import cached

PCA_SAMPLE_ROWS = 20_000

# A principal component with a lower explained variance ratio may be pure rounding error.
MIN_VARIANCE_SHARE = 1e-8

# The Java LAPACK used by PCA keeps state in static fields, so it is not thread-safe.
_LAPACK_LOCK = Lock()


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for logistic regression. ``c`` is the inverse regularisation strength."""

    c: float = 0.1
    max_iter: int = 1000
    tolerance: float = 1e-7


@dataclass(frozen=True)
class LogisticLearner:
    """Fits models on cached feature vectors that are standardised and projected onto ``axes``."""

    vectors: DataFrame
    scales: Mapping[str, ScalingParams]
    axes: np.ndarray

    def where(self, condition: Column) -> Self:
        """Return a learner for the matching rows. Class weights are computed on that subset."""
        return replace(self, vectors=self.vectors.where(condition))

    def fit(self, settings: LogisticSettings) -> LogisticModel:
        """Fit the model that minimises the objective."""
        model, _ = self.minimise(settings)
        return model

    def minimise(self, settings: LogisticSettings) -> tuple[LogisticModel, float]:
        """Fit the model and return it with the final objective value."""
        counts = class_counts(self.vectors, "label")
        if len(counts) < 2:
            raise ValueError(
                "cannot fit a logistic regression without rows of both classes"
            )
        # MLlib minimises the objective divided by c and by the total weight, here the row count.
        divisor = settings.c * sum(counts.values())
        mllib_model = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / divisor,
            standardization=False,
            maxIter=settings.max_iter,
            tol=settings.tolerance,
        ).fit(with_balanced_weights(self.vectors, "label", counts))
        slopes = (self.axes @ mllib_model.coefficients.toArray()).tolist()
        coefficients = dict(zip(self.scales, slopes, strict=True))
        objective = divisor * mllib_model.summary.objectiveHistory[-1]
        return (
            LogisticModel(mllib_model.intercept, coefficients, self.scales),
            objective,
        )


@contextmanager
def logistic_learner(matrix: ModelMatrix, seed: int) -> Iterator[LogisticLearner]:
    """Yield a learner for all standardised rows of ``matrix``, valid inside the ``with`` block.

    Derived features are nearly collinear with their source measurements, so L-BFGS needs 50 to 100
    passes over the data. After a PCA rotation it needs about 20. The loss and the L2 penalty are
    rotation-invariant, so the optimum is unchanged: the PCA can be fitted on a sample and shared
    across folds without data leakage.
    """
    scales = matrix.preparation.scales
    vectors = assemble_feature_vectors(
        standard_scale(matrix.rows, scales), matrix.features
    )
    hash_fraction = as_fraction(seeded_hash(matrix.key, "axes", seed))
    sample_df = vectors.where(hash_fraction * matrix.n_rows <= PCA_SAMPLE_ROWS)
    pca = _fit_pca(sample_df, len(scales))
    axes = np.identity(len(scales))
    if pca:
        axes = pca.pc.toArray()
        rotated_df = pca.transform(vectors)
        vectors = rotated_df.drop("features").withColumnRenamed("rotated", "features")
    with cached(vectors.drop(*matrix.key)) as cached_df:
        yield LogisticLearner(cached_df, scales, axes)


def _fit_pca(sample_df: DataFrame, n_features: int) -> PCAModel | None:
    """Fit a PCA on ``sample_df``, or return None if any component has near-zero variance.

    MLlib scales every input to unit variance, which would amplify the noise in such a component.
    """
    with cached(sample_df.select("features")) as vectors, _LAPACK_LOCK:
        pca = PCA(k=n_features, inputCol="features", outputCol="rotated").fit(vectors)
    return pca if pca.explainedVariance.toArray().min() > MIN_VARIANCE_SHARE else None
