"""The feature matrix used for model training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.operators.preparation import FeaturePreprocessor


@dataclass(frozen=True)
class ModelMatrix:
    """``n_rows`` rows with a unique ``key``, a ``label`` and imputed, unscaled features.

    ``rows`` is only a projection of its source; all fitted values are inlined as literals.
    """

    rows: DataFrame
    key: Sequence[str]
    n_rows: int
    preparation: FeaturePreprocessor

    @property
    def features(self) -> list[str]:
        """The feature names, in model order."""
        return list(self.preparation.fill_values)


def assemble_feature_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns with a dense ``features`` vector column for MLlib.

    Assembling the vectors costs far more than a training pass over them, so cache the result.
    """
    return df.withColumn("features", array_to_vector(F.array(*features))).drop(
        *features
    )
