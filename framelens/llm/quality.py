"""Text quality scoring with pooled word vectors and a small calibrated neural network.

Word vectors are learned from the whole corpus. The network is trained on a bounded sample of
labelled texts, a fifth of which is held out to calibrate its probabilities with temperature
scaling (Guo et al., 2017). Scoring is a single pass over the texts, with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName
from framelens.llm.arrays import map_text_slices, matrix_to_lists, lists_to_matrix
from framelens.llm.labelled import sample_labelled_docs, sigmoid
from framelens.llm.word_vectors import N_FEATURES, WordVectors, learn_word_vectors

HIDDEN_UNITS = 32
TRAINING_STEPS = 1_500
BATCH_SIZE = 128
LEARNING_RATE = 0.003
WEIGHT_DECAY = 0.003
CALIBRATION_STRIDE = 5

# Clip z-scores so features with near-zero variance in the sample do not explode on unseen texts.
_MAX_Z_SCORE = 8


@dataclass(frozen=True)
class MlpClassifier:
    """A binary classifier with standardised inputs and one hidden ReLU layer."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    output_weights: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of label 1 for each row."""
        return self._activations(features)[-1]

    def gradients(self, features: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the hidden and output weights."""
        inputs, hidden, logits = self._activations(features)
        errors = (sigmoid(logits) - labels) / len(labels)
        hidden_errors = np.outer(errors, self.output_weights[:-1]) * (
            hidden[:, :-1] > 0
        )
        return [inputs.T @ hidden_errors, hidden.T @ errors]

    def _activations(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bias = np.ones(len(features))
        scaled = np.clip(
            (features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        inputs = np.column_stack([scaled, bias])
        hidden = np.column_stack([np.maximum(inputs @ self.hidden_weights, 0), bias])
        return inputs, hidden, hidden @ self.output_weights


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a text has label 1."""

    vectors: WordVectors
    network: MlpClassifier
    temperature: float

    def score(self, text: ColumnOrName) -> Column:
        """Return a score from 0 to 1 based only on the full text. Null is treated as empty text."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            logits = self.network.logits(map_text_slices(texts, self.vectors.pool))
            return pa.array(sigmoid(logits / self.temperature))

        return quality(F.make_valid_utf8(text))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 42
) -> QualityModel:
    """Fit a model on ``doc_id`` and ``text``, using at most ``max_training_rows`` labels.

    See ``sample_labelled_docs`` for which labels are used. With no labels, every text scores 0.5.
    """
    vectors = learn_word_vectors(docs)

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(map_text_slices(texts, vectors.pool))

    sample = sample_labelled_docs(docs, labels, max_training_rows, seed)
    sample = sample.select(
        "draw", "label", extract_features("text").alias("features")
    ).toArrow()
    sample = sample.sort_by("draw")
    features = lists_to_matrix(sample["features"], N_FEATURES)
    targets = sample["label"].to_numpy()
    is_calibration = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    network = train_network(features[~is_calibration], targets[~is_calibration], seed)
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityModel(vectors, network, temperature)


def train_network(features: np.ndarray, labels: np.ndarray, seed: int) -> MlpClassifier:
    """Minimise the L2-regularised log loss with Adam on seeded mini-batches."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    hidden_weights = rng.normal(
        0, 0.3 / np.sqrt(n_features), (n_features + 1, HIDDEN_UNITS)
    )
    weights = [hidden_weights, np.zeros(HIDDEN_UNITS + 1)]
    if not len(labels):
        return MlpClassifier(np.zeros(n_features), np.ones(n_features), *weights)
    network = MlpClassifier(
        features.mean(axis=0), np.maximum(features.std(axis=0), 1e-3), *weights
    )
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in weights] for _ in range(2)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch_idx = rng.integers(len(labels), size=BATCH_SIZE)
        gradients = network.gradients(features[batch_idx], labels[batch_idx])
        step_size = (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for layer, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments, strict=True
        ):
            gradient[:-1] += WEIGHT_DECAY * layer[:-1]
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            layer -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the log loss, or 1 if there are no rows.

    Labels are Laplace-smoothed so that a few easy rows cannot drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(0.1, 10, 201)
    scaled_logits = logits / temperatures[:, None]
    losses = (np.logaddexp(0, scaled_logits) - targets * scaled_logits).sum(axis=1)
    return float(temperatures[losses.argmin()])
