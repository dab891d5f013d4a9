"""Brute-force NumPy reference implementations to test the library against."""

from collections import Counter

import numpy as np
import pandas as pd

from framelens.plans.features import FEATURES
from framelens.telemetry import LABEL_A


def read_features(data_dir: str, name: str = "frames") -> pd.DataFrame:
    """Read frames indexed by ``frame_id``, with all features added and NaN for missing values."""
    frames = pd.read_parquet(f"{data_dir}/{name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    frames = frames.drop_duplicates("frame_id").set_index("frame_id")

    def get_vectors(prefix: str) -> np.ndarray:
        return frames.filter(regex=f"^{prefix}_[xyz]$").to_numpy()

    ball_pos = get_vectors("ball_pos")
    frames["ball_speed"] = np.linalg.norm(get_vectors("ball_vel"), axis=1)
    for team, players, goal_y in [("a", "012", 102.5), ("b", "345", -102.5)]:
        distances = [
            np.linalg.norm(ball_pos - get_vectors(f"p{p}_pos"), axis=1) for p in players
        ]
        frames[f"team_{team}_min_dist"] = np.fmin.reduce(distances)
        frames[f"dist_to_goal_{team}"] = np.linalg.norm(
            ball_pos - [0, goal_y, 0], axis=1
        )
        for feature, suffix in [("avg_boost", "boost"), ("avg_y", "pos_y")]:
            player_values = frames.filter(regex=f"^p[{players}]_{suffix}")
            frames[f"team_{team}_{feature}"] = player_values.mean(axis=1)
    return frames


def read_labelled_features(
    data_dir: str, label: str = LABEL_A
) -> tuple[pd.DataFrame, pd.Series]:
    """Return the unimputed features and the labels of frames labelled 0 or 1."""
    frames = read_features(data_dir)
    frames = frames[frames[label].isin([0, 1])]
    return frames[list(FEATURES)], frames[label].astype(int)


def read_imputed_features(
    data_dir: str, label: str = LABEL_A
) -> tuple[pd.DataFrame, pd.Series]:
    x, y = read_labelled_features(data_dir, label)
    return x.fillna(x.median()), y


def standardize(x: pd.DataFrame, reference: pd.DataFrame) -> pd.DataFrame:
    return (x - reference.mean()) / reference.std(ddof=0).where(
        reference.nunique() > 1, 1.0
    )


def pairwise_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1, None] - scores[None, labels == 0]
    return float(np.mean((np.sign(differences) + 1) / 2))


def kernel_density(values: np.ndarray, grid: np.ndarray) -> np.ndarray:
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    offsets = (grid[:, None] - values[None, :]) / bandwidth
    return np.exp(-(offsets**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def logistic_objective(z, y, c: float, intercept: float, coefficients) -> float:
    margins = np.asarray(z) @ coefficients + intercept
    losses = np.logaddexp(0, np.where(y, -margins, margins))
    return float(coefficients @ coefficients / 2 + c * _balanced_weights(y) @ losses)


def fit_logistic_newton(z, y, c: float) -> tuple[float, np.ndarray]:
    """Return the intercept and coefficients that minimise ``logistic_objective``."""
    design = np.column_stack([np.ones(len(y)), z])
    penalty = np.diag([0.0] + [1.0] * z.shape[1])
    beta = np.zeros(design.shape[1])
    weights = c * _balanced_weights(y)
    for _ in range(40):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - np.asarray(y))) + penalty @ beta
        beta -= np.linalg.solve(
            design.T * (weights * p * (1 - p)) @ design + penalty, gradient
        )
    return beta[0], beta[1:]


def gini_mass(pos_share, neg_share):
    return pos_share * neg_share / (pos_share + neg_share)


class GreedyTree:
    """A class-balanced decision tree that tries every feature and threshold at each node."""

    def __init__(self, x: pd.DataFrame, y: pd.Series, max_depth: int = 8):
        self.splits = {}
        self.scores = {}
        self.decreases = Counter()
        self._max_depth = max_depth
        self._totals = (y.sum(), len(y) - y.sum())
        self._grow(1, x, y.to_numpy())

    def predict(self, x: pd.DataFrame) -> np.ndarray:
        return np.array([self.scores[leaf] for leaf in assign_leaves(self.splits, x)])

    def _mass(self, n_pos, n):
        return gini_mass(n_pos / self._totals[0], (n - n_pos) / self._totals[1])

    def _grow(self, node: int, x: pd.DataFrame, y: np.ndarray) -> None:
        n, n_pos = len(y), y.sum()
        self.scores[node] = n_pos / (
            n_pos + (n - n_pos) * self._totals[0] / self._totals[1]
        )
        if node >= 2**self._max_depth or n < 50 or n_pos in (0, n):
            return
        best_split = (1e-15, None, None)
        n_left = np.arange(1, n)
        for feature in x:
            order = np.argsort(x[feature].to_numpy())
            values = x[feature].to_numpy()[order]
            left_pos = np.cumsum(y[order])[:-1]
            left_mass = self._mass(left_pos, n_left)
            right_mass = self._mass(n_pos - left_pos, n - n_left)
            gains = self._mass(n_pos, n) - left_mass - right_mass
            gains[(np.diff(values) == 0) | (n_left < 20) | (n - n_left < 20)] = 0
            i = gains.argmax()
            if gains[i] > best_split[0]:
                best_split = (gains[i], feature, values[i : i + 2].mean())
        gain, feature, threshold = best_split
        if feature:
            self.splits[node] = (feature, threshold)
            self.decreases[feature] += gain
            left_mask = (x[feature] <= threshold).to_numpy()
            self._grow(2 * node, x[left_mask], y[left_mask])
            self._grow(2 * node + 1, x[~left_mask], y[~left_mask])


def assign_leaves(splits: dict, x: pd.DataFrame) -> np.ndarray:
    """Return each row's leaf node, given ``splits`` as node -> (feature, threshold)."""
    nodes = np.ones(len(x), dtype=np.int64)
    for node, (feature, threshold) in sorted(splits.items()):
        node_mask = nodes == node
        nodes[node_mask] = 2 * node + (x[feature].to_numpy()[node_mask] > threshold)
    return nodes


def _balanced_weights(y) -> np.ndarray:
    y = np.asarray(y)
    return len(y) / (2 * np.bincount(y)[y])
