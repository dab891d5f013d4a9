"""Plain data structures for fitted models."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from framelens.operators.preparation import ScalingParams

# Supported model kinds.
TREE = "tree"
LOGISTIC = "logistic"
BOTH_KINDS = (TREE, LOGISTIC)

ROOT = 1


class Split(NamedTuple):
    """A split rule: rows with ``feature`` at or below ``threshold`` go left, the others right."""

    feature: str
    threshold: float


class ClassCounts(NamedTuple):
    """The number of training rows of each class at a node."""

    n_neg: int
    n_pos: int


@dataclass(frozen=True)
class Tree:
    """A decision tree. The root is node 1, and node n has the children 2n and 2n + 1."""

    KIND = TREE

    splits: Mapping[int, Split]
    counts: Mapping[int, ClassCounts]

    @property
    def features(self) -> set[str]:
        """The features used in at least one split."""
        return {split.feature for split in self.splits.values()}

    @property
    def leaves(self) -> list[int]:
        """The IDs of the leaf nodes."""
        return [node for node in self.counts if node not in self.splits]

    @property
    def depth(self) -> int:
        """The number of splits on the longest path from the root to a leaf."""
        return max(self.counts).bit_length() - 1

    def score(self, node: int) -> float:
        """Return a node's positive fraction, with class weights balanced at the root."""
        counts = self.counts[node]
        totals = self.counts[ROOT]
        neg = counts.n_neg / max(totals.n_neg, 1)
        pos = counts.n_pos / max(totals.n_pos, 1)
        return pos / (pos + neg)

    def pruned(self, max_depth: int, min_split: int = 0) -> "Tree":
        """Return a copy pruned to tighter limits, equivalent to greedy training with them."""
        splits, counts, queue = {}, {}, [ROOT]
        for node in queue:
            counts[node] = self.counts[node]
            can_split = node < 2 ** max_depth and sum(counts[node]) >= min_split
            if can_split and node in self.splits:
                splits[node] = self.splits[node]
                queue += [2 * node, 2 * node + 1]
        return Tree(splits, counts)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression on features that are standardised by ``scales``."""

    KIND = LOGISTIC

    intercept: float
    coefficients: Mapping[str, float]
    scales: Mapping[str, ScalingParams]

    @property
    def features(self) -> set[str]:
        """The features with a non-zero coefficient."""
        return {name for name, coefficient in self.coefficients.items() if coefficient}

    @property
    def terms(self) -> dict[str, float]:
        """The coefficients, including the intercept."""
        return {"intercept": self.intercept, **self.coefficients}

    def margin_around(self, point: Mapping[str, float]) -> list[float]:
        """Return the log-odds at ``point``, followed by the slope for each unscaled feature."""
        margin = self.intercept
        slopes = dict.fromkeys(point, 0.0)
        for name, coefficient in sorted(self.coefficients.items()):
            slopes[name] = coefficient / self.scales[name].spread
            margin += slopes[name] * (point[name] - self.scales[name].centre)
        return [margin, *slopes.values()]


Model = Tree | LogisticModel
