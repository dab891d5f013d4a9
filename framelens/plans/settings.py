"""Study configuration: target label, features, validation and model hyperparameters."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from framelens.models.logistic import LogisticSettings
from framelens.models.structures import LOGISTIC, TREE
from framelens.models.tree import TreeSettings
from framelens.plans.features import FEATURES
from framelens.telemetry import FRAME_KEY, LABEL_A


@dataclass(frozen=True)
class StudySettings:
    """Configuration for a study. Override fields with ``dataclasses.replace(DEFAULTS, ...)``.

    The defaults have two sources of data leakage that inflate test metrics: imputation medians are
    computed from all frames, including the test set, and ``event_time`` is a feature although it
    is known only after a play ends. Set ``fill_from_train`` and ``features`` to avoid them.
    """

    label: str = LABEL_A
    features: Sequence[str] = FEATURES
    key: Sequence[str] = FRAME_KEY
    seed: int = 42
    test_share: float = 0.2
    folds: int = 5
    fill_from_train: bool = False
    tree: TreeSettings = field(default_factory=TreeSettings)
    logistic: LogisticSettings = field(default_factory=LogisticSettings)

    @property
    def fold_numbers(self) -> range:
        """The cross-validation fold numbers, starting at 1."""
        return range(1, self.folds + 1)

    def of_model(self, kind: str) -> TreeSettings | LogisticSettings:
        """Return the hyperparameters for the given model type."""
        return {TREE: self.tree, LOGISTIC: self.logistic}[kind]


DEFAULTS = StudySettings()
