"""Column functions for binary labels, which may also be null (unlabelled) or -1 (disputed)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName, as_column, case_when

DECISION_THRESHOLD = 0.5


def is_binary(label: ColumnOrName) -> Column:
    """Check whether the label is 0 or 1."""
    return as_column(label).isin(0, 1)


def recode_labels(label: ColumnOrName, display_names: Mapping[int, str]) -> Column:
    """Map a label to its display name, or to null if it has none."""
    return case_when(label, display_names)


def predicted_label(score: ColumnOrName) -> Column:
    """Return 1 if the positive-class probability exceeds ``DECISION_THRESHOLD``, else 0."""
    return (as_column(score) > DECISION_THRESHOLD).cast("int")


def count_negatives(label: ColumnOrName = "label") -> Column:
    """Return an aggregate that counts rows labelled 0."""
    return F.count_if(as_column(label) == 0)


def count_positives(label: ColumnOrName = "label") -> Column:
    """Return an aggregate that counts rows labelled 1."""
    return F.count_if(as_column(label) == 1)


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(100.0 * as_column(part), total)


def positive_pct(label: ColumnOrName = "label") -> Column:
    """Aggregate the percentage of positives among binary labels; null if no label is binary."""
    return percentage(count_positives(label), F.count_if(is_binary(label)))
