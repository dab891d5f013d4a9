"""General helpers for building column expressions and window specs."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal without the per-element JVM calls that ``F.lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def case_when(column: ColumnOrName, branches: Mapping) -> Column:
    """Return the column or literal in ``branches`` whose key equals ``column``, or null if none."""
    column = as_column(column)
    cases = [F.when(column == key, result) for key, result in branches.items()]
    return F.coalesce(*cases, F.lit(None))


def cumulative_window(
    partition_by: Sequence[str], order_by: ColumnOrName
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
