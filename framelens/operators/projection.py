"""Optimiser and codegen barriers for wide or expensive projections.

Both helpers pass each row through a generator that yields exactly one row. Column pruning and
predicate pushdown on other columns still reach the underlying scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream operators from recomputing it.

    Spark pushes a filter below a plain projection by inlining the projection's expressions into the
    filter, once per reference.
    """
    return df.withColumn(name, F.explode(F.array(column)))


def break_method(df: DataFrame) -> DataFrame:
    """Return the same rows, with downstream operators compiled into a separate Java method.

    Whole-stage codegen emits one method for a scan and all projections on top of it. The JVM does
    not JIT-compile methods over 8,000 bytes, and interpreting them is about five times slower.
    """
    return compute_once(df, "_break", F.lit(0)).drop("_break")
