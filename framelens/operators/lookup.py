"""Broadcast and skew-safe joins against per-group lookup tables."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from framelens.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the row and byte limits for broadcasting."""
    row_bytes = sum(
        (_estimate_field_bytes(field) for field in df.schema),
        start=F.lit(0).cast("bigint"),
    )
    n_rows, n_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a value's size as 8 bytes, plus its string length in bytes if it is non-numeric."""
    if isinstance(field.dataType, NumericType):
        return F.lit(8)
    return 8 + F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table that is too large to replicate or broadcast.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from a
    shuffle, so ``lookup_df`` is coalesced to discard any partitioning left by an aggregation.
    """
    return rows.join(
        lookup_df.coalesce(get_shuffle_partitions(rows.sparkSession)), list(on), how
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table that chooses its join strategy based on its size."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize ``df`` and measure it on the executors, collecting it only if it is small."""
        df.persist()
        try:
            if fits_broadcast(df):
                return cls(df.sparkSession.createDataFrame(df.toArrow()), is_small=True)
            return cls(materialize(df, "lookup"), is_small=False)
        finally:
            df.unpersist()

    def where(self, condition: Column) -> Self:
        """Return a copy of the lookup table filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is inner, left, semi or anti.

        A small table is broadcast. A large one is replicated per salt bucket to spread hot keys
        across tasks, and AQE further splits any partitions that are still skewed. With no join
        keys, the table's single row is added to every row as literal columns.
        """
        if not on:
            return rows.withColumns(self._constants())
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        # Salting by partition ID also spreads duplicate rows and is deterministic on task retry.
        salted_df = rows.withColumn("_salt", F.spark_partition_id() % NUM_SALT_BUCKETS)
        replicated_df = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1)))
        )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )

    def _constants(self) -> dict[str, Column]:
        row = self.table.first()
        return {name: F.lit(row[name]).cast(dtype) for name, dtype in self.table.dtypes}
