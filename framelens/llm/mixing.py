"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

A word budget is allocated to sources by weight, with each source capped at ``max_epochs``; the
excess from capped sources is redistributed to the others. A source allocated 1.3 epochs contributes
every document once, plus a second copy of the first documents in a seeded shuffle order, up to 30%
of its words. Only that cutoff is computed, so the texts are never sorted.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import array_literal, cumulative_window
from framelens.llm.words import word_count
from framelens.runtime import materialize, scratch_tables

MIN_SLICES = 256


@dataclass(frozen=True)
class CorpusMix:
    """A sampling plan that determines how many copies of each document to include.

    A source's sampled word count differs from its target by at most half a document. A null text
    has zero words, and a null source is treated like any other. Sources with no words or no positive
    weight are excluded. Rows with the same ``doc_id``, including null, are sampled together.
    """

    sizes: DataFrame
    sources: DataFrame
    n_slices: int
    seed: int

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: float = 2.0,
        seed: int = 42,
    ) -> Self:
        """Plan a mix with a budget of ``budget_share`` times the corpus word count.

        ``docs`` has ``doc_id``, ``source`` and ``text``; ``weights`` has ``source`` and ``weight``.
        If every source reaches its cap, the mix stays below the budget.
        """
        sizes = materialize(
            docs.select("doc_id", "source", word_count("text").alias("size")),
            "mix-sizes",
        )
        # With sqrt(n) slices, both stages of the cutoff search process about sqrt(n) rows per source.
        n_slices = max(MIN_SLICES, math.isqrt(sizes.count()))
        with scratch_tables(docs.sparkSession, "mix") as store:
            sources = store(_join_source_weights(sizes, weights))
            full_epochs = F.floor(
                F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
            )
            targets = water_fill(sources, budget_share, max_epochs).withColumn(
                "epochs", full_epochs
            )
            cutoffs = _fractional_epoch_cutoffs(
                sizes.select("size", *_shuffle_keys(n_slices, seed)), targets
            )
            sources = materialize(
                targets.join(cutoffs, "origin", "left"), "mix-sources"
            )
        return cls(sizes, sources, n_slices, seed)

    def account(self) -> DataFrame:
        """Return each document's size and sampled words (``taken``), with its source's size and target."""
        sampled_words = (F.col("copies") * F.col("row.size")).alias("taken")
        return self._with_copies(self.sizes).select(
            "row.doc_id",
            "row.size",
            "source_size",
            "target",
            sampled_words,
            "row.source",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Repeat each row of the corpus its planned number of times, preserving all columns."""
        repeated = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return (
            self._with_copies(docs).select("row", F.explode(repeated)).select("row.*")
        )

    def _with_copies(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(
            F.struct("*").alias("row"), *_shuffle_keys(self.n_slices, self.seed)
        )
        is_within_cutoff = (F.col("slice") < F.col("cut_slice")) | (
            (F.col("slice") == F.col("cut_slice"))
            & (F.col("draw") <= F.col("cut_draw"))
        )
        copies = F.col("epochs") + F.when(is_within_cutoff, 1).otherwise(0)
        # The sources table is materialised, so Spark broadcasts it if and only if it is small.
        return keyed_docs.join(self.sources, "origin").withColumn("copies", copies)


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    The water level, in words per unit of weight, is raised until no more sources reach their cap.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level, n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * level
        stats = sources.agg(
            F.count_if(is_capped).alias("n_capped"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("settled"),
            F.sum("source_size").alias("total"),
        ).first()
        if stats.n_capped == n_capped or not stats.open_weight:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = max(
            level, (budget_share * stats.total - stats.settled) / stats.open_weight
        )
        n_capped = stats.n_capped


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code point order, nulls last."""
    order = F.asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(
        sources.withColumn("part", F.spark_partition_id()), "mix-weights"
    )
    partition_sizes = dict(sources.groupBy("part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    local_rank = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    global_rank = array_literal(offsets, "bigint")[F.col("part")] + local_rank
    weight = array_literal(cycle, "double")[global_rank % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("origin")


def _shuffle_keys(n_slices: int, seed: int) -> list[Column]:
    """Return the source join key and the seeded sort keys within a source: ``slice``, then ``draw``."""
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    return [
        _source_join_key(),
        F.pmod(doc_hash, F.lit(n_slices)).alias("slice"),
        doc_hash.alias("draw"),
    ]


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    valid_weights = weights.where((F.col("weight") > 0) & (F.col("weight") < math.inf))
    source_weights = valid_weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    joined = source_sizes.select(_source_join_key(), "source_size").join(
        source_weights, "origin", "left"
    )
    return joined.fillna(0.0, ["weight"])


def _fractional_epoch_cutoffs(keyed_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the last ``slice`` and ``draw`` included in each source's fractional epoch."""
    size, quota = F.col("size"), F.col("quota")
    remaining_words = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoff_slices = (
        keyed_sizes.groupBy("origin", "slice")
        .agg(F.sum(size).alias("size"))
        .join(targets.select("origin", remaining_words.alias("quota")), "origin")
        .withColumn(
            "quota",
            quota - (F.sum(size).over(cumulative_window(["origin"], "slice")) - size),
        )
        .where((quota > 0) & (quota <= size))
        .select("origin", "slice", "quota")
    )
    midpoint = F.sum(size).over(cumulative_window(["origin"], "draw")) - size / 2
    return (
        keyed_sizes.join(cutoff_slices, ["origin", "slice"])
        .groupBy("origin", "slice", "quota", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn("draw", F.when(midpoint < quota, F.col("draw")))
        .groupBy("origin")
        .agg(F.max("slice").alias("cut_slice"), F.max("draw").alias("cut_draw"))
    )
