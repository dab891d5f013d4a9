"""Stratified samples, splits and folds with exact sizes.

A seeded hash of the key gives each class a random order that is independent of partitioning.
Only the hashes at the split boundaries are computed. Rows are then assigned by comparing their
hash with those few constants, so the table itself is never sorted or shuffled.

The key must be unique. Rows with a null label belong to no class and are dropped.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName, case_when
from framelens.operators.classes import Label, class_counts
from framelens.operators.quantiles import order_statistics


def seeded_hash(key: Sequence[ColumnOrName], salt: str, seed: int) -> Column:
    """Return a deterministic 64-bit hash of ``key``. Different salts give independent hashes."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def as_fraction(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value between 0 and 1."""
    return hash_col / 2.0**64 + 0.5


@dataclass(frozen=True)
class StratifiedSampler:
    """Draws independent stratified samples from a table whose class counts are computed once.

    Each draw is returned as a column expression determined by the table's key and label.
    """

    rows: DataFrame
    key: Sequence[str]
    label: str
    seed: int
    counts: Mapping[Label, int]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], label: str, seed: int) -> Self:
        """Create a sampler by counting the rows in each class of ``df``."""
        return cls(
            df.where(F.isnotnull(label)), key, label, seed, class_counts(df, label)
        )

    @property
    def size(self) -> int:
        """The total row count across all classes."""
        return sum(self.counts.values())

    def sample(self, size: int) -> Column:
        """Return a predicate that selects exactly ``size`` rows, preserving class proportions."""
        return self._is_among_first(self._proportional_quotas(size, "sample"), "sample")

    def capped(self, caps: Mapping[Label, int]) -> Column:
        """Return a predicate that selects ``caps[c]`` rows of class c, or all if it has fewer."""
        quotas = {c: min(n, caps.get(c, 0)) for c, n in self.counts.items()}
        return self._is_among_first(quotas, "cap")

    def split(self, test_fraction: float) -> Column:
        """Assign 'test' to ``test_fraction`` of the rows, rounded up, and 'train' to the rest."""
        n_test = math.ceil(self.size * Fraction(str(test_fraction)))
        quotas = self._proportional_quotas(self.size - n_test, "train set")
        return F.when(self._is_among_first(quotas, "split"), "train").otherwise("test")

    def folds(self, n_folds: int) -> Column:
        """Assign folds 1 to ``n_folds``. Sizes differ by at most one, overall and per class."""
        if n_folds < 2:
            raise ValueError(
                f"cross-validation needs at least two folds, not {n_folds}"
            )
        return 1 + self._part(allocate_round_robin(self.counts, n_folds), "fold")

    def _proportional_quotas(self, size: int, subset_name: str) -> dict[Label, int]:
        rare_classes = [c for c, n in self.counts.items() if n < 2]
        if rare_classes:
            raise ValueError(
                f"cannot stratify: class {rare_classes[0]!r} has fewer than two rows"
            )
        if not 0 < size < self.size:
            raise ValueError(
                f"the {subset_name} must have some but not all of {self.size} rows: {size}"
            )
        return allocate_largest_remainder(self.counts, size)

    def _is_among_first(self, quotas: Mapping[Label, int], salt: str) -> Column:
        sizes = {c: (quota, self.counts[c] - quota) for c, quota in quotas.items()}
        return self._part(sizes, salt) == 0

    def _part(self, sizes: Mapping[Label, Sequence[int]], salt: str) -> Column:
        """Split each class by ``sizes`` in hash order and return the zero-based split index."""
        row_hash = seeded_hash(self.key, salt, self.seed)
        offsets = {
            c: list(accumulate(split_sizes[:-1])) for c, split_sizes in sizes.items()
        }
        boundaries = {
            c: [rank for rank in offsets[c] if 0 < rank < self.counts[c]] for c in sizes
        }
        hashes = self._hashes_at(
            {c: ranks for c, ranks in boundaries.items() if ranks}, row_hash
        )
        split_indices = {
            c: offsets[c].count(0)
            + sum((row_hash >= hashes[c, rank]).cast("int") for rank in boundaries[c])
            for c in sizes
        }
        return case_when(self.label, split_indices).cast("int")

    def _hashes_at(
        self, ranks: Mapping[Label, Sequence[int]], row_hash: Column
    ) -> dict[tuple[Label, int], int]:
        """Return the hash at each requested rank, keyed by class and rank."""
        if not ranks:
            return {}
        values = self.rows.select(
            F.col(self.label).alias("label"), row_hash.alias("value")
        )
        target_ranks = case_when("label", {c: F.lit(list(ranks[c])) for c in ranks})
        boundaries = order_statistics(
            values, ["label"], target_ranks, self._buckets_near(ranks)
        ).collect()
        if any(row.ties > 1 for row in boundaries):
            raise ValueError(
                f"cannot draw exact sizes: {', '.join(self.key)} is not a unique key"
            )
        return {(row.label, row.rank): row.value for row in boundaries}

    def _buckets_near(self, ranks: Mapping[Label, Sequence[int]]) -> list[Column]:
        """Build one bucket per hash near a target rank, and coarse buckets for all other hashes.

        Hashes are uniform, so a hash predicts its rank among n with a standard deviation of at most
        sqrt(n) / 2. A margin of eight standard deviations per side finds the ranks in one pass.
        """
        value = F.col("value")
        coarse_buckets = {}
        exact_buckets = {}
        for c, target_ranks in ranks.items():
            estimated_rank = as_fraction(value) * self.counts[c]
            distance = F.least(
                F.lit(math.inf),
                *(F.abs(estimated_rank - rank) for rank in target_ranks),
            )
            coarse_buckets[c] = sum(
                (estimated_rank > rank).cast("int") for rank in target_ranks
            )
            exact_buckets[c] = F.when(
                distance <= 4 * math.sqrt(self.counts[c]) + 1, value
            )
        return [case_when("label", coarse_buckets), case_when("label", exact_buckets)]


def allocate_largest_remainder(
    counts: Mapping[Label, int], size: int
) -> dict[Label, int]:
    """Allocate ``size`` rows in proportion to ``counts``; tied remainders go to the lower class."""
    total = sum(counts.values())
    quotas = {c: size * n // total for c, n in counts.items()}
    by_remainder = sorted(counts, key=lambda c: (-(size * counts[c] % total), c))
    for c in by_remainder[: size - sum(quotas.values())]:
        quotas[c] += 1
    return quotas


def allocate_round_robin(
    counts: Mapping[Label, int], n_folds: int
) -> dict[Label, list[int]]:
    """Return each class's fold sizes under a round-robin that continues from class to class."""
    sizes, offset = {}, 0
    for c, n in sorted(counts.items()):
        sizes[c] = [
            len(range((fold - offset) % n_folds, n, n_folds)) for fold in range(n_folds)
        ]
        offset += n
    return sizes


def stratified_sample(
    df: DataFrame, key: Sequence[str], label: str, size: int, seed: int
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, preserving class proportions."""
    sampler = StratifiedSampler.of(df, key, label, seed)
    return sampler.rows.where(sampler.sample(size))


def capped_class_sample(
    df: DataFrame, key: Sequence[str], label: str, caps: Mapping[Label, int], seed: int
) -> DataFrame:
    """Sample a fixed number of rows from each class in ``caps``, or all rows of a smaller class."""
    sampler = StratifiedSampler.of(df, key, label, seed)
    return sampler.rows.where(sampler.capped(caps))


def stratified_split(
    df: DataFrame, key: Sequence[str], label: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exact sizes and matching class ratios."""
    sampler = StratifiedSampler.of(df, key, label, seed)
    return sampler.rows.withColumn("split", sampler.split(test_fraction))


def stratified_folds(
    df: DataFrame, key: Sequence[str], label: str, folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``, independent of any sample or split with the same seed."""
    sampler = StratifiedSampler.of(df, key, label, seed)
    return sampler.rows.withColumn("fold", sampler.folds(folds))


def assign_group_folds(
    df: DataFrame, group: Sequence[ColumnOrName], folds: int, seed: int
) -> DataFrame:
    """Add ``fold``, from 1 to ``folds``, constant within each group. Fold sizes vary randomly."""
    fold = 1 + F.pmod(seeded_hash(group, "grouped fold", seed), F.lit(folds))
    return df.withColumn("fold", fold.cast("int"))
