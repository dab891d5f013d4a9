"""Training for class-balanced decision trees using Gini impurity."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from framelens.models import tree_tasks as tasks
from framelens.models.matrix import ModelMatrix
from framelens.models.structures import ROOT, ClassCounts, Split, Tree
from framelens.operators.reshape import stack_columns
from framelens.runtime import cached, scratch_folder

ROWS_FOR_ONE_PARTITION = 10_000

# About 128 MB of feature data.
MAX_ROWS_PER_PARTITION = 500_000

# The target sample size for finding thresholds is the larger of max_bins squared and this value.
MIN_SAMPLED_ROWS = 10_000

# A candidate split. Rows whose bin code for the feature is at most ``code`` go left.
_CANDIDATE_DTYPE = np.dtype(
    [("feature", np.int32), ("threshold", np.float64), ("code", np.int32)]
)

# The columns that define a saved MLlib tree's structure. The root is 0; a leaf's children are -1.
_SAVED_NODES_SCHEMA = (
    "id int, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"
)


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``min_split`` and ``min_leaf`` are unweighted row counts.

    Each split is the best of up to ``max_bins - 1`` quantile thresholds per feature.
    """

    max_depth: int = 8
    min_split: int = 50
    min_leaf: int = 20
    max_bins: int = 256


@dataclass(frozen=True)
class TreeLearner:
    """Fits trees on cached rows that each have a unique ``_row`` ID."""

    rows: DataFrame
    features: Sequence[str]
    seed: int

    def fit(self, settings: TreeSettings) -> Tree:
        """Fit a tree with balanced class weights."""
        [tree] = self.fit_each([F.lit(True)], settings)
        return tree

    def fit_each(
        self, conditions: Sequence[Column], settings: TreeSettings
    ) -> list[Tree]:
        """Fit one tree per filter condition, each with its own class weights and thresholds.

        The rows are binned once, and each pass over the binned data adds a level to every tree.
        """
        if settings.max_bins < 2 or settings.min_leaf < 1 or settings.max_depth < 0:
            raise ValueError(f"cannot fit a tree with {settings}")
        totals = _class_totals(self.rows, conditions)
        if not all(map(any, totals)):
            raise ValueError("cannot fit a tree without rows")
        thresholds = self._thresholds(conditions, totals, settings.max_bins)
        edges, candidates = _merge_bin_edges(thresholds, len(conditions), self.features)
        code_type = np.min_scalar_type(
            sum(len(bin_edges) + 1 for bin_edges in edges.values())
        )
        membership = F.array(*(condition.eqNullSafe(True) for condition in conditions))
        df = self.rows.select("label", membership.alias("_members"), *self.features)
        binned_df = df.mapInArrow(
            partial(tasks.bin_rows, edges, code_type), tasks.BLOCK_SCHEMA
        )
        with cached(binned_df) as blocks:
            return _grow(blocks, code_type, self.features, candidates, totals, settings)

    def _thresholds(
        self,
        conditions: Sequence[Column],
        totals: Sequence[tasks.Counts],
        max_bins: int,
    ) -> dict[tuple[int, int], list[float]]:
        """Compute quantile thresholds by tree and feature from a bounded sample per tree."""
        fractions = [
            min(max(max_bins**2, MIN_SAMPLED_ROWS) / sum(total), 1.0)
            for total in totals
        ]
        sampled_ids = []
        for tree_no, condition in enumerate(conditions):
            if all(totals[tree_no]):
                row_ids = self.rows.where(condition).select(
                    "_row", F.lit(tree_no).alias("tree_no")
                )
                sampled_ids.append(
                    _sample_for_thresholds(row_ids, fractions[tree_no], self.seed)
                )
        if not sampled_ids:
            return {}
        sample_df = self.rows.join(
            F.broadcast(reduce(DataFrame.union, sampled_ids)), "_row"
        )
        stacked_df = stack_columns(sample_df, self.features, ["tree_no", "label"])
        groups = stacked_df.groupBy("tree_no", "series")
        threshold_fn = partial(tasks.find_thresholds, totals, fractions, max_bins)
        result_df = groups.applyInArrow(
            lambda sample: threshold_fn(sample), tasks.THRESHOLD_SCHEMA
        )
        return {
            (row.tree_no, row.series): row.thresholds for row in result_df.collect()
        }


@contextmanager
def tree_learner(matrix: ModelMatrix, seed: int) -> Iterator[TreeLearner]:
    """Yield a learner for all rows of ``matrix``, valid inside the ``with`` block.

    Candidate thresholds are sampled per partition, so the rows are repartitioned and sorted by
    their unique key. A seed then gives the same tree regardless of file layout or cluster size.
    """
    n_partitions = _partition_count(matrix.n_rows)
    sorted_df = matrix.rows.repartition(n_partitions, *matrix.key).sortWithinPartitions(
        *matrix.key
    )
    indexed_df = sorted_df.drop(*matrix.key).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    with cached(indexed_df) as cached_df:
        yield TreeLearner(cached_df, matrix.features, seed)


def extract_tree_structure(
    spark: SparkSession, model: DecisionTreeRegressionModel, features: Sequence[str]
) -> tuple[dict[int, Split], list[int]]:
    """Return an MLlib tree's splits and its leaves, in MLlib's left-to-right leaf index order."""
    nodes_by_id = {row.id: row for row in _read_saved_nodes(spark, model)}
    splits = {}
    leaves = []
    stack = [(ROOT, nodes_by_id[0])]
    while stack:
        node, row = stack.pop()
        if row.leftChild < 0:
            leaves.append(node)
        else:
            feature, [threshold] = row.split
            splits[node] = Split(features[feature], threshold)
            stack += [
                (2 * node + 1, nodes_by_id[row.rightChild]),
                (2 * node, nodes_by_id[row.leftChild]),
            ]
    return splits, leaves


def _read_saved_nodes(
    spark: SparkSession, model: DecisionTreeRegressionModel
) -> list[Row]:
    """Save the model and read back its nodes, which PySpark does not expose directly.

    The tree depth bounds the number of rows collected.
    """
    with scratch_folder(spark, "tree") as folder:
        model.write().session(spark).save(f"{folder}/model")
        return (
            spark.read.schema(_SAVED_NODES_SCHEMA)
            .parquet(f"{folder}/model/data")
            .collect()
        )


def _partition_count(n_rows: int) -> int:
    """Choose a partition count that grows with the square root of ``n_rows``, up to a size cap.

    Every partition shuffles histograms at every tree level, so fewer, larger ones are cheaper.
    """
    exponent = round(math.log2(max(n_rows / ROWS_FOR_ONE_PARTITION, 1)) / 2)
    return max(2**exponent, math.ceil(n_rows / MAX_ROWS_PER_PARTITION))


def _class_totals(df: DataFrame, conditions: Sequence[Column]) -> list[tasks.Counts]:
    classes = [F.col("label") == label for label in (0, 1)]
    aggs = [
        F.count_if(condition & in_class)
        for condition in conditions
        for in_class in classes
    ]
    [counts] = df.agg(*aggs).collect()
    return list(zip(counts[::2], counts[1::2], strict=True))


def _sample_for_thresholds(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's threshold sampling, so that a seed gives the same tree as in MLlib."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, df._jdf.schema()), spark
    )


def _merge_bin_edges(
    thresholds: Mapping[tuple[int, int], Sequence[float]],
    n_trees: int,
    features: Sequence[str],
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Return bin edges per feature (the union of all thresholds) and candidate splits per tree."""
    edges = {}
    candidates = [[] for _ in range(n_trees)]
    offset = 0
    for feature, name in enumerate(features):
        thresholds_by_tree = [
            thresholds.get((tree_no, feature), []) for tree_no in range(n_trees)
        ]
        edges[name] = np.unique(np.concatenate(thresholds_by_tree))
        for tree_candidates, tree_thresholds in zip(
            candidates, thresholds_by_tree, strict=True
        ):
            codes = offset + np.searchsorted(edges[name], tree_thresholds)
            tree_candidates += [
                (feature, *cut) for cut in zip(tree_thresholds, codes, strict=True)
            ]
        offset += len(edges[name]) + 1
    return edges, [
        np.array(tree_candidates, _CANDIDATE_DTYPE) for tree_candidates in candidates
    ]


def _grow(
    blocks: DataFrame,
    code_type: np.dtype,
    features: Sequence[str],
    candidates: Sequence[np.ndarray],
    totals: Sequence[tasks.Counts],
    settings: TreeSettings,
) -> list[Tree]:
    split_indices = [{} for _ in totals]
    splits = [{} for _ in totals]
    counts = [{ROOT: ClassCounts(*total)} for total in totals]
    for depth in range(settings.max_depth):
        open_nodes = [
            {
                node: tuple(n)
                for node, n in tree_counts.items()
                if node >= 2**depth
                and all(n)
                and sum(n) >= settings.min_split
                and len(tree_candidates)
            }
            for tree_counts, tree_candidates in zip(counts, candidates, strict=True)
        ]
        if not any(open_nodes):
            break
        histogram_fn = partial(
            tasks.count_bins, candidates, split_indices, open_nodes, code_type
        )
        histograms = blocks.mapInArrow(histogram_fn, tasks.HISTOGRAM_SCHEMA)
        best_df = _find_best_splits(
            histograms, candidates, totals, open_nodes, settings.min_leaf
        )
        for tree_no, node, candidate, left_neg, left_pos in sorted(best_df.collect()):
            feature, threshold, _ = candidates[tree_no][candidate].item()
            split_indices[tree_no][node] = candidate
            splits[tree_no][node] = Split(features[feature], threshold)
            n_neg, n_pos = counts[tree_no][node]
            counts[tree_no][2 * node] = ClassCounts(left_neg, left_pos)
            counts[tree_no][2 * node + 1] = ClassCounts(
                n_neg - left_neg, n_pos - left_pos
            )
    return list(map(Tree, splits, counts))


def _find_best_splits(
    histograms: DataFrame,
    candidates: Sequence[np.ndarray],
    totals: Sequence[tasks.Counts],
    open_nodes: Sequence[Mapping[int, tasks.Counts]],
    min_leaf: int,
) -> DataFrame:
    """Return the best split for each open node that has a split with positive gain.

    Each node's histograms are summed incrementally, one batch at a time.
    """

    def select_split(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree_no, node = (part.as_py() for part in key)
        node_counts = open_nodes[tree_no][node]
        best = tasks.find_best_split(
            candidates[tree_no], totals[tree_no], node_counts, min_leaf, batches
        )
        if len(best["candidate"]):
            yield pa.record_batch(
                {"tree_no": np.int32([tree_no]), "node": [node], **best}
            )

    return histograms.groupBy("tree_no", "node").applyInArrow(
        select_split, tasks.SPLIT_SCHEMA
    )
