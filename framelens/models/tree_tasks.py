"""Executor-side functions for training several trees on one binned copy of the data.

This module is pickled by value, so the package need not be installed on the cluster. It therefore
must not import from the package. Trees and features are identified by index.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

THRESHOLD_SCHEMA = "tree_no int, series int, thresholds array<double>"
BLOCK_SCHEMA = "labels binary, members binary, codes binary"
HISTOGRAM_SCHEMA = "tree_no int, node bigint, counts binary"
SPLIT_SCHEMA = (
    "tree_no int, node bigint, candidate int, left_neg bigint, left_pos bigint"
)

# Prevents floating-point rounding error from being counted as a gain.
MIN_GAIN = 1e-12

Counts = tuple[int, int]


def find_thresholds(
    totals: Sequence[Counts], shares: Sequence[float], max_bins: int, sample: pa.Table
) -> pa.Table:
    """Find the midpoints that split one tree's sample of one feature into equal-weight bins."""
    tree_no = sample["tree_no"][0].as_py()
    series = sample["series"][0].as_py()
    n_neg, n_pos = totals[tree_no]
    n_bins = min(max_bins, n_neg + n_pos)
    total_weight = shares[tree_no] * (2.0 * n_neg * n_pos)
    values = sample["value"].to_numpy()
    labels = sample["label"].to_numpy()
    values, weights = values[values != 0], np.where(labels, n_neg, n_pos)[values != 0]
    # As in MLlib, zero's weight is the expected sample weight minus that of the non-zero values.
    zero_weight = total_weight - weights.sum()
    if zero_weight > 100 * sys.float_info.epsilon * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values.astype(np.float64), return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) > n_bins:
        cut_indices, target = [], total_weight / n_bins
        for i, (below, above) in enumerate(
            pairwise(np.bincount(inverse, weights).cumsum().data)
        ):
            if abs(below - target) < abs(above - target):
                cut_indices.append(i)
                target += total_weight / n_bins
        midpoints = midpoints[cut_indices]
    key = {"tree_no": np.int32([tree_no]), "series": np.int32([series])}
    return pa.table(key | {"thresholds": [midpoints]})


def bin_rows(
    edges: Mapping[str, np.ndarray],
    code_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin the features and serialise each batch into one row.

    A value's code is its bin index, numbered consecutively across all features.
    """
    for batch in batches:
        codes = np.empty((len(batch), len(edges)), code_type)
        offset = 0
        for feature, (name, bin_edges) in enumerate(edges.items()):
            values = batch[name].to_numpy()
            # searchsorted is faster on sorted values, which outweighs the cost of the sort.
            order = np.argsort(values)
            codes[order, feature] = offset + np.searchsorted(bin_edges, values[order])
            offset += len(bin_edges) + 1
        block = {
            "labels": batch["label"].to_numpy() == 1,
            "members": batch["_members"].flatten().to_numpy(zero_copy_only=False),
            "codes": codes,
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in block.items()}
        )


def count_bins(
    candidates: Sequence[np.ndarray],
    splits: Sequence[Mapping[int, int]],
    open_nodes: Sequence[Mapping[int, Counts]],
    code_type: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the bin codes between consecutive candidate splits, per open node and class."""
    for batch in batches:
        labels = _unpack_buffers(batch["labels"], bool)
        membership = _unpack_buffers(batch["members"], bool).reshape(len(labels), -1)
        codes = _unpack_buffers(batch["codes"], code_type).reshape(len(labels), -1)
        codes_by_feature = np.ascontiguousarray(codes.T)
        for tree_no, tree_candidates in enumerate(candidates):
            root_rows = np.flatnonzero(membership[:, tree_no])
            for node, rows in _route_rows(
                codes_by_feature,
                root_rows,
                tree_candidates,
                splits[tree_no],
                open_nodes[tree_no],
            ):
                is_pos = labels.take(rows)
                rows_by_class = (rows.compress(~is_pos), rows.compress(is_pos))
                counts = np.int32(
                    [
                        _build_histogram(codes, subset, tree_candidates["code"])
                        for subset in rows_by_class
                    ]
                )
                key = {"tree_no": np.int32([tree_no]), "node": [node]}
                yield pa.record_batch(key | {"counts": [counts.tobytes()]})


def find_best_split(
    candidates: np.ndarray,
    root_counts: Counts,
    node_counts: Counts,
    min_leaf: int,
    histograms: Iterable[pa.RecordBatch],
) -> dict[str, np.ndarray]:
    """Return a node's highest-gain candidate and the class counts of its left child.

    Ties go to the first candidate. The arrays are empty if no valid split reaches ``MIN_GAIN``.
    """
    counts = np.zeros((2, len(candidates)), np.int64)
    for batch in histograms:
        counts += (
            _unpack_buffers(batch["counts"], np.int32)
            .reshape(-1, *counts.shape)
            .sum(axis=0)
        )
    parent = np.int64(node_counts)[:, None]
    # The cumulative sum counts every row once per preceding feature, so subtract those counts.
    left = counts.cumsum(axis=1) - parent * candidates["feature"]
    valid = np.flatnonzero(
        np.minimum(left.sum(axis=0), (parent - left).sum(axis=0)) >= min_leaf
    )
    left = left[:, valid]

    parent_weight, gain = _weight_and_impurity(parent, root_counts)
    for child in (left, parent - left):
        child_weight, impurity = _weight_and_impurity(child, root_counts)
        gain = gain - child_weight / parent_weight * impurity
    best = np.flatnonzero(gain == gain.max(initial=MIN_GAIN))[:1]
    neg, pos = left[:, best]
    return {"candidate": valid[best].astype(np.int32), "left_neg": neg, "left_pos": pos}


def _weight_and_impurity(
    counts: np.ndarray, root_counts: Counts
) -> tuple[np.ndarray, np.ndarray]:
    """Return total weight and half the Gini impurity, weighting each class by the other's size."""
    neg = counts[0] * float(root_counts[1])
    pos = counts[1] * float(root_counts[0])
    weight = neg + pos
    return weight, (pos - pos * pos / weight) / weight


def _route_rows(
    codes_by_feature: np.ndarray,
    root_rows: np.ndarray,
    candidates: np.ndarray,
    splits: Mapping[int, int],
    target_nodes: Mapping[int, Counts],
) -> Iterator[tuple[int, np.ndarray]]:
    """Route ``root_rows`` down the tree and yield each non-empty target node with its rows."""
    ancestors = {
        node >> levels
        for node in target_nodes
        for levels in range(1, node.bit_length())
    }
    stack = [(1, root_rows)]
    while stack:
        node, rows = stack.pop()
        if node in target_nodes and len(rows):
            yield node, rows
        elif node in ancestors:
            feature, _, code = candidates[splits[node]].item()
            goes_right = codes_by_feature[feature].take(rows) > code
            stack.append((2 * node, rows.compress(~goes_right)))
            stack.append((2 * node + 1, rows.compress(goes_right)))


def _build_histogram(
    codes: np.ndarray, rows: np.ndarray, split_codes: np.ndarray
) -> np.ndarray:
    counts = np.zeros(split_codes[-1] + 1, np.int64)
    # bincount upcasts the codes to 64 bits, so process them in chunks that fit in the CPU cache.
    for start in range(0, len(rows), 4_096):
        chunk = codes.take(rows[start : start + 4_096], axis=0)
        counts += np.bincount(chunk.ravel(), minlength=len(counts))[: len(counts)]
    return np.diff(counts.cumsum()[split_codes], prepend=0)


def _unpack_buffers(blobs: pa.Array, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(b"".join(blob.as_buffer() for blob in blobs), dtype)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
