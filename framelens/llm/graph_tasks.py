"""NumPy kernels for the nearest-neighbour graph, run on bounded blocks of nodes or queries.

Vectors are passed between tasks as int16-quantised codes that preserve only direction. Their dot
products are exact in double precision, so a pair gets an identical score in every task.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from framelens.llm.arrays import (
    unflatten_bytes,
    expand_groups,
    flatten_bytes,
    run_offsets,
    lists_to_matrix,
)

EDGES_SCHEMA = "node bigint, other bigint, score double, is_new boolean"
BEAMS_SCHEMA = "query_id bigint, code binary, beam array<bigint>, scores array<double>, next array<bigint>"
NEAREST_SCHEMA = "query_id bigint, node bigint, score double"

# Keep only each node's top candidates per neighbourhood; later iterations can find better ones.
CANDIDATES_PER_LOCAL_JOIN = 4
_NEIGHBOURHOODS_PER_BATCH = 64
_NODES_PER_BATCH = 4_096


def encode(vectors: pa.Array, dimension: int) -> pa.Array:
    """Quantise each vector to a binary int16 code. Vectors must be finite and non-zero."""
    matrix = lists_to_matrix(vectors, dimension).astype(np.float64)
    codes = np.rint(matrix / np.abs(matrix).max(axis=1, keepdims=True) * 32767).astype(
        "<i2"
    )
    offsets = np.arange(len(codes) + 1) * 2 * dimension
    return unflatten_bytes(codes.view(np.uint8).ravel(), offsets).cast(pa.binary())


def introduce_neighbours(members: pa.Table, nodes: pa.Table) -> pa.Table:
    """Run the NN-descent local join, proposing edges between nodes that share a ``centre``.

    An edge is a candidate for a node if its score exceeds the node's ``floor`` and at least one
    endpoint is new to the neighbourhood. The result has ``EDGES_SCHEMA``.
    """
    nodes = nodes.sort_by("node")
    members = members.sort_by([("centre", "ascending"), ("node", "ascending")])
    ids = nodes["node"].to_numpy()
    min_scores = nodes["floor"].to_numpy()
    codes = _decode_vectors(nodes["code"])
    centre = members["centre"].to_numpy()
    node = members["node"].to_numpy()
    unique_idx = run_offsets(centre, node)[:-1]
    group, slot = expand_groups(np.diff(run_offsets(centre[unique_idx])))
    member_idx = np.full((group[-1] + 1, slot.max() + 1), -1)
    member_idx[group, slot] = np.searchsorted(ids, node[unique_idx])
    is_new = np.zeros(member_idx.shape, dtype=bool)
    is_new[group, slot] = np.logical_and.reduceat(
        members["is_new"].to_numpy(), unique_idx
    )

    split_points = range(
        _NEIGHBOURHOODS_PER_BATCH, len(member_idx), _NEIGHBOURHOODS_PER_BATCH
    )
    batches = zip(
        np.split(member_idx, split_points), np.split(is_new, split_points), strict=True
    )
    candidates = [_candidate_edges(*batch, codes, min_scores) for batch in batches]
    node, neighbour, score = map(np.concatenate, zip(*candidates, strict=True))
    edge_key = node * len(ids) + neighbour
    order = np.argsort(edge_key)
    unique_idx = order[run_offsets(edge_key[order])[:-1]]
    columns = [
        ids[node[unique_idx]],
        ids[neighbour[unique_idx]],
        score[unique_idx],
        np.ones(len(unique_idx), dtype=bool),
    ]
    return pa.table(columns, ["node", "other", "score", "is_new"])


def advance_beams(search_rows: pa.Table, nodes: pa.Table, beam_width: int) -> pa.Table:
    """Run one beam search step, merging the nodes in each query's ``links`` rows into its beam.

    Nodes newly added to the beam are returned in ``next``.
    """
    nodes = nodes.sort_by("node")
    is_beam = search_rows["code"].is_valid()
    ids = nodes["node"].to_numpy()
    beams = search_rows.filter(is_beam)
    links_by_query = defaultdict(list)
    queries = _decode_vectors(beams["code"])
    codes = _decode_vectors(nodes["code"]) if len(nodes) else queries[:0]
    for query_id, links in zip(
        search_rows["query_id"].to_pylist(), search_rows["links"].to_numpy()
    ):
        links_by_query[query_id].append(links)

    updated_beams = []
    columns = (beams[name].to_numpy() for name in ("query_id", "beam", "scores"))
    for query, query_id, beam, scores in zip(queries, *columns, strict=True):
        is_linked = np.zeros(len(ids), dtype=bool)
        is_linked[
            np.searchsorted(ids, np.sort(np.concatenate(links_by_query[query_id])))
        ] = True
        linked_idx = np.flatnonzero(is_linked)
        linked_idx = linked_idx[~np.isin(ids[linked_idx], beam, assume_unique=True)]
        candidates = np.concatenate([beam, ids[linked_idx]])
        scores = np.concatenate(
            [scores, _cosine_similarities(codes[linked_idx], query[None])[:, 0]]
        )
        top_idx = np.lexsort((candidates, -scores))[:beam_width]
        updated_beams.append(
            (
                candidates[top_idx],
                scores[top_idx],
                candidates[top_idx[top_idx >= len(beam)]],
            )
        )
    columns = [
        beams["query_id"],
        beams["code"],
        *map(pa.array, zip(*updated_beams, strict=True)),
    ]
    return pa.table(columns, ["query_id", "code", "beam", "scores", "next"])


def scan_nearest(
    batches: Iterator[pa.RecordBatch], query_table: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours in each slice of nodes, by brute force.

    Ties are included and the query's ``own`` node is excluded. The output has ``NEAREST_SCHEMA``.
    """
    if not len(query_table):
        return
    query_ids = query_table["query_id"].to_numpy()
    queries = _decode_vectors(query_table["code"])
    self_ids = query_table["own"].fill_null(0).to_numpy()
    has_self_id = query_table["own"].is_valid().to_numpy()
    for batch in batches:
        for start in range(0, len(batch), _NODES_PER_BATCH):
            nodes = pa.table(batch.slice(start, _NODES_PER_BATCH))
            ids = nodes["node"].to_numpy()
            scores = _cosine_similarities(queries, _decode_vectors(nodes["code"]))
            is_self = has_self_id[:, None] & (self_ids[:, None] == ids)
            scores[is_self], n = -2, min(k, len(ids))
            query_idx, node_idx = np.nonzero(
                ~is_self & (scores >= np.partition(scores, -n)[:, -n, None])
            )
            columns = [query_ids[query_idx], ids[node_idx], scores[query_idx, node_idx]]
            yield pa.record_batch(columns, ["query_id", "node", "score"])


def _candidate_edges(
    member_idx: np.ndarray,
    is_new: np.ndarray,
    codes: np.ndarray,
    min_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = _cosine_similarities(codes[member_idx], codes[member_idx])
    is_valid = member_idx >= 0
    is_candidate = (is_new[:, :, None] | is_new[:, None, :]) & ~np.eye(
        member_idx.shape[1], dtype=bool
    )
    is_candidate &= is_valid[:, None, :] & (
        scores > np.where(is_valid, min_scores[member_idx], 2)[:, :, None]
    )
    scores = np.where(is_candidate, scores, -2)
    n = min(CANDIDATES_PER_LOCAL_JOIN, member_idx.shape[1])
    is_candidate &= scores >= np.partition(scores, -n, axis=2)[:, :, -n, None]
    group, src, dst = np.nonzero(is_candidate)
    return member_idx[group, src], member_idx[group, dst], scores[group, src, dst]


def _decode_vectors(column: pa.ChunkedArray) -> np.ndarray:
    return (
        flatten_bytes(column.combine_chunks())[0].view("<i2").reshape(len(column), -1)
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities between the rows of two matrices or matrix batches."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    left_norms = np.sqrt(np.vecdot(left, left))
    right_norms = np.sqrt(np.vecdot(right, right))
    return left @ right.mT / (left_norms[..., :, None] * right_norms[..., None, :])
