"""DartMinHash signatures and exact similarity for weighted sets of word shingles.

A shingle's weight is its frequency in the text. The similarity of two texts is the weighted
Jaccard index: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

from framelens.llm.arrays import (
    counts_to_offsets,
    expand_groups,
    run_offsets,
    splitmix64,
)
from framelens.llm.words import PhraseHasher, WordBatch

_COLUMNS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class ShingleBags:
    """Distinct shingle hashes and their weights for a batch of texts, sorted within each text."""

    text: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Shingle each text. Empty texts and those under ``shingle_size`` words get one shingle."""
        words = WordBatch.of(texts)
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        text_idx, positions = expand_groups(sizes)
        lengths = np.minimum(words.counts, shingle_size)[text_idx]
        hashes = PhraseHasher(words)(words.bounds[text_idx] + positions, lengths)
        for start, stop in pairwise(counts_to_offsets(sizes)):
            hashes[start:stop].sort()
        offsets = run_offsets(text_idx, hashes)
        return cls(
            text_idx[offsets[:-1]], hashes[offsets[:-1]], np.diff(offsets), sizes
        )

    def units(self) -> list[np.ndarray]:
        """Expand each text to an unweighted set, one hash per occurrence, preserving similarity."""
        element_idx, occurrence = expand_groups(self.weights)
        hashes = splitmix64(self.elements[element_idx] + occurrence.view(np.uint64))
        return np.split(hashes, np.cumsum(self.sizes)[:-1])


def dart_minhash(bags: ShingleBags, n_hashes: int) -> np.ndarray:
    """Compute a DartMinHash signature for each text (Christiani, 2020).

    Two signatures match at any position with probability equal to the similarity of their texts.

    Hashing generates the same pseudorandom points ("darts") in the weight-rank plane for every
    text. A dart hits a text if it falls below the weight of one of its elements. Each dart hashes
    to one of ``n_hashes`` buckets, and the signature holds the minimum rank among each bucket's
    hits. The cost per text is O(elements + darts) rather than O(elements * n_hashes).
    """
    min_ranks = np.full((len(bags.sizes), n_hashes), np.inf)
    rank_limits = n_hashes * (math.log(n_hashes) + 2) / bags.sizes
    while (is_incomplete := np.isinf(min_ranks).any(axis=1)).any():
        mask = is_incomplete[bags.text]
        text_idx = bags.text[mask]
        elements = bags.elements[mask]
        weights = bags.weights[mask]
        element_idx, ranks, fingerprints = _generate_darts(
            elements, weights, rank_limits[text_idx]
        )
        flat_idx = text_idx[element_idx] * n_hashes + (fingerprints * n_hashes).astype(
            np.int64
        )
        np.minimum.at(min_ranks.reshape(-1), flat_idx, ranks)
        rank_limits = 2 * rank_limits
    return min_ranks.view(np.uint64)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted so that different bands hash independently."""
    salts = splitmix64(np.arange(signatures.shape[1], dtype=np.uint64))
    bands = splitmix64(signatures ^ salts).reshape(len(signatures), n_bands, -1)
    return bands.sum(axis=2).view(np.int64)


def paired_similarities(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the exact similarity between the texts at each index of ``left`` and ``right``."""
    pairs = zip(left.units(), right.units(), strict=True)
    overlap = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return overlap / (left.sizes + right.sizes - overlap)


def similarity_matrix(bags: ShingleBags) -> np.ndarray:
    """Compute exact all-pairs similarities for a small batch.

    Intersection sizes come from incidence matrix products over the hashes shared by several texts.
    """
    n_texts = len(bags.sizes)
    hashes = np.concatenate(bags.units())
    order = np.argsort(hashes)
    doc_freq = np.diff(run_offsets(hashes[order]))
    text_idx = expand_groups(bags.sizes)[0][order][np.repeat(doc_freq > 1, doc_freq)]
    col_idx, _ = expand_groups(doc_freq[doc_freq > 1])
    overlap = np.zeros((n_texts, n_texts))
    for start, stop in pairwise(run_offsets(col_idx // _COLUMNS_PER_PRODUCT)):
        incidence = np.zeros(
            (n_texts, col_idx[stop - 1] - col_idx[start] + 1), dtype=np.float32
        )
        incidence[text_idx[start:stop], col_idx[start:stop] - col_idx[start]] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, bags.sizes)
    return overlap / (bags.sizes[:, None] + bags.sizes - overlap)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint in [0, 1) of each hit below the rank limits.

    Region v of an element covers weights from 2**v - 1 to 2**(v + 1) - 1. It is divided along the
    rank axis into unit-area cells, each containing a Poisson-distributed number of darts.
    """
    element_idx, level = expand_groups(np.ceil(np.log2(weights + 1)).astype(np.int64))
    width = (1 << level).astype(np.float64)
    limits = rank_limits[element_idx]
    coverage = (weights[element_idx] + 1) / width - 1
    region_idx, rank_step = expand_groups(np.ceil(limits * width).astype(np.int64))
    region_hashes = splitmix64(elements[element_idx] + level.view(np.uint64))
    cell_hashes = splitmix64(region_hashes[region_idx] + rank_step.view(np.uint64))

    cell_idx, dart_idx = expand_groups(
        _build_poisson_table()[(cell_hashes >> 48).view(np.int64)]
    )
    darts = splitmix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    region_idx = region_idx[cell_idx]
    ranks = (rank_step[cell_idx] + (darts >> 32).view(np.int64) / 2**32) / width[
        region_idx
    ]
    weight_offsets = (darts & 0xFFFF).view(np.int64) / 2**16
    hits = np.flatnonzero(
        (ranks < limits[region_idx]) & (weight_offsets < coverage[region_idx])
    )
    fingerprints = (darts[hits] >> 16 & 0xFFFF).view(np.int64) / 2**16
    return element_idx[region_idx[hits]], ranks[hits], fingerprints


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps 16 random bits to a Poisson(1) sample."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
    return np.repeat(
        np.arange(12), np.diff(np.round(cdf * 2**16), prepend=0).astype(np.int64)
    )
