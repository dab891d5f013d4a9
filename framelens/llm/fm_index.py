"""An FM-index over the words of one shard, with search vectorised across many query texts.

The index stores neither the text nor the suffix array. It holds the Burrows-Wheeler transform (BWT)
as a wavelet tree of packed bits, the longest common prefix (LCP) array, and each suffix's ordinal.
See Ferragina and Manzini (2000), and Ohlebusch, Gog and Kügel (2010) for matching statistics.
"""

import numpy as np

from framelens.llm.arrays import counts_to_offsets, expand_groups


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._earlier = counts_to_offsets(np.bitwise_count(self._words))
        self._masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
        self.n_zeros = len(bits) - self._earlier[-1]

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_bits = self._words.take(word_idx) & self._masks.take(positions & 63)
        return self._earlier.take(word_idx) + np.bitwise_count(low_bits)


class WaveletTree:
    """Answers rank queries over a sequence, using one bit vector per level (wavelet matrix)."""

    def __init__(self, sequence: np.ndarray, n_symbols: int):
        self._levels = []
        for level in range((n_symbols - 1).bit_length()):
            bits = (sequence >> level & 1).astype(bool)
            self._levels.append(BitVector(bits))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
        self._leaf_starts = self._descend(
            np.arange(n_symbols), np.zeros(n_symbols, np.int64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position; ``positions`` may be 1-D or 2-D."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for level, bits in enumerate(self._levels):
            ones = bits.ones_before(positions)
            zeros = positions - ones
            positions = zeros + (symbols >> level & 1) * (bits.n_zeros + ones - zeros)
        return positions


class RangeMinimum:
    """A segment tree for batched range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self._levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its limit."""
        found = np.zeros(len(low), dtype=bool)
        query_idx = np.arange(len(low))
        for values in self._levels:
            is_active = (low < high) & ~found[query_idx]
            query_idx = query_idx[is_active]
            low = low[is_active]
            high = high[is_active]
            if not len(query_idx):
                break
            found[query_idx] = (
                np.minimum(values[low], values[high - 1]) < limits[query_idx]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


class FmIndex:
    """An index of the texts in ``symbols``, delimited by ``offsets`` and ordered by ``ordinals``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, ordinals: np.ndarray):
        n_texts = len(ordinals)
        n_symbols = int(symbols.max(initial=0)) + 1
        # End each text with a unique sentinel so that common prefixes never cross text boundaries.
        joined = np.insert(
            symbols.astype(np.int64), offsets[1:], n_symbols + np.arange(n_texts)
        )
        suffix_array, lcp = _build_suffix_array(joined)
        bwt = np.minimum(joined[suffix_array - 1], n_symbols).astype(np.int32)
        self._tree = WaveletTree(bwt, n_symbols + 1)
        self._first_rows = counts_to_offsets(np.bincount(bwt))
        self._ages = RangeMinimum(
            np.repeat(ordinals, np.diff(offsets) + 1)[suffix_array]
        )
        self._common = np.concatenate([[0], lcp, [0]]).astype(
            np.min_scalar_type(lcp.max())
        )
        self._previous_shorter = _previous_smaller(self._common)
        self._next_shorter = len(joined) - _previous_smaller(self._common[::-1])[::-1]

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        ordinals: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query texts.

        A query only matches indexed texts with a smaller ordinal. Every symbol must be in the
        index's alphabet. Lengths below ``threshold`` may be reported as 0, because the search of a
        text stops early once no match can reach the threshold.
        """
        statistics = np.zeros(len(symbols), dtype=np.int64)
        text_idx = np.arange(len(ordinals))
        remaining = np.diff(offsets)
        length = np.zeros_like(remaining)
        intervals = np.tile(self._all_rows(), len(ordinals))
        while (is_active := (remaining > 0) & (remaining + length >= threshold)).any():
            text_idx = text_idx[is_active]
            remaining = remaining[is_active]
            length = length[is_active]
            intervals = intervals[:, is_active]
            position = offsets[text_idx] + remaining - 1
            symbol = symbols[position].astype(np.int64)
            extended = self._first_rows[symbol] + self._tree.rank(symbol, intervals)
            is_match = self._ages.any_below(*extended, ordinals[text_idx])
            # If a match cannot be extended, fall back to its parent interval and retry the symbol.
            remaining = remaining - (is_match | (length == 0))
            parent_length, parent_intervals = self._parents(intervals)
            length = np.where(is_match, length + 1, parent_length)
            intervals = np.where(is_match, extended, parent_intervals)
            statistics[position[is_match]] = length[is_match]
        return statistics

    def _all_rows(self) -> np.ndarray:
        return np.array([[0], [len(self._common) - 1]])

    def _parents(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix length and bounds of each interval's parent LCP interval."""
        low, high = intervals
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        length = self._common[boundary].astype(np.int64)
        parent_intervals = np.stack(
            [self._previous_shorter[boundary], self._next_shorter[boundary]]
        )
        return length, np.where(length > 0, parent_intervals, self._all_rows())


def find_maximal_matches(
    statistics: np.ndarray, offsets: np.ndarray, threshold: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and length of each maximal match of at least ``threshold``."""
    text_idx, start = expand_groups(np.diff(offsets))
    is_inside_previous = (np.roll(statistics, 1) > statistics) & (start > 0)
    is_reported = (statistics >= threshold) & ~is_inside_previous
    return text_idx[is_reported], start[is_reported], statistics[is_reported]


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its LCP array."""
    size, ranks = len(text), [text]
    while True:
        prefix_length = 1 << (len(ranks) - 1)
        keys = ranks[-1].astype(np.int64) << 32
        keys[:-prefix_length] |= ranks[-1][prefix_length:]
        suffix_array = np.argsort(keys)
        rank = np.zeros(size, dtype=np.int32)
        rank[suffix_array[1:]] = np.cumsum(np.diff(keys[suffix_array]) != 0)
        if rank[suffix_array[-1]] == size - 1:
            break
        ranks.append(rank)
    lcp = np.zeros(size - 1, dtype=np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each positive value's previous smaller value. ``values[0]`` must be 0."""
    previous = np.arange(-1, len(values) - 1, dtype=np.int32)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
