"""Split text into words on ASCII whitespace, without any normalisation."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName
from framelens.llm.arrays import (
    counts_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    splitmix64,
)

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The base must be odd to be invertible modulo 2**64. This is the multiplier of Knuth's LCG.
_HASH_BASE = 6364136223846793005


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, entirely in the JVM. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``WHITE_SPACE``."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class WordBatch:
    """The dictionary-encoded words of a batch of texts, indexed consecutively across the batch.

    Word i is ``data[starts[i]:ends[i]]``, which equals ``vocabulary[codes[i]]``. Text t spans the
    words from ``bounds[t]`` to ``bounds[t + 1]``; ``byte_bounds`` holds the matching byte offsets.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_delimiter: Callable = is_white_space) -> Self:
        """Split whole texts on the bytes flagged by ``is_delimiter``. A null text has no words."""
        data, byte_bounds = flatten_bytes(texts)
        in_word = ~is_delimiter(data)
        is_continuation = np.zeros(len(data) + 1, dtype=bool)
        is_continuation[1:-1] = in_word[:-1] & in_word[1:]
        is_continuation[byte_bounds] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        encoded = unflatten_bytes(
            data[in_word], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        bounds = np.searchsorted(starts, byte_bounds)
        return cls(
            data,
            byte_bounds,
            bounds,
            starts,
            ends,
            encoded.indices.to_numpy(),
            vocabulary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def hash_strings(values) -> np.ndarray:
    """Return the 64-bit xxHash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class PhraseHasher:
    """Polynomial rolling hash of any word n-gram in constant time, consistent across batches."""

    def __init__(self, words: WordBatch):
        size = len(words.codes) + 1
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            hash_strings(words.vocabulary)[words.codes] * powers[:-1],
            out=self._sums[1:],
        )

    def __call__(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the n-grams of ``length`` words that begin at the word indices in ``starts``."""
        polynomial = self._sums[starts + length] - self._sums[starts]
        return splitmix64(polynomial * self._inverse_powers[starts])
