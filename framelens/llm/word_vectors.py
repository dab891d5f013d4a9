"""Word embeddings by random indexing (Kanerva et al., 2000), with per-document pooling.

Each word has a fixed sparse index vector of random signs. Its embedding is the sum of the index
vectors of its neighbours across the corpus. Word *shapes* (character classes, trailing punctuation
and length) are embedded the same way, which provides a signal even for words that occur only once.
The most frequent words get dedicated rows in the embedding table. Rare and unseen words, as well
as shapes, are hashed into shared buckets so that the table fits in every task's memory: at most
14 MB by default.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.llm.arrays import (
    expand_groups,
    splitmix64,
    slice_text_batches,
    matrix_to_lists,
    lists_to_matrix,
)
from framelens.llm.words import WHITE_SPACE, WordBatch, hash_strings
from framelens.runtime import scratch_tables

# Embedding table layout: shape buckets, then rare-word buckets, then one row per frequent word.
SHAPE_ROWS, RARE_ROWS = 2**12, 2**14
HASHED_ROWS = SHAPE_ROWS + RARE_ROWS
DIMENSIONS = 64
SIGNS = (1, -1, 1, -1)

# Per view (words or shapes): mean vector, its L2 norm, type-token ratio and adjacent repeat rate.
_FEATURES_PER_VIEW = DIMENSIONS + 3
N_FEATURES = 2 * _FEATURES_PER_VIEW + 1

_LOWER, _UPPER, _DIGIT, _SENTENCE_MARK, _SYMBOL = (1 << bit for bit in range(5))


@dataclass(frozen=True)
class WordVectors:
    """An embedding table of unit vectors for words and word shapes.

    ``frequent`` holds the sorted 64-bit hashes of the words that have dedicated rows.
    """

    table: np.ndarray
    frequent: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool all words of each text into ``N_FEATURES`` values, or zeros if it has no words."""
        words = WordBatch.of(texts)
        pooled = np.zeros((len(texts), 2, _FEATURES_PER_VIEW), dtype=np.float32)
        for view_idx, row_ids in enumerate(_rows(words, self.frequent)):
            for text_idx, (start, stop) in enumerate(pairwise(words.bounds)):
                if start < stop:
                    pooled[text_idx, view_idx] = self._pool_rows(row_ids[start:stop])
        log_length = np.log1p(words.counts).astype(np.float32)
        return np.column_stack([pooled.reshape(len(texts), -1), log_length])

    def _pool_rows(self, row_ids: np.ndarray) -> np.ndarray:
        unique_ids, counts = np.unique(row_ids, return_counts=True)
        mean = (
            counts.astype(np.float32)
            @ self.table.take(unique_ids, axis=0)
            / len(row_ids)
        )
        n_repeats = np.count_nonzero(row_ids[1:] == row_ids[:-1])
        stats = [
            np.sqrt(mean @ mean),
            len(unique_ids) / len(row_ids),
            n_repeats / len(row_ids),
        ]
        return np.concatenate([mean, stats])


def learn_word_vectors(docs: DataFrame, vocab_size: int = 2**15) -> WordVectors:
    """Learn embeddings from all words in ``text``. Unsupervised and independent of row order.

    The ``vocab_size`` most frequent words, by exact count over all texts, get dedicated rows.
    """
    texts_df = docs.select("text")
    counts_df = (
        texts_df.mapInArrow(_count_words, "word bigint, n bigint")
        .groupBy("word")
        .sum("n")
    )
    top_words_df = (
        counts_df.toDF("word", "n").orderBy(F.desc("n"), "word").limit(vocab_size)
    )
    vector_sum = F.array(*(F.sum(F.col("sums")[i]) for i in range(DIMENSIONS))).alias(
        "sums"
    )
    with scratch_tables(docs.sparkSession, "word-vectors") as store:
        vocab_hashes = np.sort(
            store(top_words_df).toArrow()["word"].to_numpy().view(np.uint64)
        )
        partial_sums_df = texts_df.mapInArrow(
            lambda batches: _sum_context_vectors(batches, vocab_hashes),
            "row bigint, sums array<bigint>",
        )
        sums = store(partial_sums_df.groupBy("row").agg(vector_sum)).toArrow()
    # Initialise each row with its own index vector so that unseen words also have an embedding.
    table = np.zeros((HASHED_ROWS + len(vocab_hashes), DIMENSIONS))
    for sign, positions in zip(SIGNS, _index_vector_positions(len(table)), strict=True):
        table[np.arange(len(table)), positions] += sign
    table[sums["row"].to_numpy()] += lists_to_matrix(sums["sums"], DIMENSIONS)
    # Frequent words dominate every context, so mean-centre each view to remove that common bias.
    views = [_l2_normalise(view) for view in np.split(table, [SHAPE_ROWS])]
    centred = np.vstack([_l2_normalise(view - view.mean(axis=0)) for view in views])
    return WordVectors(centred.astype(np.float32), vocab_hashes)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBatch.of(batch["text"])
        hashes = hash_strings(words.vocabulary).view(np.int64)
        yield pa.record_batch({"word": hashes, "n": np.bincount(words.codes)})


def _sum_context_vectors(
    batches: Iterator[pa.RecordBatch], vocab_hashes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_rows = HASHED_ROWS + len(vocab_hashes)
    sums = np.zeros(n_rows * DIMENSIONS, dtype=np.int64)
    index_positions = _index_vector_positions(n_rows)
    for batch in slice_text_batches(batches):
        words = WordBatch.of(batch["text"])
        text_idx, _ = expand_groups(words.counts)
        in_same_text = text_idx[1:] == text_idx[:-1]
        for row_ids in _rows(words, vocab_hashes):
            left = row_ids[:-1][in_same_text]
            right = row_ids[1:][in_same_text]
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for sign, positions in zip(SIGNS, index_positions, strict=True):
                    np.add.at(sums, row_offsets + positions.take(neighbours), sign)
    table = sums.reshape(n_rows, DIMENSIONS)
    nonzero_rows = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "sums": matrix_to_lists(table[nonzero_rows])}
    )


def _index_vector_positions(n_rows: int) -> np.ndarray:
    """Return the dimension that each of ``SIGNS`` occupies in each row's index vector."""
    hashes = splitmix64(np.arange(len(SIGNS) * n_rows, dtype=np.uint64))
    return (hashes % DIMENSIONS).astype(np.uint8).reshape(len(SIGNS), n_rows)


def _rows(words: WordBatch, vocab_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table row ids of each word and of its shape."""
    classes = _build_char_class_table().take(words.data)
    last_idx = words.ends - 1
    trailing_punct = np.where(
        classes[last_idx] >= _SENTENCE_MARK, words.data[last_idx], 0
    )
    length_bucket = np.minimum((words.ends - words.starts) // 3, 8).astype(np.uint8)
    features = [
        np.bitwise_or.reduceat(classes, words.starts),
        classes[words.starts],
        trailing_punct,
        length_bucket,
    ]
    shape_hashes = splitmix64(
        np.column_stack(features).view("<u4").ravel().astype(np.uint64)
    )
    word_hashes = hash_strings(words.vocabulary)
    vocab_idx = (
        pc.index_in(word_hashes, pa.array(vocab_hashes)).fill_null(-1).to_numpy()
    )
    bucket_rows = SHAPE_ROWS + (word_hashes % RARE_ROWS).astype(np.int32)
    word_rows = np.where(vocab_idx >= 0, HASHED_ROWS + vocab_idx, bucket_rows)
    return word_rows[words.codes], (shape_hashes % SHAPE_ROWS).astype(np.int32)


def _build_char_class_table() -> np.ndarray:
    """Build a byte-to-character-class lookup table. Non-ASCII bytes count as lowercase letters."""
    classes = np.repeat(np.array([_SYMBOL, _LOWER], dtype=np.uint8), 128)
    alphanumeric = {_LOWER: ascii_lowercase, _UPPER: ascii_uppercase, _DIGIT: digits}
    for char_class, chars in (
        alphanumeric | {_SENTENCE_MARK: ".,;:?'\"-", 0: WHITE_SPACE}
    ).items():
        classes[list(chars.encode())] = char_class
    return classes


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
