"""Best-two-fit bin packing of document pieces into fixed-capacity sequences.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` entries regardless of corpus size. The result matches a single global
best-two-fit run, with no underfilled sequences at partition boundaries. Each piece is then
assigned a slot by its rank among pieces of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framelens.functions.columns import cumulative_window
from framelens.runtime import (
    collect_at_most,
    create_local_df,
    materialize,
    get_shuffle_partitions,
)

SLICES_PER_PARTITION = 4
MIN_PIECES_PER_SLICE = 32

_SLOTS_SCHEMA = (
    "length bigint, first_rank bigint, n bigint, first_sequence bigint, offset bigint"
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Existing ``sequence_id``
    and ``offset`` columns are replaced and all others are preserved. Duplicate rows each get a slot.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    histogram = dict(
        collect_at_most(pieces.groupBy("length").count(), capacity, "piece lengths")
    )
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must hold from 1 to {capacity} tokens")
    # Each packing pattern nearly exhausts some length, so the slot table does not grow with the corpus.
    slots = F.broadcast(
        create_local_df(spark, _plan_slots(histogram, capacity), _SLOTS_SCHEMA)
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    return (
        _ranked(pieces, histogram)
        .join(slots, "length")
        .where((index_in_run >= 0) & (index_in_run < F.col("n")))
        .select(
            "row.*",
            (F.col("first_sequence") + index_in_run).alias("sequence_id"),
            "offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group ``pack_pieces`` output into one row per sequence with ``ids``, ``doc_ids``, ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def best_two_fit(
    histogram: dict[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield each packing pattern as its piece lengths and the number of sequences that use it.

    A sequence is filled greedily, longest piece first. Its shortest piece is then swapped for the
    best-fitting pair of unpacked pieces, if that leaves less unused space. As in Friesen and
    Langston (1991), each must be at least a sixth of the capacity, which reserves short pieces for
    gaps that nothing else fits. A pattern repeats for as long as enough pieces of its lengths remain.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    counts[list(histogram)] = list(histogram.values())
    while counts.any():
        remaining = counts.copy()
        lengths = _fill_greedily(remaining, capacity)
        shortest = lengths[-1]
        pair = _find_best_pair(
            remaining, math.ceil(capacity / 6), capacity - sum(lengths) + shortest
        )
        if len(lengths) > 1 and sum(pair) > shortest:
            np.subtract.at(remaining, pair, 1)
            lengths[-1:] = pair
        pattern_counts = Counter(lengths)
        repeats = 1 + min(
            int(remaining[length]) // n for length, n in pattern_counts.items()
        )
        np.subtract.at(counts, lengths, repeats)
        yield lengths, repeats


def _fill_greedily(counts: np.ndarray, gap: int) -> list[int]:
    """Repeatedly take the longest piece that fits in ``gap``, decrementing ``counts`` in place."""
    lengths = []
    while len(candidates := np.flatnonzero(counts[: gap + 1])):
        length = int(candidates[-1])
        n = min(int(counts[length]), gap // length)
        lengths += [length] * n
        counts[length] -= n
        gap -= n * length
    return lengths


def _find_best_pair(counts: np.ndarray, min_length: int, gap: int) -> list[int]:
    """Return the two lengths >= ``min_length`` that best fill ``gap``, preferring an even split."""
    lengths = min_length + np.flatnonzero(counts[min_length : gap + 1])
    lengths = np.repeat(lengths, np.minimum(counts[lengths], 2))
    partner_idx = np.searchsorted(lengths, gap - lengths, side="right") - 1
    shorter_idx = np.flatnonzero(partner_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[partner_idx[shorter_idx]])
    ]
    return [int(lengths[partner_idx[best_idx]]), int(lengths[best_idx])]


def _plan_slots(histogram: dict[int, int], capacity: int) -> Iterator[tuple]:
    """Yield runs of ``n`` equal-length pieces that share an offset in consecutive sequences."""
    next_rank, first_sequence = Counter(), 0
    for lengths, n in best_two_fit(histogram, capacity):
        offset = 0
        for length in lengths:
            yield length, next_rank[length], n, first_sequence, offset
            next_rank[length] += n
            offset += length
        first_sequence += n


def _ranked(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Return each ``row`` with its zero-based ``rank`` among pieces of the same ``length``.

    To avoid skew, frequent lengths (such as full pieces) are salted into slices ranked in parallel.
    """
    spark = pieces.sparkSession
    max_slices = SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    slice_counts = [
        (length, min(max_slices, 1 + n // MIN_PIECES_PER_SLICE))
        for length, n in histogram.items()
    ]
    salted = (
        pieces.select(F.struct("*").alias("row"), "length")
        .join(
            F.broadcast(
                create_local_df(spark, slice_counts, "length bigint, n_slices bigint")
            ),
            "length",
        )
        .withColumn("slice", F.pmod(F.xxhash64("row.doc_id", "row.piece"), "n_slices"))
    )
    n_preceding = F.sum("count").over(cumulative_window(["length"], "slice")) - F.col(
        "count"
    )
    slice_offsets = (
        salted.groupBy("length", "slice").count().withColumn("earlier", n_preceding)
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("earlier") + F.row_number().over(slice_window) - 1
    joined = salted.join(slice_offsets.hint("shuffle_hash"), ["length", "slice"])
    return joined.select("row", "length", rank.alias("rank"))
