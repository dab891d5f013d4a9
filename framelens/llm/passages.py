"""Split texts into passages so that identical word windows always land in the same shard.

A window's *anchor* is its minimizer, the smallest hash among its short n-grams, so it depends only
on the window's words. Adjacent windows usually share an anchor, and each such run is one *passage*,
keyed by its anchor and its *variant*, the hash of all its words. These functions run on executors.

A text is identified by ``key`` and ``tag``. Each text or passage represents all documents that
contain it; ``first_doc`` and ``last_doc`` are their minimum and maximum ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from framelens.llm.arrays import (
    counts_to_offsets,
    expand_groups,
    run_offsets,
    slice_text_batches,
    rebatch_by_key,
)
from framelens.llm.fm_index import FmIndex, find_maximal_matches
from framelens.llm.words import PhraseHasher, WordBatch

Batches = Iterator[pa.RecordBatch]

PASSAGES_PER_SHARD = 4_096

_DOC_RANGE_FIELDS = "first_doc bigint, last_doc bigint"
_PASSAGE_KEY_FIELDS = "anchor bigint, variant bigint"
CUTS_SCHEMA = f"key bigint, tag bigint, {_DOC_RANGE_FIELDS}, start bigint, length bigint, {_PASSAGE_KEY_FIELDS}"
PASSAGES_SCHEMA = (
    f"{_PASSAGE_KEY_FIELDS}, {_DOC_RANGE_FIELDS}, is_crowded boolean, text binary"
)
MATCHES_SCHEMA = f"{_PASSAGE_KEY_FIELDS}, offset bigint, matched bigint, seen_by bigint"


def cut_passages(batches: Batches, window: int, phrase: int) -> Batches:
    """Yield ``CUTS_SCHEMA`` batches with each passage's position and key, but not its text."""
    ngrams_per_window = window - phrase + 1
    for batch in slice_text_batches(batches):
        words = WordBatch.of(batch["text"])
        text_idx, position = expand_groups(np.maximum(words.counts - window + 1, 0))
        if not len(text_idx):
            continue
        hasher = PhraseHasher(words)
        window_starts = words.bounds[text_idx] + position
        ngram_hashes = hasher(np.arange(len(words.codes) - phrase + 1), phrase)
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[window_starts]
        # Split long runs, because repetitive text can keep the same anchor indefinitely.
        _, position_in_run = expand_groups(np.diff(run_offsets(text_idx, anchors)))
        start_idx = np.flatnonzero(position_in_run % ngrams_per_window == 0)
        length = np.diff(start_idx, append=len(text_idx)) + window - 1
        metadata = batch.select(["key", "tag", "first_doc", "last_doc"]).take(
            text_idx[start_idx]
        )
        hashes = [
            anchors[start_idx].view(np.int64),
            hasher(window_starts[start_idx], length).view(np.int64),
        ]
        names = [*metadata.schema.names, "start", "length", "anchor", "variant"]
        yield pa.record_batch(
            [*metadata.columns, position[start_idx], length, *hashes], names
        )


def extract_passages(batches: Batches) -> Batches:
    """Yield ``PASSAGES_SCHEMA`` batches for the passages listed in each text's ``wanted`` column."""
    for batch in slice_text_batches(batches):
        words = WordBatch.of(batch["text"])
        requested = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        text_idx, _ = expand_groups(batch["wanted"].value_lengths().to_numpy())
        first_word = words.bounds[text_idx] + requested["start"].to_numpy()
        last_word = first_word + requested["length"].to_numpy() - 1
        data, spans = words.data.tobytes(), zip(
            words.starts[first_word], words.ends[last_word], strict=True
        )
        texts = pa.array([data[start:end] for start, end in spans], pa.binary())
        yield requested.drop_columns(["start", "length"]).append_column("text", texts)


def search_shards(batches: Batches, window: int) -> Batches:
    """Yield ``MATCHES_SCHEMA`` batches of matches that are at least ``window`` words long.

    Passages must be sorted by anchor. Each shard is indexed, and each of its passages is queried
    for its first and last documents; documents in between get the same result as the last. A match
    occurs in a document with an id up to ``seen_by``, so it is a duplicate in every later document.
    """
    for shard in rebatch_by_key(batches, "anchor", PASSAGES_PER_SHARD):
        words = WordBatch.of(shard["text"])
        first_doc = shard["first_doc"].to_numpy()
        last_doc = shard["last_doc"].to_numpy()
        doc_ranks = np.unique(first_doc, return_inverse=True)[1].astype(np.int32)
        index = FmIndex(words.codes, words.bounds, doc_ranks)

        passage_idx, is_later = expand_groups(1 + (last_doc > first_doc))
        query_idx, position = expand_groups(words.counts[passage_idx])
        symbols = words.codes[words.bounds[passage_idx][query_idx] + position]
        bounds = counts_to_offsets(words.counts[passage_idx])
        statistics = index.matching_statistics(
            symbols, bounds, doc_ranks[passage_idx] + is_later, window
        )

        query_idx, offset, match_length = find_maximal_matches(
            statistics, bounds, window
        )
        seen_by = first_doc[passage_idx[query_idx]] + is_later[query_idx] - 1
        match_keys = shard.select(["anchor", "variant"]).take(passage_idx[query_idx])
        names = [*match_keys.schema.names, "offset", "matched", "seen_by"]
        yield pa.record_batch(
            [*match_keys.columns, offset, match_length, seen_by], names
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
