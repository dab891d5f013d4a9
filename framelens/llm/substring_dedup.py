"""Exact substring deduplication across documents, using one FM-index per shard.

A window is a fixed number of consecutive words in one document. A word is removed if it lies in a
window that also occurs in a document with a smaller ``doc_id``. Windows are always matched against
the original input.

Streaming every document through every shard's index would take quadratic time. Instead, passages
are partitioned by content (see ``passages``), and each is searched only in its own shard:

1. Only passage hashes are shuffled at first. An anchor that occurs in a single document cannot
   produce a match, which filters out most of a corpus.
2. Identical passages are fetched, indexed and searched once, however many documents contain them.
3. Boilerplate that appears in many different contexts can skew one anchor with too many variants
   for a shard. Those passages go through the same steps again, with whole windows as anchors.

No candidate is ever skipped. Two passages are treated as identical if both of their 64-bit hashes
match; all other comparisons use the words themselves.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.llm import passages
from framelens.llm.arrays import (
    counts_to_offsets,
    unflatten_bytes,
    expand_groups,
    slice_text_batches,
)
from framelens.llm.words import WordBatch
from framelens.operators.lookup import skew_safe_join
from framelens.runtime import Store, materialize, scratch_tables

MAX_VARIANTS_PER_ANCHOR = 512

_TEXT_KEY = ["key", "tag"]
_PASSAGE_KEY = ["anchor", "variant"]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove duplicate spans and their trailing whitespace from ``text``, keeping every row.

    Adds or replaces ``n_removed``, the number of words removed, and ``repeats``, the possibly
    overlapping spans as ``start`` and ``length`` in words. All other whitespace is preserved, and
    null text stays null. Rows with a null id are left unchanged and never matched against. Rows
    that share an id are each deduplicated, but not against each other.
    """
    key_cols = [
        F.col("doc_id").cast("bigint").alias("key"),
        F.xxhash64("text").alias("tag"),
    ]
    texts = docs.where(F.isnotnull("doc_id")).select(*key_cols, "text")
    texts = texts.withColumns({"first_doc": F.col("key"), "last_doc": F.col("key")})
    with scratch_tables(docs.sparkSession, "passages") as store:
        spans_df = _find_repeated_spans(texts, window, max(1, window // 4), store)
        repeats = F.sort_array(F.collect_set(F.struct("start", "length"))).alias(
            "repeats"
        )
        repeats = materialize(spans_df.groupBy(*_TEXT_KEY).agg(repeats), "repeats")

    remove_udf = F.arrow_udf(_remove_spans, "text string, n_removed bigint")
    has_repeats = F.isnotnull("repeats")
    result_cols = {
        "text": F.when(has_repeats, F.col("rest.text")).otherwise(F.col("row.text")),
        "n_removed": F.col("rest.n_removed"),
        "repeats": F.coalesce("repeats", F.array()),
    }
    output_cols = {name: F.col("row")[name] for name in docs.columns} | result_cols
    return (
        docs.select(F.struct("*").alias("row"), *key_cols)
        .join(repeats, _TEXT_KEY, "left")
        .withColumn(
            "rest",
            remove_udf(F.when(has_repeats, F.col("row.text")), result_cols["repeats"]),
        )
        .select(*(column.alias(name) for name, column in output_cols.items()))
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, phrase: int, store: Store
) -> DataFrame:
    """Return each text's duplicate spans: those whose ``seen_by`` id is below its ``last_doc``."""
    split_passages = partial(passages.cut_passages, window=window, phrase=phrase)
    occurrences_df = store(texts.mapInArrow(split_passages, passages.CUTS_SCHEMA))
    is_shared = (F.min("first_doc") < F.max("last_doc")).alias("is_shared")
    shared_anchors_df = (
        occurrences_df.groupBy("anchor").agg(is_shared).where("is_shared")
    )
    candidates_df = store(
        skew_safe_join(occurrences_df, shared_anchors_df, ["anchor"], "semi")
    )

    distinct_df = store(_distinct_passages(texts, candidates_df, store))
    is_skewed = F.col("is_crowded") & F.lit(phrase < window)
    matches_df = (
        distinct_df.where(~is_skewed)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(passages.search_shards, window=window), passages.MATCHES_SCHEMA
        )
    )
    skewed_df = distinct_df.where(is_skewed).withColumnsRenamed(
        dict(zip(_PASSAGE_KEY, _TEXT_KEY))
    )
    if not skewed_df.isEmpty():
        # All windows of a passage overlap, so merge them before joining back to its occurrences.
        windows = _find_repeated_spans(skewed_df, window, window, store).groupBy(
            *_TEXT_KEY, "seen_by"
        )
        offset = F.min("start")
        end = F.max(F.col("start") + F.col("length"))
        merged_df = windows.agg(offset.alias("offset"), (end - offset).alias("matched"))
        matches_df = matches_df.union(
            merged_df.select(*_TEXT_KEY, "offset", "matched", "seen_by")
        )
    return (
        candidates_df.join(store(matches_df), _PASSAGE_KEY)
        .where(F.col("seen_by") < F.col("last_doc"))
        .withColumns(
            {"start": F.col("start") + F.col("offset"), "length": F.col("matched")}
        )
        .select(*_TEXT_KEY, "start", "length", "seen_by")
    )


def _distinct_passages(
    texts: DataFrame, occurrences_df: DataFrame, store: Store
) -> DataFrame:
    """Deduplicate passages and extract the words of each from one text that contains it."""
    distinct_df = occurrences_df.groupBy(*_PASSAGE_KEY).agg(
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
        F.min(F.struct(*_TEXT_KEY, "start", "length")).alias("place"),
    )
    distinct_df = store(distinct_df)
    skewed_anchors_df = (
        distinct_df.groupBy("anchor")
        .count()
        .where(F.col("count") > MAX_VARIANTS_PER_ANCHOR)
    )
    is_skewed = F.isnotnull("count").alias("is_crowded")
    request = F.struct(
        *_PASSAGE_KEY, "first_doc", "last_doc", is_skewed, "place.start", "place.length"
    )
    requests_df = (
        skew_safe_join(distinct_df, skewed_anchors_df, ["anchor"], "left")
        .groupBy("place.key", "place.tag")
        .agg(F.collect_list(request).alias("wanted"))
    )
    sources_df = (
        texts.join(requests_df, _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
        .select("text", "wanted")
    )
    return sources_df.mapInArrow(passages.extract_passages, passages.PASSAGES_SCHEMA)


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each text's spans and their trailing whitespace, and count the words removed."""
    results = []
    for batch in slice_text_batches(
        [pa.record_batch({"text": texts, "repeats": repeats})]
    ):
        words = WordBatch.of(batch["text"])
        spans = batch["repeats"].flatten()
        text_idx, _ = expand_groups(batch["repeats"].value_lengths().to_numpy())
        start = words.bounds[text_idx] + spans.field("start").to_numpy()
        stop = start + spans.field("length").to_numpy()
        next_starts = np.append(words.starts, len(words.data))[stop]
        byte_stop = np.minimum(next_starts, words.byte_bounds[text_idx + 1])
        keep_mask = ~_span_mask(words.starts[start], byte_stop, len(words.data))
        deduped = unflatten_bytes(
            words.data[keep_mask], counts_to_offsets(keep_mask)[words.byte_bounds]
        )
        n_removed = np.diff(
            counts_to_offsets(_span_mask(start, stop, len(words.codes)))[words.bounds]
        )
        columns = [deduped.cast(pa.binary()).view(pa.string()), pa.array(n_removed)]
        results.append(pa.StructArray.from_arrays(columns, ["text", "n_removed"]))
    return pa.concat_arrays(results)


def _span_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0
