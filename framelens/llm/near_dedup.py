"""Near-duplicate detection with DartMinHash signatures, LSH banding and exact verification.

Two documents share an edge if their signatures match in a band and their exact similarity (see
``darts``) meets the threshold. A cluster is a connected component of that graph. Bucket sizes are
not capped, but the candidate pairs in a bucket are never materialized:

1. Documents with identical shingles are deduplicated to one representative.
2. Each bucket member is compared with the pivot, the bucket's shortest document. This resolves
   nearly all buckets.
3. If a bucket still spans several clusters, members outside the largest are compared with all
   others, in bounded-size tiles that return only a spanning forest. Large buckets are first pruned
   of members that provably have no match, such as pages that only share boilerplate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.llm.arrays import slice_text_batches, matrix_to_lists
from framelens.llm.components import connected_components
from framelens.llm.darts import (
    ShingleBags,
    band_keys,
    dart_minhash,
    paired_similarities,
    similarity_matrix,
)
from framelens.operators.lookup import skew_safe_join
from framelens.runtime import Store, materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]

# A tile compares two blocks of about BLOCK_LOAD shingles each. Every document adds a fixed
# overhead of 2,000 shingles, which also limits a block to about 250 documents.
BLOCK_LOAD = 500_000
DOCUMENT_OVERHEAD = 2_000

_SKETCHES_SCHEMA = (
    "doc_id bigint, fingerprint binary, size bigint, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Near-duplicate criteria. The default banding misses 1 in 20,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_size: int = 5


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the smallest id in its cluster) and ``kept`` flag.

    Null texts and texts with no words form one cluster. Rows that share an id count as one document
    and are kept or dropped together. Rows with a null id have no cluster and are kept.
    """
    clusters = docs.select("doc_id").join(
        _find_duplicates(docs, likeness), "doc_id", "left"
    )
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return clusters.select(
        "doc_id", class_id, F.isnull(clusters.class_id).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    duplicates = _find_duplicates(docs, likeness)
    return docs.join(duplicates, docs.doc_id == duplicates.doc_id, "anti")


def _find_duplicates(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the first in each cluster."""
    docs = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("bigint"), "text"
    )
    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        sketches = store(
            docs.mapInArrow(
                partial(_compute_sketches, likeness=likeness), _SKETCHES_SCHEMA
            )
        )
        min_aggs = [F.min(name).alias(name) for name in ("doc_id", "size", "buckets")]
        unique_sketches = store(sketches.groupBy("fingerprint").agg(*min_aggs))
        members = store(_candidate_buckets(unique_sketches))
        texts = store(
            docs.join(members.select("doc_id").distinct(), "doc_id", "semi").distinct()
        )

        roots = connected_components(_match_to_pivots(members, texts, likeness), store)
        unverified = _with_class_id(members.where(F.col("n_members") > 2), roots)
        unresolved = store(_unresolved_buckets(store(unverified)))
        if not unresolved.isEmpty():
            tiles = _assign_tiles(
                _prune_large_buckets(unresolved, texts, likeness, store)
            )
            by_tile = (
                store(tiles).join(texts, "doc_id").groupBy("bucket", "low", "high")
            )
            edges = by_tile.applyInArrow(
                lambda tile: _spanning_forest(tile, likeness), roots.schema
            )
            roots = connected_components(roots.union(edges), store)

        clusters = _with_class_id(unique_sketches, roots).select(
            "fingerprint", "class_id"
        )
        clustered_docs = sketches.select("doc_id", "fingerprint").join(
            clusters, "fingerprint"
        )
        duplicates = clustered_docs.where(F.col("class_id") != F.col("doc_id")).groupBy(
            "doc_id"
        )
        return materialize(
            duplicates.agg(F.min("class_id").alias("class_id")), "near-copies"
        )


def _candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with its bucket's ``pivot``."""
    members = sketches.select("doc_id", "size", F.explode("buckets").alias("bucket"))
    # Use one global ordering so a document is paired with the same few pivots across its bands.
    sort_key = F.shiftleft("size", 32) + F.hash("doc_id")
    buckets = members.groupBy("bucket").agg(
        F.min_by("doc_id", sort_key).alias("pivot"), F.count("*").alias("n_members")
    )
    return skew_safe_join(members, buckets.where(F.col("n_members") > 1), ["bucket"])


def _match_to_pivots(
    members: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    pairs = (
        members.where(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    verify_pairs = partial(_filter_similar_pairs, likeness=likeness)
    return text_pairs.mapInArrow(verify_pairs, "doc_id bigint, pivot bigint")


def _with_class_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "class_id"), "doc_id", "left")
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the members of multi-cluster buckets, deduplicating buckets with identical members.

    Adds each bucket's largest cluster as ``main``, and block counts for that cluster and the rest.
    """
    members = members.select("bucket", "doc_id", "size", "class_id")
    clusters = members.groupBy("bucket", "class_id").agg(
        F.sum(F.col("size") + DOCUMENT_OVERHEAD).alias("load"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    buckets = clusters.groupBy("bucket").agg(
        F.max_by("class_id", F.struct("load", "class_id")).alias("main"),
        F.ceil(F.max("load") / BLOCK_LOAD).alias("main_blocks"),
        F.ceil((F.sum("load") - F.max("load")) / BLOCK_LOAD).alias("other_blocks"),
        F.bit_xor("roster").alias("roster"),
    )
    multi_cluster_buckets = (
        buckets.where(F.col("other_blocks") > 0)
        .groupBy("roster", "main", "main_blocks", "other_blocks")
        .agg(F.min("bucket").alias("bucket"))
    )
    return skew_safe_join(members, multi_cluster_buckets, ["bucket"])


def _prune_large_buckets(
    members: DataFrame, texts: DataFrame, likeness: SimilaritySettings, store: Store
) -> DataFrame:
    """Drop large-bucket members that share too little shingle weight with other clusters to match."""
    is_large = F.col("main_blocks") + F.col("other_blocks") > 2
    if members.where(is_large).isEmpty():
        return members
    candidates = (
        members.where(is_large)
        .select("doc_id", "class_id")
        .distinct()
        .join(texts, "doc_id")
    )
    schema = "doc_id bigint, class_id bigint, shingle bigint, weight bigint"
    shingles = store(
        candidates.mapInArrow(partial(_explode_shingles, likeness=likeness), schema)
    )
    spans_clusters = F.min("class_id") < F.max("class_id")
    shared_flags = shingles.groupBy("shingle").agg(spans_clusters.alias("recurs"))
    overlap = F.sum(F.col("weight") * F.col("recurs").cast("int")) / F.sum("weight")
    overlaps = (
        skew_safe_join(shingles, shared_flags, ["shingle"])
        .groupBy("doc_id")
        .agg(overlap.alias("share"))
    )
    can_match = ~is_large | (F.col("share") >= likeness.threshold)
    return _unresolved_buckets(
        store(members.join(overlaps, "doc_id", "left").where(can_match))
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (block pair) of its block, skipping main-main pairs."""

    def hash_to_block(n_blocks: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id"), n_blocks)

    is_main = F.col("class_id") == F.col("main")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + hash_to_block(F.col("main_blocks"))).otherwise(
        hash_to_block(n_other)
    )
    n_partners = n_other + F.when(is_main, 0).otherwise(F.col("main_blocks"))
    return (
        members.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .where(F.col("partner") != block)
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("bucket", "low", "high", "doc_id", "class_id")
    )


def _compute_sketches(batches: Batches, likeness: SimilaritySettings) -> Batches:
    # Cap rows as well as bytes: even the shortest text generates enough darts for a full signature.
    for batch in slice_text_batches(batches, max_bytes=2**18, max_rows=128):
        bags = ShingleBags.of(batch["text"], likeness.shingle_words)
        signatures = dart_minhash(bags, likeness.n_bands * likeness.band_size)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "fingerprint": [
                    xxhash.xxh3_128_digest(units) for units in bags.units()
                ],
                "size": bags.sizes,
                "buckets": matrix_to_lists(band_keys(signatures, likeness.n_bands)),
            }
        )


def _filter_similar_pairs(batches: Batches, likeness: SimilaritySettings) -> Batches:
    for batch in slice_text_batches(batches):
        pair_bags = [
            ShingleBags.of(batch[name], likeness.shingle_words)
            for name in ("text", "pivot_text")
        ]
        is_similar = paired_similarities(*pair_bags) >= likeness.threshold
        yield batch.select(["doc_id", "pivot"]).filter(is_similar)


def _explode_shingles(batches: Batches, likeness: SimilaritySettings) -> Batches:
    for batch in slice_text_batches(batches):
        bags = ShingleBags.of(batch["text"], likeness.shingle_words)
        doc_keys = batch.select(["doc_id", "class_id"]).take(bags.text)
        columns = [*doc_keys.columns, bags.elements.view(np.int64), bags.weights]
        yield pa.record_batch(columns, ["doc_id", "class_id", "shingle", "weight"])


def _spanning_forest(tile: pa.Table, likeness: SimilaritySettings) -> pa.Table:
    """Return edges between a tile's clusters with the same connectivity as its full edge set."""
    bags = ShingleBags.of(tile["text"].combine_chunks(), likeness.shingle_words)
    adjacency = similarity_matrix(bags) >= likeness.threshold
    labels = np.arange(len(tile))
    while (
        (min_labels := np.where(adjacency, labels, len(tile)).min(axis=1)) != labels
    ).any():
        labels = min_labels[min_labels]
    class_ids = tile["class_id"].to_numpy()
    return pa.table({"node": class_ids, "root": class_ids[labels]}).filter(
        class_ids != class_ids[labels]
    )
