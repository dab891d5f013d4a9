"""Shared helpers for the text classifiers: bounded sampling of labelled texts, and the sigmoid."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.llm.arrays import map_text_slices, run_offsets, matrix_to_lists
from framelens.llm.darts import ShingleBags

_SAMPLE_KEY_RANGE = 2**62
_MARKS, _SHINGLE_WORDS = 8, 5


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``text``, ``label`` and a seeded hash, ``draw``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null id or a label other than 0 or 1 are
    ignored. Duplicate texts are merged into one row, labelled 1 if any of them is labelled 1.
    """
    valid_labels = labels.where(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_SAMPLE_KEY_RANGE))
    # Pre-filter to about twice the sample size so that only the rows with the lowest keys are sorted.
    fraction = min(1.0, (2 * max_rows + 100) / max(valid_labels.count(), 1))
    sampled = (
        valid_labels.where(sample_key < fraction * _SAMPLE_KEY_RANGE)
        .orderBy(sample_key, "label")
        .limit(max_rows)
    )
    text = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled.select("doc_id", "label")), "doc_id")
        .groupBy(text)
        .agg(F.max("label").cast("int").alias("label"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    )


def deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates from a materialised sample so they do not count as independent examples.

    Each text gets a signature of a few shingles, selected by hash. A text is kept if, for most of
    its signature, it is the first text with its label (in ``draw`` order) to have that hash.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(map_text_slices(texts, _min_shingle_hashes))

    hashes = sample.select(
        "draw", "label", F.explode(compute_signatures("text")).alias("mark")
    )
    hash_counts = hashes.groupBy("label", "mark", "draw").count()
    first_seen = hash_counts.groupBy("label", "mark").agg(
        F.min(F.struct("draw", "count")).alias("first")
    )
    first_seen_counts = first_seen.groupBy("first.draw").agg(
        F.sum("first.count").alias("n_marks")
    )
    return sample.join(
        F.broadcast(first_seen_counts.where(2 * F.col("n_marks") > _MARKS)),
        "draw",
        "semi",
    )


def _min_shingle_hashes(texts: pa.Array) -> np.ndarray:
    """Return ``_MARKS`` shingle hashes per text, repeating them if a text has too few shingles."""
    bags = ShingleBags.of(texts, _SHINGLE_WORDS)
    offsets = run_offsets(bags.text)[:, None]
    return bags.elements[
        offsets[:-1] + np.arange(_MARKS) % np.diff(offsets, axis=0)
    ].view(np.int64)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
