"""Test MinHash signatures, connected components and near-duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from framelens.llm import near_dedup
from framelens.llm.components import connected_components
from framelens.llm.darts import (
    ShingleBags,
    dart_minhash,
    paired_similarities,
    similarity_matrix,
)
from framelens.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from framelens.runtime import scratch_tables
from tests.llm.corpora import documents, random_words, with_clashing_columns
from tests.support import rows, table


def shingles(text):
    words = (text or "").split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def jaccard_similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def brute_force_clusters(texts):
    cluster_ids, bags = list(range(len(texts))), list(map(shingles, texts))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and jaccard_similarity(bags[i], bags[j]) >= 0.8
        ):
            low, high = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return [(i, label, i == label) for i, label in enumerate(cluster_ids)]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_minhash_signatures_estimate_weighted_jaccard_similarity():
    base = random_words(0, 200)
    texts = [
        base,
        base[:150] + random_words(1, 50),
        base[:40] * 5,
        base[:40],
        ["a"] * 90,
        ["a"] * 30,
    ]
    texts = [" ".join(words) for words in [*texts, base * 200]]
    bags = ShingleBags.of(pa.array(texts), 5)
    exact = np.array(
        [[jaccard_similarity(shingles(a), shingles(b)) for b in texts] for a in texts]
    )
    signatures = dart_minhash(bags, 4_096)
    assert (signatures[:, None] == signatures).mean(axis=2) == pytest.approx(
        exact, abs=0.025
    )
    assert similarity_matrix(bags) == pytest.approx(exact)
    pair_scores = paired_similarities(bags, ShingleBags.of(pa.array(texts[::-1]), 5))
    assert pair_scores == pytest.approx(np.diag(exact[::-1]))
    assert (
        dart_minhash(ShingleBags.of(pa.array(texts[2:3]), 5), 4_096) == signatures[2]
    ).all()


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = table(spark, a=chain[:-1] + [999] * 50, b=chain[1:] + list(range(100, 150)))
    with scratch_tables(spark, "test") as store:
        roots = dict(rows(connected_components(edges, store)))
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )


def test_clusters_match_brute_force_with_skewed_lsh_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 25_000)
    rng = random.Random(0)
    base = random_words(0, 100)
    boilerplate = random_words(1, 80)
    texts = [apply_random_edits(base, rng.randrange(5), rng) for _ in range(60)]
    texts += [boilerplate + random_words(seed, seed) for seed in range(5, 45)]
    # These pairs only share buckets whose shortest document is a near duplicate of neither.
    prefix = boilerplate[:60]
    texts += [
        prefix,
        *(prefix + random_words(50 + i // 2, 15 + i % 2) for i in range(20)),
    ]
    texts = [" ".join(words) for words in texts] + [None, "", " ", "a b", "a  b", "a c"]
    rng.shuffle(texts)
    clusters = cluster_near_duplicates(
        documents(spark, texts), SimilaritySettings(n_bands=8, band_size=1)
    )
    assert rows(clusters) == brute_force_clusters(texts)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    long = random_words(0, 100_000)
    short = random_words(1, 104)
    texts = [
        long,
        long[:50_000] + random_words(2, 50_000),
        long[5_000:],
        short,
        short[:84],
        short[21:],
    ]
    clusters = cluster_near_duplicates(documents(spark, map(" ".join, texts)))
    assert [cluster_id for _, cluster_id, _ in rows(clusters)] == [0, 1, 0, 3, 3, 5]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    texts = [(1, "a"), (1, "a"), (2, "a"), (2, "a"), (None, "a"), (3, None), (4, "")]
    docs = with_clashing_columns(documents(spark, texts))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row[0] for row in rows(deduped_df)] == [1, 1, 3, None]


def test_empty_input_returns_no_clusters(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []
