"""Test the FM-index and substring deduplication against brute force."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelens.llm import queries, substring_dedup
from framelens.llm.arrays import counts_to_offsets
from framelens.llm.definitions import REPEATED_PASSAGES_SQL
from framelens.llm.fm_index import FmIndex, WaveletTree
from framelens.llm.substring_dedup import remove_repeated_passages
from framelens.llm.words import WORD_PATTERN
from tests.llm.corpora import documents, random_words, with_clashing_columns
from tests.support import assert_same_table, rows, run_duckdb_sql

TEXTS_WITH_AGES = st.lists(
    st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.integers(0, 3)),
    min_size=1,
)


def as_arrays(texts):
    symbols, ages = zip(*texts)
    return (
        np.concatenate(symbols),
        counts_to_offsets(list(map(len, symbols))),
        np.array(ages),
    )


def words_of(text):
    return re.findall(WORD_PATTERN, text or "")


def brute_force_dedup(texts, window):
    seen, deduped = set(), []
    for words in map(words_of, texts):
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        deduped.append(
            ([word for i, word in enumerate(words) if i not in removed], len(removed))
        )
        seen.update(ngrams)
    return deduped


def run_substring_dedup(spark, texts, window):
    result = remove_repeated_passages(documents(spark, texts), window)
    return [(words_of(text), n) for _, text, n in rows(result.drop("repeats"))]


def test_wavelet_tree_rank_matches_prefix_counts():
    sequence = np.random.default_rng(0).integers(0, 11, 192)
    symbols, positions = np.divmod(np.arange(11 * 193), 193)
    expected = [np.count_nonzero(sequence[:p] == s) for s, p in zip(symbols, positions)]
    assert WaveletTree(sequence, 11).rank(symbols, positions).tolist() == expected


@settings(max_examples=150, deadline=None)
@given(TEXTS_WITH_AGES, TEXTS_WITH_AGES)
def test_matching_statistics_return_longest_matches_in_older_texts(
    indexed_texts, query_texts
):
    indexed_texts, expected = [*indexed_texts, ([2], 9)], []
    for symbols, age in query_texts:
        older_texts = [
            bytes(text) for text, indexed_age in indexed_texts if indexed_age < age
        ]
        for suffix in (bytes(symbols[i:]) for i in range(len(symbols))):
            lengths = range(1, len(suffix) + 1)
            expected.append(
                sum(any(suffix[:n] in text for text in older_texts) for n in lengths)
            )
    index = FmIndex(*as_arrays(indexed_texts))
    assert index.matching_statistics(*as_arrays(query_texts)).tolist() == expected


@pytest.mark.parametrize(
    ("window", "vocabulary", "crowd"), [(9, 3, 4), (50, 1_000, 512), (50, 2, 8)]
)
def test_dedup_of_spliced_texts_matches_brute_force(
    spark, monkeypatch, window, vocabulary, crowd
):
    monkeypatch.setattr(substring_dedup, "MAX_VARIANTS_PER_ANCHOR", crowd)
    rng = random.Random(0)
    source = random_words(0, 400, vocabulary)
    texts = ["echo " * 300, "echo " * window, "echo " * (window - 1), None, ""]
    for seed in range(1, 120):
        start, words = rng.randrange(300), random_words(
            seed, rng.randrange(60), vocabulary
        )
        words[len(words) // 2 : len(words) // 2] = source[
            start : start + rng.randrange(2 * window)
        ]
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    rng.shuffle(texts)
    assert run_substring_dedup(spark, texts * 2, window) == brute_force_dedup(
        texts * 2, window
    )


def test_handles_very_long_text_and_large_duplicate_group(spark):
    words = random_words(1, 150_000)
    texts = [" ".join(words), " ".join(["new", *words[70_000:], "end"])]
    texts += [" ".join(words[:55])] * 2_000
    assert run_substring_dedup(spark, texts, 50) == [
        (words, 0),
        (["new", "end"], 80_000),
        *[([], 55)] * 2_000,
    ]


def test_handles_edge_case_rows_and_preserves_columns_and_whitespace(spark):
    texts = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b\nc é\n"),
        (2, "p q r"),
        (3, None),
    ]
    docs = with_clashing_columns(documents(spark, [*texts, (None, "a b c")]))
    result = remove_repeated_passages(
        docs.withColumnRenamed("size", "n_removed"), window=3
    )
    assert rows(result.select("doc_id", "text", "n_removed", "repeats", "row")) == [
        (1, "a b c", 0, [], "mine"),
        (1, "a b c", 0, [], "mine"),
        (2, " x\té\n", 3, [{"start": 1, "length": 3}], "mine"),
        (2, "p q r", 0, [], "mine"),
        (3, None, 0, [], "mine"),
        (None, "a b c", 0, [], "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, [], 50) == []


def test_query_matches_reference_sql(spark, holed_dir):
    expected = run_duckdb_sql(REPEATED_PASSAGES_SQL, holed_dir)
    assert_same_table(queries.repeated_passages(spark, holed_dir), expected)
