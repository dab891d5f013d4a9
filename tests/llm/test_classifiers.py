"""Tests for the quality and toxicity models. Abusive and low-quality texts are synthetic."""

import shutil
import zlib
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from framelens.llm import queries
from framelens.llm.fuzzy_trie import FuzzyTrie, allowed_edits
from framelens.llm.labelled import sample_labelled_docs, sigmoid
from framelens.llm.quality import fit_quality_model, fit_temperature, train_network
from framelens.llm.toxicity import fit_toxicity_model
from framelens.llm.word_vectors import DIMENSIONS, learn_word_vectors
from framelens.runtime import create_local_df
from tests.llm.corpora import documents, random_words, with_clashing_columns
from tests.support import rows, to_pandas

LABELS_SCHEMA = "doc_id bigint, label int"
QUERIES = {
    "quality": (queries.quality_scores, 0, 5),
    "toxic": (queries.toxicity_scores, 2, 4),
}


def scores(spark, model, texts):
    scored_df = documents(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in rows(scored_df)]


@cache
def edits(one: str, other: str) -> int:
    if not one or not other:
        return len(one + other)
    substitution_cost = edits(one[1:], other[1:]) + (one[0] != other[0])
    return min(substitution_cost, edits(one[1:], other) + 1, edits(one, other[1:]) + 1)


@pytest.mark.parametrize(("label", "least_f1"), [("quality", 0.97), ("toxic", 0.85)])
def test_predicts_held_out_labels_without_leakage(
    spark, holed_dir, tmp_path, label, least_f1
):
    query, remainder, divisor = QUERIES[label]
    result = to_pandas(query(spark, holed_dir)).set_index("doc_id").sort_index()
    assert (
        result.score.between(0, 1).all()
        and (result.predicted == (result.score >= 0.3)).all()
    )

    labels = pd.read_parquet(f"{holed_dir}/labels.parquet", dtype_backend="pyarrow")
    is_held_out = [
        zlib.crc32(b"%d" % doc_id) % divisor == remainder for doc_id in labels.doc_id
    ]
    held_out = labels[is_held_out].dropna(subset=label).join(result, "doc_id")
    assert held_out.held_out.all()
    true_positives = (held_out[label] * held_out.predicted).sum()
    assert (
        2 * true_positives / (held_out[label].sum() + held_out.predicted.sum())
        >= least_f1
    )

    labels.loc[is_held_out, label] = 1 - labels[label]
    labels.to_parquet(tmp_path / "labels.parquet")
    shutil.copy(f"{holed_dir}/documents.parquet", tmp_path)
    assert (
        to_pandas(query(spark, str(tmp_path)))
        .set_index("doc_id")
        .sort_index()
        .equals(result)
    )


def test_sample_respects_max_rows_and_skips_invalid_labels(spark):
    docs = documents(spark, [f"text {i}" for i in range(500)])
    labels = create_local_df(
        spark, [(None, 1), *enumerate([0, 1, None, -1] * 125)], LABELS_SCHEMA
    )
    sample = rows(sample_labelled_docs(docs, labels, max_rows=20, seed=1))
    assert len(sample) == 20 and {label for _, label, _ in sample} == {0, 1}
    assert sample == rows(
        sample_labelled_docs(docs, labels.repartition(7), max_rows=20, seed=1)
    )


def test_similar_contexts_give_similar_vectors_regardless_of_partitioning(spark):
    texts = ["the cat purrs", "the dog purrs", "buy pills now"] * 30 + [
        " ".join(random_words(0, 2_000))
    ]
    vectors = learn_word_vectors(documents(spark, texts))
    cat, dog, pills = vectors.pool(pa.array(["cat", "dog", "pills"]))[:, :DIMENSIONS]
    assert cat @ dog > 0.9 > 0.5 > cat @ pills
    assert (
        learn_word_vectors(documents(spark, texts, partitions=1)).table == vectors.table
    ).all()


def test_frequent_words_get_distinct_vectors_despite_many_rare_words(spark):
    frequent = [f"often{i}" for i in range(1_000)]
    rare = [f"once{i}" for i in range(40_000)]
    vectors = learn_word_vectors(
        documents(spark, map(" ".join, [frequent, rare, frequent]))
    )
    means = vectors.pool(pa.array([*frequent, *rare, "unseen"]))[:, :DIMENSIONS]
    assert len(np.unique(means[: len(frequent)], axis=0)) == len(frequent)
    assert np.allclose(np.linalg.norm(means, axis=1), 1)


def test_network_learns_xor_and_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2_000, 2))
    labels = points.prod(axis=1) > 0
    assert (
        np.mean((train_network(points, labels, seed=1).logits(points) > 0) == labels)
        > 0.95
    )
    logits = rng.normal(0, 2, 5_000)
    sampled_labels = rng.random(5_000) < sigmoid(logits)
    assert fit_temperature(3 * logits, sampled_labels) == pytest.approx(3, rel=0.1)


def test_quality_model_scores_edge_case_texts(spark):
    clean_texts = [" ".join(random_words(seed, 30, 50)) for seed in range(40)]
    texts = [
        *clean_texts,
        *(text.upper().replace(" ", "!! ") for text in clean_texts),
        None,
    ]
    labels = create_local_df(spark, enumerate([1] * 40 + [0] * 41), LABELS_SCHEMA)
    model = fit_quality_model(with_clashing_columns(documents(spark, texts)), labels)
    unseen = " ".join(random_words(99, 30, 50))
    clean, noisy, null, empty = scores(
        spark, model, [unseen, unseen + " W1!!" * 300_000, None, ""]
    )
    assert clean > 0.5 > noisy and null == pytest.approx(empty)


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_model_fitted_on_empty_input_returns_constant_score(spark, fit):
    model = fit(documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA))
    assert len(set(scores(spark, model, ["one text", "", None]))) == 1
    assert scores(spark, model, []) == []


@settings(max_examples=150, deadline=None)
@given(
    st.sets(st.text("abé", min_size=1, max_size=29)),
    st.lists(st.text("abé", max_size=33)),
)
def test_trie_matches_exactly_the_terms_within_allowed_edit_distance(terms, words):
    terms = sorted(terms)
    words += [term[:2] + "b" + term[3:-1] for term in terms] + [
        term + "éa" for term in terms
    ]
    words += [
        prefix + term[start:]
        for term in terms
        for prefix, start in [("x", 1), ("", 1), ("x", 0)]
    ]
    expected = [
        [i, j, edits(word, term)]
        for i, word in enumerate(words)
        for j, term in enumerate(terms)
        if edits(word, term) <= allowed_edits(term)
    ]
    assert (
        sorted(FuzzyTrie(terms).matches(pa.array(words, pa.string())).T.tolist())
        == expected
    )
    edits.cache_clear()


def test_trie_allows_substitution_deletion_and_insertion_at_first_character():
    # These misspellings are synthetic test data.
    words = pa.array(["klown", "diot", "ioser", "sstupid", "cool"])
    matches = FuzzyTrie(["clown", "idiot", "loser", "stupid", "fool"]).matches(words)
    assert sorted(matches.T.tolist()) == [[0, 0, 1], [1, 1, 1], [2, 2, 1], [3, 3, 1]]


def test_toxicity_model_flags_misspellings_but_not_quotations_or_benign_words(spark):
    suffixes = ["idiom loses"] * 200 + ["idiot", "loser"] * 20
    texts = [
        " ".join([*random_words(seed, 20, 50), suffix])
        for seed, suffix in enumerate(suffixes)
    ]
    labels = create_local_df(spark, enumerate([0] * 200 + [1] * 40), LABELS_SCHEMA)
    model = fit_toxicity_model(documents(spark, texts), labels, terms=["Blockhead"])
    abusive = [
        "Such an IDIOT!!",
        "what a l0$er",
        "you id*ot, you looser",
        "you blockhead",
        '"Fine", I thought. You idiot. "Fine" again.',
        "calm " * 50_000 + "idiot " * 5_000,
    ]
    benign = [
        'The sign read "you idiot" in red.',
        "Das Schild: „idiot“, in Rot.",
        "They were never called a loser.",
        "your idiom loses you nothing",
        "",
        None,
    ]
    docs = with_clashing_columns(documents(spark, abusive + benign))
    filtered_df = model.drop_toxic(docs, queries.SCORE_THRESHOLD)
    assert (
        filtered_df.columns == docs.columns
        and [row[1] for row in rows(filtered_df)] == benign
    )


def test_toxic_near_duplicates_do_not_bias_co_occurring_words(spark):
    shared_words = [
        *(f"rare{letter}" for letter in "bcdfghjklm"),
        *random_words(0, 200, 50),
    ]
    texts = [
        random_words(seed, 20, 50) + ["idiot"] * (seed <= 20) for seed in range(1, 221)
    ]
    texts += [[*shared_words, "idiot", f"copy{i}"] for i in range(50)]
    labels = create_local_df(
        spark, enumerate(int("idiot" in words) for words in texts), LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, map(" ".join, texts)), labels)
    benign, abusive = scores(
        spark, model, [" ".join(shared_words[:10]), "such an idiot"]
    )
    assert benign < 0.1 < 0.5 < abusive
