"""Toxicity scoring with a learned lexicon, fuzzy matching and context windows.

The lexicon contains the words that distinguish toxic texts in a size-limited labelled sample, plus
any terms the caller supplies. A word that fuzzy-matches a term (see ``fuzzy_trie``) inherits part
of its weight, unless the sample shows it to be benign. The context of each hit determines whether
it is quoted, reported, negated or directed at the reader. Logistic regression maps the weighted
sum and density of the hits to a probability. Scoring takes a single pass and needs no shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelens.functions.columns import ColumnOrName
from framelens.llm.abuse_context import Tokens, normalize_tokens
from framelens.llm.arrays import (
    expand_groups,
    map_text_slices,
    run_offsets,
    slice_text_batches,
    matrix_to_lists,
    lists_to_matrix,
)
from framelens.llm.fuzzy_trie import MAX_TERM_LETTERS, FuzzyTrie
from framelens.llm.labelled import sample_labelled_docs, deduplicate_sample, sigmoid
from framelens.operators.lookup import skew_safe_join
from framelens.runtime import scratch_tables

Batches = Iterator[pa.RecordBatch]

# Prior probability that a word is abusive: for any word, for a word that shares its stem with
# abusive words, and for a caller-supplied term.
WORD_PRIOR = 0.0001
RELATIVE_PRIOR = 0.3
SUPPLIED_PRIOR = 0.99
STEM_LETTERS = 5
# A fuzzy match inherits the term's weight multiplied by this factor once per edit.
EDIT_DISCOUNT = 0.5
# Assumed ratio of an abusive word's frequency in toxic text to its frequency in clean text.
ABUSE_RATIO = 50
MIN_TERM_WEIGHT, MIN_HIT_WEIGHT = 0.2, 0.02

# Prior mean, used as is when there are no labels: the intercept and one weight per hit feature.
PRIOR_COEFFICIENTS = (-4.0, 2.0, 1.0)
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class Lexicon:
    """Terms with their probability of being abusive, plus sample evidence for similar words.

    ``evidence`` has the columns ``word`` and ``log_odds``. ``votes`` holds the log-likelihood ratio
    for each label, and ``log_odds`` sums these over the sample texts that contain the word.
    """

    trie: FuzzyTrie
    priors: np.ndarray
    weights: np.ndarray
    evidence: pa.Table
    votes: tuple[float, float]

    def hit_features(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an intercept, log1p(weighted hits) and log1p(hits per 100 words) for each text.

        Pass ``labels`` for texts from the training sample, so that each text's own contribution to
        the evidence is left out. This avoids target leakage.
        """
        tokens = Tokens.of(texts)
        log_odds, has_evidence = self._log_odds(tokens.spellings)
        hits = np.flatnonzero(np.isfinite(log_odds)[tokens.codes])
        text_idx = np.searchsorted(tokens.words.bounds, hits, side="right") - 1
        codes = tokens.codes[hits]
        own_evidence = (
            0
            if labels is None
            else np.take(self.votes, labels[text_idx]) * has_evidence[codes]
        )
        weights = sigmoid(log_odds[codes] - own_evidence)
        keep_mask = weights >= MIN_HIT_WEIGHT
        hits = hits[keep_mask]
        text_idx = text_idx[keep_mask]
        weights = weights[keep_mask]
        # Square the weights so that many low-confidence hits in a long text do not score highly.
        weights = weights**2 * tokens.context_factors(hits, text_idx)
        total = np.bincount(text_idx, weights, minlength=len(texts))
        density = 100 * total / (tokens.words.counts + 20)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(total), np.log1p(density)]
        )

    def _log_odds(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-odds of abuse (-inf if unmatched) and whether it has evidence."""
        word_idx, term_idx, edits = self.trie.matches(words)
        match_priors = np.where(
            edits, self.weights[term_idx] * EDIT_DISCOUNT**edits, self.priors[term_idx]
        )
        priors = np.zeros(len(words))
        np.maximum.at(priors, word_idx, match_priors)
        evidence_idx = pc.index_in(words, self.evidence["word"].combine_chunks())
        evidence = self.evidence["log_odds"].take(evidence_idx)
        with np.errstate(divide="ignore"):
            return (
                _logit(priors) + evidence.fill_null(0).to_numpy(),
                evidence.is_valid().to_numpy(),
            )


@dataclass(frozen=True)
class ToxicityModel:
    """Predicts the probability that a text would be labelled toxic."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return a score in [0, 1] that depends only on the full text. Null is scored as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = map_text_slices(texts, self.lexicon.hit_features)
            return pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return toxicity(F.make_valid_utf8(text))

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows whose ``text`` scores below ``threshold``, keeping all columns."""
        return docs.where(self.score("text") < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    max_training_rows: int = 50_000,
    max_terms: int = 5_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` texts drawn by ``sample_labelled_docs``.

    The lexicon contains the single-word ``terms`` and up to ``max_terms`` learned terms, and stores
    evidence for up to ``10 * max_terms`` matching words, strongest first. No terms are learned
    unless the sample contains both classes.
    """
    with scratch_tables(docs.sparkSession, "toxicity") as store:
        sample_df = store(sample_labelled_docs(docs, labels, max_training_rows, seed))
        sample_df = store(deduplicate_sample(sample_df))
        counts = sample_df.mapInArrow(
            _count_document_frequencies, "word string, n_clean bigint, n_toxic bigint"
        )
        sum_cols = [F.sum(name).alias(name) for name in ("n_clean", "n_toxic")]
        lexicon = _learn_lexicon(
            store(counts.groupBy("word").agg(*sum_cols)), terms, max_terms
        )

        def extract_features(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                features = lexicon.hit_features(
                    batch["text"], batch["label"].to_numpy()
                )
                yield batch.select(["draw", "label"]).append_column(
                    "hits", matrix_to_lists(features)
                )

        train_data = sample_df.mapInArrow(
            extract_features, "draw bigint, label int, hits array<double>"
        )
        train_data = train_data.toArrow().sort_by("draw")
    features = lists_to_matrix(train_data["hits"], len(PRIOR_COEFFICIENTS))
    return ToxicityModel(
        lexicon, _fit_coefficients(features, train_data["label"].to_numpy())
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count the clean and toxic texts that contain each word, per batch."""
    for batch in slice_text_batches(batches):
        tokens = Tokens.of(batch["text"])
        pairs = np.sort(expand_groups(tokens.words.counts)[0] << 32 | tokens.codes)
        text_idx, codes = np.divmod(pairs[run_offsets(pairs)[:-1]], 2**32)
        bins = 2 * codes + batch["label"].to_numpy()[text_idx]
        n_clean, n_toxic = (
            np.bincount(bins, minlength=2 * len(tokens.spellings)).reshape(-1, 2).T
        )
        yield pa.record_batch(
            {"word": tokens.spellings, "n_clean": n_clean, "n_toxic": n_toxic}
        )


def _learn_lexicon(counts: DataFrame, terms: Sequence[str], max_terms: int) -> Lexicon:
    """Weight each word by Bayes' rule, with a prior derived from other words with the same stem."""
    log_ratios = _log_likelihood_ratios(
        *counts.agg(F.sum("n_clean"), F.sum("n_toxic")).first()
    )
    log_odds = (
        F.col("n_clean") * log_ratios[0] + F.col("n_toxic") * log_ratios[1]
    ).alias("log_odds")
    supplied = set(normalize_tokens(pa.array(terms, pa.string())).to_pylist())
    stemmed_df = counts.select(
        "word", log_odds, F.left("word", F.lit(STEM_LETTERS)).alias("stem")
    )
    stems_df = stemmed_df.groupBy("stem").agg(F.sum("log_odds").alias("stem_log_odds"))
    stem_evidence = F.greatest(F.col("stem_log_odds") - F.col("log_odds"), F.lit(0.0))
    prior = F.least(
        stem_evidence + float(_logit(WORD_PRIOR)), F.lit(_logit(RELATIVE_PRIOR))
    )
    posterior = prior + F.col("log_odds")
    is_supplied = F.col("word").isin(list(supplied))
    meets_min_weight = posterior >= float(_logit(MIN_TERM_WEIGHT))
    rows = (
        skew_safe_join(stemmed_df, stems_df, ["stem"])
        .where(
            is_supplied
            | meets_min_weight & F.length("word").between(1, MAX_TERM_LETTERS)
        )
        .orderBy(is_supplied.desc(), posterior.desc(), "word")
        .select("word", prior, "log_odds")
        .take(len(supplied) + max_terms)
    )
    term_logits = {word: (0.0, 0.0) for word in supplied} | {
        word: logits for word, *logits in rows
    }
    words = sorted(term_logits)
    priors = np.array(
        [SUPPLIED_PRIOR if w in supplied else sigmoid(term_logits[w][0]) for w in words]
    )
    weights = sigmoid(_logit(priors) + [term_logits[word][1] for word in words])
    trie = FuzzyTrie(words)

    @F.arrow_udf("boolean")
    def has_fuzzy_match(candidates: pa.Array) -> pa.Array:
        return pa.array(
            np.isin(np.arange(len(candidates)), trie.matches(candidates)[0])
        )

    matched_df = counts.where(has_fuzzy_match("word")).select("word", log_odds)
    evidence = (
        matched_df.orderBy(F.abs("log_odds").desc(), "word")
        .limit(10 * max_terms)
        .toArrow()
    )
    return Lexicon(trie, priors, weights, evidence, log_ratios)


def _log_likelihood_ratios(
    n_clean: int | None, n_toxic: int | None
) -> tuple[float, float]:
    """Return the abusive-to-benign log-likelihood ratios for a word in a clean and a toxic text."""
    if not n_clean or not n_toxic:
        return 0.0, 0.0
    clean_log_ratio = math.log((n_clean + n_toxic) / (n_clean + ABUSE_RATIO * n_toxic))
    return clean_log_ratio, clean_log_ratio + math.log(ABUSE_RATIO)


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, L2-regularised towards the prior, with damped Newton steps."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return coefficients


def _logit(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs) - np.log1p(-probs)
