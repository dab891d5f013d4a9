"""A trie of terms that finds misspellings by intersection with Levenshtein automata.

Each word has a bit-parallel automaton (Wu and Manber, 1992): bit i of row e is set if the word's
first i letters are within e edits of the current trie prefix. A batch of automata traverses the
trie together, and a branch is pruned as soon as it has no active state, so the cost depends on the
number of branches similar to a word rather than on the size of the lexicon.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framelens.llm.arrays import counts_to_offsets, expand_groups

MAX_EDITS = 2
_STATE_BITS = 32
MAX_TERM_LETTERS = _STATE_BITS - 1 - MAX_EDITS

# Caps the number of words per batch to bound memory use with a large lexicon.
_MAX_WORD_TERM_PAIRS = 2**19


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance: 1 for terms of five to seven letters, 2 for longer ones.

    Shorter terms must match exactly because they are too similar to other words.
    """
    return (len(term) >= 5) + (len(term) >= 8)


class FuzzyTrie:
    """Matches words within a term's allowed edit distance, with edits at any position."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_LETTERS for term in terms):
            raise ValueError(f"a term must have from 1 to {MAX_TERM_LETTERS} letters")
        # Number the nodes in breadth-first order so that each node's children are contiguous.
        prefixes = {term[:n] for term in terms for n in range(len(term) + 1)} | {""}
        paths = sorted(prefixes, key=lambda path: (len(path), path))
        node_by_path = {path: node for node, path in enumerate(paths)}
        parents = np.array(
            [node_by_path[path[:-1]] for path in paths[1:]], dtype=np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(paths))
        self._first_child = 1 + counts_to_offsets(self._n_children)
        letters = np.array([0, *(ord(path[-1]) for path in paths[1:])], dtype=np.uint32)
        self._alphabet, self._letter = np.unique(letters, return_inverse=True)
        self._term, self._allowed = np.full((2, len(paths)), -1)
        # Length filter: bit n of row e is set if a term in the node's subtree allows e edits and
        # could match a word of n letters.
        self._suits = np.zeros((MAX_EDITS + 1, len(paths)), dtype=np.uint32)
        for term_idx, term in enumerate(terms):
            edits = allowed_edits(term)
            term_nodes = [node_by_path[term[: n + 1]] for n in range(len(term))]
            self._term[term_nodes[-1]], self._allowed[term_nodes[-1]] = term_idx, edits
            self._suits[edits, term_nodes] |= (2 ** (2 * edits + 1) - 1) << (
                len(term) - edits
            )
        self._words_at_once = max(1, _MAX_WORD_TERM_PAIRS // max(len(terms), 64))

    def matches(self, words: pa.Array) -> np.ndarray:
        """Return one column per match, holding the word index, term index and edit distance."""
        lengths = pc.utf8_length(words).to_numpy()
        candidate_idx = np.flatnonzero(lengths < _STATE_BITS)
        results = [np.zeros((3, 0), dtype=np.int64)]
        for start in range(0, len(candidate_idx), self._words_at_once):
            batch_idx = candidate_idx[start : start + self._words_at_once]
            padded_words = (
                words.take(batch_idx)
                .to_numpy(zero_copy_only=False)
                .astype(f"U{_STATE_BITS}")
            )
            letters = padded_words.view(np.uint32).reshape(-1, _STATE_BITS)
            for word_idx, term_idx, edits in self._descend(letters, lengths[batch_idx]):
                results.append(np.stack([batch_idx[word_idx], term_idx, edits]))
        return np.hstack(results)

    def _descend(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator:
        word_idx = np.arange(len(letters))
        accept_masks = (1 << lengths.astype(np.int64)).astype(np.uint32)
        initial_states = [[(2 << edits) - 1] for edits in range(MAX_EDITS + 1)]
        states = np.tile(np.array(initial_states, dtype=np.uint32), len(word_idx))
        letter_masks = self._places_of_letters(letters[:, : lengths.max()])
        node = np.zeros_like(word_idx)
        while len(word_idx):
            parent, child = expand_groups(self._n_children[node] * (states[-1] != 0))
            word_idx = word_idx[parent]
            states = states.take(parent, axis=1)
            node = self._first_child[node][parent] + child

            is_active = (
                self._suits.take(node, axis=1) & accept_masks[word_idx]
            ).astype(bool) & (states != 0)
            active = np.flatnonzero(is_active.any(axis=0))
            word_idx, node = word_idx[active], node[active]
            states = _advance_states(
                states.take(active, axis=1), letter_masks[word_idx, self._letter[node]]
            )

            terminal = np.flatnonzero(self._term[node] >= 0)
            edits = np.sum(
                states[:, terminal] & accept_masks[word_idx[terminal]] == 0, axis=0
            )
            accepted = edits <= self._allowed[node[terminal]]
            yield word_idx[terminal[accepted]], self._term[
                node[terminal[accepted]]
            ], edits[accepted]

    def _places_of_letters(self, letters: np.ndarray) -> np.ndarray:
        """Return a bitmask of the positions where each alphabet letter occurs in each word."""
        masks = np.zeros((len(letters), len(self._alphabet)), dtype=np.uint32)
        for position, column in enumerate(letters.T):
            letter_idx = np.searchsorted(self._alphabet, column, side="right") - 1
            in_alphabet = self._alphabet[letter_idx] == column
            masks[np.arange(len(letters)), letter_idx] |= (
                in_alphabet.astype(np.uint32) << position
            )
        return masks


def _advance_states(states: np.ndarray, letter_masks: np.ndarray) -> np.ndarray:
    """Advance the automata by one letter; ``letter_masks`` marks its positions in each word."""
    next_states = (states & letter_masks) << 1
    for edits in range(1, len(states)):
        inserted = states[edits - 1]
        substituted = states[edits - 1] << 1
        deleted = next_states[edits - 1] << 1
        next_states[edits] |= inserted | substituted | deleted
    return next_states
