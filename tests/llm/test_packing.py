"""Test tokenization and packing against the reference tokenizer and a naive best-two-fit."""

import math
import os
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from framelens.llm import queries
from framelens.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from framelens.llm.tokens import ID_TYPE, ChunkEncoder
from tests.llm.corpora import documents, random_words, with_clashing_columns
from tests.support import rows, table, to_pandas


def load(name: str) -> tuple[Tokenizer, ChunkEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, ChunkEncoder(tokenizer_json)


def assert_gapless(packed, capacity):
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer, encoder = load(name)
    parts = [
        *" \n\t\r\x1c\x85\xa0\u2003\u2028\u3000'sé©à1.",
        "the",
        "'ll",
        "<|endoftext|>",
        "😀",
    ]

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(st.none() | st.lists(st.sampled_from(parts)).map("".join), max_size=4)
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_same_token_ids()


def test_best_two_fit_swaps_shortest_piece_for_pair_to_fill_gap():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 9)))
def test_histogram_plan_matches_naive_packing(histogram):
    remaining = sorted(Counter(histogram).elements(), reverse=True)
    expected = []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= 20:
                current_bin.append(length)
                remaining.remove(length)
        gap = 20 - sum(current_bin[:-1])
        candidates = [length for length in remaining if length >= 20 / 6]
        pairs = [
            pair
            for pair in combinations(candidates, 2)
            if current_bin[-1] < sum(pair) <= gap
        ]
        if pairs and len(current_bin) > 1:
            remaining.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), pair[1])):
                current_bin.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        expected.append(current_bin)
    assert [
        pattern for pattern, n in best_two_fit(histogram, 20) for _ in range(n)
    ] == expected


def test_plan_size_is_bounded_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 2 * 10**9, 1024)
    assert len(list(best_two_fit(dict(enumerate(counts, 1)), 1024))) < 3 * 1024


def test_tokens_round_trip_through_pieces_and_sequences(spark):
    tokenizer, _ = load(queries.TOKENIZER_FILE)
    texts = [
        None,
        "",
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
        " ".join(random_words(0, 30_000)),
    ]
    texts += [" ".join(random_words(n, n)) for n in range(1, 300, 7)]
    packed_df = queries.pack_documents(with_clashing_columns(documents(spark, texts)))
    pieces = to_pandas(packed_df)
    assert_gapless(pieces, 1024)
    assert pieces.ids.map(zlib.crc32).equals(pieces.ids_crc32)
    for doc_id, text in enumerate(texts):
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(doc_pieces.ids), ID_TYPE).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert doc_pieces.piece.tolist() == list(range(math.ceil(len(ids) / 1024)))
        assert (doc_pieces.length[1:] == 1024).all()
        assert (
            doc_pieces.start == doc_pieces.length.cumsum() - doc_pieces.length
        ).all()
    expected = pieces.sort_values("offset").groupby("sequence_id").ids.agg(b"".join)
    assert dict(
        rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    ) == dict(expected)


def test_rows_with_duplicate_or_null_ids_each_get_a_slot(spark):
    doc_ids = [None, 7] * 50 + list(range(500))
    pieces = table(
        spark, doc_id=doc_ids, piece=[0] * 600, length=[3] * 600, offset=["old"] * 600
    )
    packed = to_pandas(pack_pieces(with_clashing_columns(pieces), 10))
    assert_gapless(packed, 10)
    assert (len(packed), packed.sequence_id.nunique()) == (600, 200)


def test_empty_corpus_returns_no_pieces_and_oversized_piece_raises(spark):
    assert queries.pack_documents(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(table(spark, doc_id=[1], piece=[0], length=[11]), 10)


def test_sequence_count_is_within_half_a_percent_of_lower_bound(spark, data_dir):
    packed = to_pandas(queries.packed_sequences(spark, data_dir))
    assert_gapless(packed, 1024)
    assert packed.sequence_id.nunique() <= 1.005 * math.ceil(packed.length.sum() / 1024)
