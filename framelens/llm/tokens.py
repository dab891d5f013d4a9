"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from framelens.llm.arrays import (
    counts_to_offsets,
    unflatten_bytes,
    expand_groups,
    flatten_bytes,
    slice_text_batches,
)
from framelens.llm.words import is_white_space

ID_TYPE = np.dtype("<u4")

# Each task clears its token id cache once the estimated memory usage exceeds this limit.
MAX_CACHE_BYTES = 128 * 2**20
_BYTES_PER_ENTRY = 150

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, seq_len: int
) -> DataFrame:
    """Tokenize whole texts, append ``eos_id``, and split only those longer than ``seq_len``.

    Returns ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in the document,
    ``length`` and ``ids`` as little-endian 32-bit integers. When a document is split, only its
    first piece may be shorter than ``seq_len``. Null or empty text yields one piece containing
    ``eos_id``; duplicate rows each yield their own pieces. Special token strings are encoded as
    plain text, so a document cannot inject special tokens.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_json)
        for batch in slice_text_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            token_counts = np.diff(offsets) + 1
            doc_idx, piece_idx = expand_groups(-(-token_counts // seq_len))
            stop = ((token_counts - 1) % seq_len + 1)[doc_idx] + piece_idx * seq_len
            length = np.minimum(stop, seq_len)
            packed = unflatten_bytes(
                ids.view(np.uint8), counts_to_offsets(length) * ID_TYPE.itemsize
            )
            columns = [
                piece_idx.astype(np.int32),
                stop - length,
                length,
                packed.cast(pa.binary()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids"]
            yield pa.record_batch([batch["doc_id"].take(doc_idx), *columns], names)

    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts_df.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


class ChunkEncoder:
    """Tokenizer wrapper that produces the same ids but caches them per distinct chunk of text.

    A byte-level pre-tokenizer never merges a visible character with the following whitespace, a
    letter with the following punctuation, or a single newline with the following letter, so texts
    can safely be split at those positions. With any other tokenizer, each text is a single chunk.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_byte_level(json.loads(tokenizer_json))
        multibyte_spaces = [
            chr(code).encode() for code in range(0x80, 0x3001) if chr(code).isspace()
        ]
        self._wide_space_endings = [
            int.from_bytes(space[-2:]) for space in multibyte_spaces
        ]
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[self._safe_cuts(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = unflatten_bytes(data, chunk_offsets).dictionary_encode()
        chunk_tokens = self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False))
        ids, id_offsets = flatten_bytes(chunk_tokens.take(chunks.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        word_ends = (
            np.flatnonzero(is_white_space(data[1:]) & (data[:-1] > ord(" "))) + 1
        )
        last_bytes = data[word_ends - 2].astype(np.uint16) << 8 | data[word_ends - 1]
        word_ends = word_ends[~np.isin(last_bytes, self._wide_space_endings)]
        is_letter = np.append((data | 0x20) - ord("a") < 26, False)
        line_starts = word_ends[data[word_ends] == ord("\n")] + 1
        punct_idx = np.flatnonzero((data >= ord("!")) & (data <= ord("/")))
        line_starts = line_starts[is_letter[line_starts]]
        punct_idx = punct_idx[is_letter[punct_idx - 1]]
        return np.concatenate([word_ends, line_starts, punct_idx])

    def _look_up(self, chunks: np.ndarray) -> pa.Array:
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        chunk_tokens = list(map(self._cache.get, chunks))
        cache_misses = [i for i, ids in enumerate(chunk_tokens) if ids is None]
        texts = [chunk.decode(errors="replace") for chunk in chunks[cache_misses]]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for i, encoding in zip(cache_misses, encodings, strict=True):
            chunk, ids = chunks[i], np.array(encoding.ids, ID_TYPE).tobytes()
            chunk_tokens[i] = self._cache[chunk] = ids
            self._cache_bytes += _BYTES_PER_ENTRY + len(chunk) + len(ids)
        return pa.array(chunk_tokens, pa.large_binary())


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )
