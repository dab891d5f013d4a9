"""Context-aware scoring of abusive terms: normalize obfuscated spellings and detect quotations."""

import re
from dataclasses import dataclass
from string import ascii_letters, digits
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from framelens.llm.arrays import counts_to_offsets, unflatten_bytes, flatten_bytes
from framelens.llm.words import WordBatch

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$", b"oieastas")
_MASK_CHARS = "@$*"
_UNICODE_PUNCTUATION = "“”„«»‘’…—–¿¡ "

QUOTE_WINDOW = 12
QUOTED_FACTOR = 0.1
_OPEN_QUOTE = re.compile(r'(?:(?<![^\s(\[:])"|[“„«])[^"“”»]*\Z')
_CLOSING_QUOTE = re.compile(r'["“”»]')


@dataclass(frozen=True)
class ContextCue:
    """Cue words that scale a match by ``factor`` if found in its ``before``/``after`` window."""

    words: str
    before: int
    after: int
    factor: float


# English cue words for reported speech, negation and direct address.
CONTEXT_CUES = (
    ContextCue(
        "said says wrote called calling quoted word term slur insult", 4, 0, 0.4
    ),
    ContextCue("not never isn aren wasn", 3, 0, 0.5),
    ContextCue("you your yourself u", 4, 2, 1.5),
)


@dataclass(frozen=True)
class Tokens:
    """Texts tokenized on whitespace and punctuation. Token i is ``spellings[codes[i]]``."""

    words: WordBatch
    spellings: pa.Array
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize full texts, which must be valid UTF-8. Null text produces no tokens."""
        is_delimiter = np.arange(256) < 128
        is_delimiter[list((ascii_letters + digits + _MASK_CHARS).encode())] = False
        words = WordBatch.of(texts, is_delimiter.take)
        encoded = normalize_tokens(
            pa.array(words.vocabulary, pa.string())
        ).dictionary_encode()
        return cls(words, encoded.dictionary, encoded.indices.to_numpy()[words.codes])

    def context_factors(self, hits: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return a weight for each token index in ``hits``, based on nearby tokens in its text."""
        start = self.words.bounds[text_idx]
        stop = self.words.bounds[text_idx + 1]
        factors = np.where(self._are_quoted(hits, text_idx), QUOTED_FACTOR, 1.0)
        for cue in CONTEXT_CUES:
            is_cue = pc.is_in(self.spellings, pa.array(cue.words.split()))
            cue_cumsum = counts_to_offsets(
                is_cue.to_numpy(zero_copy_only=False)[self.codes]
            )
            low = np.maximum(hits - cue.before, start)
            high = np.minimum(hits + cue.after + 1, stop)
            factors[cue_cumsum[high] > cue_cumsum[low]] *= cue.factor
        return factors

    def _are_quoted(self, hits: np.ndarray, text_idx: np.ndarray) -> list[bool]:
        """Check whether each hit is enclosed in quotes within ``QUOTE_WINDOW`` tokens each way."""
        words = self.words
        data = self.words.data.tobytes()
        padded_ends = np.concatenate([np.zeros(QUOTE_WINDOW + 1, np.int64), words.ends])
        padded_starts = np.concatenate(
            [words.starts, np.full(QUOTE_WINDOW + 1, len(data))]
        )
        low = np.maximum(padded_ends[hits], words.byte_bounds[text_idx])
        high = np.minimum(
            padded_starts[hits + QUOTE_WINDOW + 1], words.byte_bounds[text_idx + 1]
        )
        midpoints = (words.starts[hits] + words.ends[hits]) // 2
        return [
            bool(
                _CLOSING_QUOTE.search(data[mid:stop].decode(errors="ignore"))
                and _OPEN_QUOTE.search(data[start:mid].decode(errors="ignore"))
            )
            for start, mid, stop in zip(
                low.tolist(), midpoints.tolist(), high.tolist(), strict=True
            )
        ]


def normalize_tokens(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens, strip surrounding punctuation and decode leetspeak."""
    trimmed = pc.utf8_ltrim(pc.utf8_lower(tokens), "*" + _UNICODE_PUNCTUATION)
    data, offsets = flatten_bytes(
        pc.utf8_rtrim(trimmed, _MASK_CHARS + _UNICODE_PUNCTUATION)
    )
    return unflatten_bytes(
        np.frombuffer(_LEETSPEAK_TABLE, np.uint8).take(data), offsets
    ).cast(pa.string())
