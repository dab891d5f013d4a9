"""Parse raw chat transcripts into turns with a hidden Markov model and render them as ChatML.

Each line has a hidden state: it either starts or continues a turn for one of the roles. It emits
a few features (see ``transcript_lines``), chiefly its speaker marker. Viterbi decoding combines
these with the transition probabilities, so it also handles speakers identified by name, turns with
missing markers, and quoted markers. The model starts from heuristic priors and is trained on counts
from any number of labelled transcripts. Parsing requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelens.llm import transcript_lines as cues
from framelens.llm.arrays import counts_to_offsets
from framelens.llm.transcript_lines import (
    FEATURE_SIZES,
    ROLES,
    TranscriptLines,
    split_lines,
)

# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# State 2r starts a turn for role r and state 2r + 1 continues it. An extra row is the start state.
N_STATES = 2 * len(ROLES)
_START_STATE = N_STATES

# Column offsets in the count matrix: transition counts, then emission counts for each feature.
_SECTION_OFFSETS = counts_to_offsets([N_STATES, *FEATURE_SIZES])

_MESSAGE_TYPE = pa.struct({"role": pa.string(), "content": pa.string()})


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model stored as per-state transition and emission counts."""

    counts: np.ndarray

    @classmethod
    def untrained(cls) -> Self:
        """Build a model from heuristic pseudocounts equivalent to about 100 lines per state."""
        counts = np.zeros((N_STATES + 1, _SECTION_OFFSETS[-1]))
        transitions, cue_counts, *other_emissions = np.split(
            counts, _SECTION_OFFSETS[1:-1], axis=1
        )
        system, user, assistant, _ = range(0, N_STATES, 2)
        transitions[:, ::2], cue_counts[::2], cue_counts[1::2] = 1, 0.01, 0.01
        transitions[_START_STATE, [system, user]] = 30, 70
        for role, next_turn in enumerate([user, assistant, user, assistant]):
            begin, inside = 2 * role, 2 * role + 1
            (
                transitions[[begin, inside], inside],
                transitions[[begin, inside], next_turn],
            ) = (60, 35)
            cue_counts[begin, [role, cues.OTHER_SPEAKER, cues.STRAY_MARKER]] = (
                80,
                0.1,
                1,
            )
            cue_counts[inside, cues.OTHER_SPEAKER :] = 1, 70, 3, 6, 20
        cue_counts[user, cues.FIRST_SPEAKER] = cue_counts[
            assistant, cues.SECOND_SPEAKER
        ] = 20
        for emission_counts in other_emissions:
            emission_counts[:] = 5
        return cls(counts)

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> Self:
        """Fit the model on the ``turns`` column, an array of ``role`` and raw ``text`` structs.

        Joining the texts with newlines, markers included, must reproduce the transcript.
        Conversations containing a role outside ``ROLES`` are skipped.
        """
        counts = cls.untrained().counts
        stats_df = labelled_df.select("turns").mapInArrow(
            _count_line_statistics, "cell bigint, n bigint"
        )
        for flat_idx, n in stats_df.groupBy("cell").agg(F.sum("n")).collect():
            counts.flat[flat_idx] += n
        return cls(counts)


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse ``transcript`` and add or replace the ``messages`` and rendered ``chat`` columns.

    Each message has a ``role`` and ``content``, with the speaker marker and surrounding whitespace
    stripped. A null or blank transcript has no messages. ChatML delimiters in the content are
    escaped with a space when rendering, to prevent turn injection.
    """
    with np.errstate(divide="ignore"):
        sections = np.split(model.counts, _SECTION_OFFSETS[1:-1], axis=1)
        log_probs = np.hstack(
            [np.log(counts / counts.sum(axis=1)[:, None]) for counts in sections]
        )

    @F.arrow_udf("array<struct<role: string, content: string>>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_messages(text.as_py(), log_probs) for text in texts],
            pa.list_(_MESSAGE_TYPE),
        )

    def render(message):
        content = F.replace(message.content, F.lit("<|im_"), F.lit("< |im_"))
        return F.format_string(f"{TURN_START}%s\n%s{TURN_END}\n", message.role, content)

    parsed_df = transcripts.withColumn(
        "messages", parse(F.make_valid_utf8("transcript"))
    )
    return parsed_df.withColumn(
        "chat", F.array_join(F.transform("messages", render), "")
    )


def viterbi(log_transitions: np.ndarray, log_emissions: np.ndarray) -> np.ndarray:
    """Return the most likely state sequence, with one state per row of ``log_emissions``.

    The last row of ``log_transitions`` holds the initial state log probabilities.
    """
    best_scores = log_transitions[-1] + log_emissions[0]
    backpointers = []
    for emission in log_emissions[1:]:
        path_scores = best_scores[:, None] + log_transitions[:-1]
        backpointers.append(path_scores.argmax(axis=0))
        best_scores = path_scores.max(axis=0) + emission
    states = [best_scores.argmax()]
    for prev_states in reversed(backpointers):
        states.append(prev_states[states[-1]])
    return np.array(states[::-1])


def _parse_messages(
    transcript: str | None, log_probs: np.ndarray
) -> list[tuple[str, str]]:
    if not transcript or transcript.isspace():
        return []
    lines = TranscriptLines.of(transcript.lstrip())
    emissions = (
        log_probs[:N_STATES, lines.features + _SECTION_OFFSETS[1:-1]].sum(axis=2).T
    )
    states = viterbi(log_probs[:, :N_STATES], emissions)
    messages = []
    for start, stop in pairwise([*np.flatnonzero(states % 2 == 0), len(states)]):
        content = "\n".join(lines.texts[start:stop])[lines.marker_lengths[start] :]
        messages.append((ROLES[states[start] // 2], content.strip()))
    return messages


def _count_line_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((N_STATES + 1, _SECTION_OFFSETS[-1]), dtype=np.int64)
    for turns in (turns.as_py() for batch in batches for turns in batch["turns"]):
        if not turns or not all(turn and turn["role"] in ROLES for turn in turns):
            continue
        states = [
            2 * ROLES.index(turn["role"]) + (line_idx > 0)
            for turn in turns
            for line_idx in range(len(split_lines(turn["text"])))
        ]
        features = TranscriptLines.of(
            "\n".join(turn["text"] or "" for turn in turns)
        ).features
        np.add.at(counts, ([_START_STATE, *states[:-1]], states), 1)
        np.add.at(
            counts, (np.array(states)[:, None], features + _SECTION_OFFSETS[1:-1]), 1
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})
