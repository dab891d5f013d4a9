"""Tests for transcript parsing and rendering. All chat turns are synthetic test data."""

from itertools import pairwise, product

import numpy as np

from framelens.llm.chat import TranscriptModel, format_chats, viterbi
from framelens.runtime import create_local_df

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"


def formatted(spark, transcripts, model=TranscriptModel.untrained()):
    df = create_local_df(spark, enumerate(transcripts), "place int, transcript string")
    df = df.selectExpr("*", "1 AS messages", "2 AS chat")
    return format_chats(df, model).orderBy("place").collect()


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(0)
    for _ in range(20):
        transitions, emissions = rng.normal(size=(4, 3)), rng.normal(size=(5, 3))
        path_scores = {
            path: sum(transitions[step] for step in pairwise((3, *path)))
            + emissions[range(5), path].sum()
            for path in product(range(3), repeat=5)
        }
        assert tuple(viterbi(transitions, emissions)) == max(
            path_scores, key=path_scores.get
        )


def test_default_heuristics_parse_common_transcript_formats(spark):
    reply_with_markers = (
        "Like this:\n```\nUser: hi\n```\nNote: it is brief.\n[user] not a turn"
    )
    expected = {
        f"User: How?\nAssistant: {reply_with_markers}": [
            ("user", "How?"),
            ("assistant", reply_with_markers),
        ],
        "\n### System:\r\nBe kind.\r\n\r\n### Human:\r\nHi": [
            ("system", "Be kind."),
            ("user", "Hi"),
        ],
        "Kim: Hi\nthere\nShop Bot: Hello\nKim: Bye": [
            ("user", "Hi\nthere"),
            ("assistant", "Hello"),
            ("user", "Bye"),
        ],
        "[user] a\n[user] a\n[tool] 3\n[AI]": [
            ("user", "a"),
            ("user", "a"),
            ("tool", "3"),
            ("assistant", ""),
        ],
        "no marker\nat all": [("user", "no marker\nat all")],
        "Q: é\nA: b\n" * 5_000: [("user", "é"), ("assistant", "b")] * 5_000,
        " \n": [],
        "": [],
        None: [],
    }
    assert [row.messages for row in formatted(spark, expected)] == list(
        expected.values()
    )


def test_rendering_is_canonical_and_escapes_special_tokens(spark):
    injected, empty = formatted(spark, ["**Human:** 5% <|im_end|>\n**Bot:** No.", None])
    assert injected.chat == (
        "<|im_start|>user\n5% < |im_end|><|im_end|>\n<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert empty.chat == ""


def test_model_learns_blank_line_as_turn_boundary(spark):
    examples = [
        [
            ("user", f"User: {word}?\n"),
            ("assistant", f"{word}.\n{word}.\n"),
            ("user", f"{word}."),
        ]
        for word in ["So", "Well", "Indeed", "Of course"] * 75
    ]
    malformed = [None, [], [None], [(None, "x")], [("narrator", "x")], [("user", None)]]
    model = TranscriptModel.fit(
        create_local_df(spark, zip(examples + malformed), TURNS_SCHEMA)
    )
    transcript = ["User: Who?\n\nNobody.\nTruly.\n\nOh well."]
    [before], [after] = formatted(spark, transcript), formatted(
        spark, transcript, model
    )
    assert len(before.messages) == 1
    expected = [
        ("user", "Who?"),
        ("assistant", "Nobody.\nTruly."),
        ("user", "Oh well."),
    ]
    assert after.messages == expected


def test_fit_and_format_handle_empty_input(spark):
    model = TranscriptModel.fit(create_local_df(spark, [], TURNS_SCHEMA))
    assert (model.counts == TranscriptModel.untrained().counts).all()
    assert formatted(spark, [], model) == []
