"""Extract per-line speaker features from raw chat transcripts. Runs on the executors."""

import re
from collections import Counter
from dataclasses import dataclass
from typing import Self

import numpy as np

# Common aliases for each role.
ROLE_NAMES = {
    "system": "system instructions developer",
    "user": "user human customer client q question prompt",
    "assistant": "assistant ai bot agent model a answer response",
    "tool": "tool function observation",
}
ROLES = tuple(ROLE_NAMES)

# Supported styles of speaker marker at the start of a line, with one capture group per style.
_NAME_PATTERN = r"([^\W\d_]\w{0,19}(?: \w{1,19})?)"
_ROLE_MARKER = re.compile(
    "|".join(
        style.replace("NAME", _NAME_PATTERN) + r"(?: |\Z)"
        for style in (
            r"NAME:",
            r"#{1,4} NAME:",
            r"\*\*NAME:\*\*",
            r"\[NAME\]:?",
            r"<\|NAME\|>",
        )
    )
)

# Cue codes start with the indices of ROLES. The next three identify speakers with no known role.
FIRST_SPEAKER, SECOND_SPEAKER, OTHER_SPEAKER = range(len(ROLES), len(ROLES) + 3)
NO_MARKER, STRAY_MARKER, FENCED, BLANK = range(OTHER_SPEAKER + 1, OTHER_SPEAKER + 5)

# Cardinality of each feature: cue, blank-line context, length bucket and final punctuation.
FEATURE_SIZES = (BLANK + 1, 4, 8, 4)


@dataclass(frozen=True)
class TranscriptLines:
    """The lines of a transcript, each with its marker length and a row of ``features``."""

    texts: list[str]
    marker_lengths: list[int]
    features: np.ndarray

    @classmethod
    def of(cls, transcript: str | None) -> Self:
        """Split a transcript on LF or CRLF and extract line features. Null is treated as empty."""
        lines = split_lines(transcript)
        code_mask = _code_fence_mask(lines)
        markers = [
            None if is_code else _ROLE_MARKER.match(line)
            for line, is_code in zip(lines, code_mask)
        ]
        cues = _classify_markers(markers)
        after_blank = [True, *(not line.strip() for line in lines[:-1])]
        marker_after_blank = [
            blank for blank, cue in zip(after_blank[1:], cues[1:]) if cue < NO_MARKER
        ]
        uses_blank_separators = 2 * sum(marker_after_blank) >= len(marker_after_blank)
        features = [
            (
                FENCED if is_code else cue if line.strip() else BLANK,
                2 * uses_blank_separators + follows_blank,
                min(len(line).bit_length() * 2 // 3, 7),
                1 + ".?:".find(line[-1:] or " "),
            )
            for line, is_code, cue, follows_blank in zip(
                lines, code_mask, cues, after_blank
            )
        ]
        marker_lengths = [marker.end() if marker else 0 for marker in markers]
        return cls(lines, marker_lengths, np.array(features))


def split_lines(text: str | None) -> list[str]:
    """Split text on LF or CRLF. Always returns at least one line."""
    return re.split(r"\r?\n", text or "")


def _code_fence_mask(lines: list[str]) -> list[bool]:
    """Flag lines after an opening code fence through its closing fence. Ignore unclosed fences."""
    mask = [False] * len(lines)
    fence_idx = [i for i, line in enumerate(lines) if line.count("```") % 2]
    for opening, closing in zip(fence_idx[::2], fence_idx[1::2]):
        mask[opening + 1 : closing + 1] = [True] * (closing - opening)
    return mask


def _classify_markers(markers: list[re.Match | None]) -> list[int]:
    """Map markers to cue codes, using ``STRAY_MARKER`` for those not in the dominant format."""
    roles = {
        name: i
        for i, aliases in enumerate(ROLE_NAMES.values())
        for name in aliases.split()
    }
    names = [marker and marker[marker.lastindex].lower() for marker in markers]
    formats = [
        marker and (marker.lastindex, name in roles)
        for marker, name in zip(markers, names)
    ]
    # Speakers recur and headings do not, so role aliases and repeated names get a higher weight.
    name_counts = Counter(names)
    format_scores = Counter()
    for name, fmt in zip(names, formats):
        if fmt and roles.get(name) != ROLES.index("system"):
            format_scores[fmt] += 10 if name in roles or name_counts[name] > 1 else 1
    dominant_style, has_role_names = max(
        format_scores, key=format_scores.get, default=(None, True)
    )

    cues, speakers = [], {}
    for name, fmt in zip(names, formats):
        if not fmt:
            cues.append(NO_MARKER)
        elif dominant_style not in (None, fmt[0]) or (
            has_role_names and name not in roles
        ):
            cues.append(STRAY_MARKER)
        elif name in roles:
            cues.append(roles[name])
        else:
            speaker = speakers.setdefault(name, FIRST_SPEAKER + len(speakers))
            cues.append(min(speaker, OTHER_SPEAKER))
    return cues
