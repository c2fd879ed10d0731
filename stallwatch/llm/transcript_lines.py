"""Per-line features of raw chat transcripts: speaker marker, spacing, punctuation and length."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

ROLES = ("system", "user", "assistant")

# Common speaker labels for each role.
_ROLE_ALIASES = {
    "system": ("context", "developer", "sys", "system"),
    "user": (
        "client",
        "customer",
        "human",
        "instruction",
        "prompt",
        "q",
        "question",
        "user",
    ),
    "assistant": (
        "a",
        "agent",
        "ai",
        "answer",
        "assistant",
        "bot",
        "model",
        "response",
    ),
}
# Line prefixes that look like speaker labels but do not identify a speaker.
_NON_SPEAKER_LABELS = frozenset(
    "edit example hint note ps source step summary tip update warning".split()
)
_ALIAS_TO_ROLE = {
    alias: role for role, aliases in _ROLE_ALIASES.items() for alias in aliases
}

_LABEL_PATTERN = r"[^\W\d_][\w.-]{0,23}(?:\ \w{1,16})?"
# Supported speaker marker formats. The name of the matching group is the marker's style.
_MARKER_PATTERN = re.compile(
    rf"""[ \t]*+(?: <\|im_start\|>(?P<chatml>\w+)
                 | <\|start_header_id\|>(?P<header>\w+)<\|end_header_id\|>
                 | <\|(?!im_end|end|eot)(?P<token>\w+)\|>
                 | <(?P<angle>{_LABEL_PATTERN})>
                 | \[(?P<bracket>{_LABEL_PATTERN})\]:?
                 | \#{{1,4}}\ ?(?P<heading>{_LABEL_PATTERN})(?::|(?=\s*$))
                 | \*\*(?P<bold>{_LABEL_PATTERN})(?::\*\*|\*\*:)
                 | (?P<colon>{_LABEL_PATTERN}):(?=\s|$) )""",
    re.VERBOSE,
)
_MAX_LENGTH_BUCKET = 13


class Marker(IntEnum):
    """The type of speaker marker that starts a line, in the context of the whole transcript."""

    SYSTEM = 0
    USER = 1
    ASSISTANT = 2
    FIRST_NAME = 3
    SECOND_NAME = 4
    ONLY_NAME = 5
    STRAY = 6
    NONE = 7
    # The first line of a paragraph in a transcript that has no markers.
    PARAGRAPH = 8


class Spacing(IntEnum):
    """Whether a line follows a blank line, and whether the transcript's turns usually do."""

    SPACED_AS_TURNS_ARE = 0
    TIGHT_UNLIKE_TURNS = 1
    SPACED_UNLIKE_TURNS = 2
    TIGHT_AS_TURNS_ARE = 3


_END_PUNCTUATION = "?.:!"
# Cardinality of each line feature: marker, spacing, last character, and the log-scale length
# bucket of the passage that the line starts.
FEATURE_SIZES = (
    len(Marker),
    len(Spacing),
    len(_END_PUNCTUATION) + 1,
    _MAX_LENGTH_BUCKET + 1,
)


class Line(NamedTuple):
    """A non-blank line, with the offsets of its start, its body (after any marker) and its end."""

    start: int
    body: int
    end: int
    spaced: bool
    style: str | None
    label: str | None


def split_lines(transcript: str) -> list[Line]:
    """Parse the non-blank lines of ``transcript``, ignoring markers inside code fences."""
    lines = []
    start = 0
    follows_blank = True
    in_fence = False
    raw_lines = transcript.split("\n")
    remaining_fences = sum(raw_line.startswith("```") for raw_line in raw_lines)
    for raw_line in raw_lines:
        if content := raw_line.rstrip():
            match = None if in_fence else _MARKER_PATTERN.match(content)
            style = match and match.lastgroup
            body_start = start + (match.end() if match else 0)
            label = match and match[style].lower()
            lines.append(
                Line(
                    start,
                    body_start,
                    start + len(content),
                    follows_blank and not in_fence,
                    style,
                    label,
                )
            )
        if raw_line.startswith("```"):
            remaining_fences -= 1
            in_fence = not in_fence and remaining_fences > 0
        start = start + len(raw_line) + 1
        follows_blank = not content
    return lines


def observe(transcript: str, lines: Sequence[Line]) -> list[tuple[int, int, int, int]]:
    """Extract a feature tuple for each of the ``lines`` of ``transcript``."""
    markers = _classify_markers(lines)
    blank_before_turn = [
        line.spaced
        for line, marker in zip(lines[1:], markers[1:])
        if marker < Marker.STRAY
    ]
    is_single_spaced = 2 * sum(blank_before_turn) < len(blank_before_turn)

    features, passage_end = [], len(transcript)
    for line, marker in zip(reversed(lines), reversed(markers), strict=True):
        length_bucket = 0
        if line.spaced or marker < Marker.STRAY:
            length_bucket = min(
                _MAX_LENGTH_BUCKET, (passage_end - line.body).bit_length()
            )
            passage_end = line.start
        spacing = 2 * is_single_spaced + (not line.spaced)
        features.append(
            (
                marker,
                spacing,
                _END_PUNCTUATION.find(transcript[line.end - 1]) + 1,
                length_bucket,
            )
        )
    return features[::-1]


def _classify_markers(lines: Sequence[Line]) -> list[Marker]:
    """Classify each line, assuming one marker style and two speakers; other labels are STRAY."""
    labeled_lines = [
        line
        for line in lines
        if line.label and line.label.split()[0] not in _NON_SPEAKER_LABELS
    ]
    starts_with_label = bool(labeled_lines) and labeled_lines[0] is lines[0]
    reference_lines = (
        labeled_lines[:1]
        if starts_with_label
        else [x for x in labeled_lines if x.label in _ALIAS_TO_ROLE]
    )
    if not reference_lines:
        return [Marker.PARAGRAPH if line.spaced else Marker.NONE for line in lines]

    [(style, _)] = Counter(line.style for line in reference_lines).most_common(1)
    label_counts = Counter(line.label for line in labeled_lines if line.style == style)
    label_to_marker = {
        label: Marker[_ALIAS_TO_ROLE[label].upper()]
        for label in label_counts
        if label in _ALIAS_TO_ROLE
    }
    num_missing_roles = len(
        {Marker.USER, Marker.ASSISTANT} - set(label_to_marker.values())
    )
    speaker_names = [
        label for label, _ in label_counts.most_common() if label not in label_to_marker
    ][:num_missing_roles]
    name_markers = (
        [Marker.FIRST_NAME, Marker.SECOND_NAME]
        if num_missing_roles == 2
        else [Marker.ONLY_NAME]
    )
    label_to_marker.update(
        zip(
            (label for label in label_counts if label in speaker_names),
            name_markers,
            strict=False,
        )
    )

    def classify(line: Line) -> Marker:
        if not line.label:
            return Marker.NONE
        return (
            label_to_marker.get(line.label, Marker.STRAY)
            if line.style == style
            else Marker.STRAY
        )

    return list(map(classify, lines))
