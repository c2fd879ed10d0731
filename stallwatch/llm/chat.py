"""Chat formatting: parse raw transcripts into turns and render them with a chat template.

A hidden Markov model (HMM) labels the lines of a transcript. Each of the three roles has a
turn-start state and a continuation state; the observations are each line's speaker marker, spacing
and shape. Viterbi decoding interprets markers in context, so a quoted "User:" need not start a
turn, and roles are inferred even when speakers have only names or no markers at all. The model
starts from a hand-set prior and is fitted to a corpus by unsupervised Viterbi training (Juang and
Rabiner, 1990).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stallwatch.cluster.workspace import materialize
from stallwatch.llm.batches import (
    lengths_to_offsets,
    pack_by_timestep,
    flatten_texts,
    iter_text_chunks,
)
from stallwatch.llm.tables import (
    repartition_if_small,
    sum_counts,
    sanitize_utf8,
    with_struct_fields,
)
from stallwatch.llm.transcript_lines import (
    FEATURE_SIZES,
    ROLES,
    Line,
    Marker,
    observe,
    split_lines,
)

_CHAT_SCHEMA = (
    "turns array<struct<role: string, text: string>>, chat string,"
    " assistant_spans array<struct<start: bigint, length: bigint>>"
)
# States 0 to 2 start a turn for each role; states 3 to 5 continue it.
_NUM_STATES = 2 * len(ROLES)
# The count matrix has one row per state: initial, transition and per-feature emission counts.
_COUNT_COLUMN_OFFSETS = lengths_to_offsets(np.array([1, _NUM_STATES, *FEATURE_SIZES]))
_END_MARKER_PATTERN = re.compile(r"(?:<\|(?:im_end|end|eot_id|endoftext)\|>|</s>)\Z")
_CONTROL_TOKEN_PATTERN = re.compile(r"<\|(\w+)\|>")


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each turn. ``{role}`` in the prefix is replaced with the role."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"


@dataclass(frozen=True)
class TranscriptModel:
    """A hidden Markov model whose probabilities are stored as unnormalised counts."""

    counts: np.ndarray

    @classmethod
    def prior(cls) -> TranscriptModel:
        """Return a generic chat prior, with pseudocounts worth about 1,000 lines per state."""
        initial = [[250], [700], [50], [0], [0], [0]]
        next_turn = [[5, 450, 45], [2, 25, 473], [2, 473, 25]]
        transitions = np.tile(np.hstack([next_turn, 500 * np.eye(len(ROLES))]), (2, 1))
        # Columns follow the order of ``Marker``, ``Spacing`` and sizes from 0 to 8,192 characters.
        markers = [
            [900, 0.01, 0.01, 5, 1, 1, 2, 1, 90],
            [0.01, 700, 0.01, 150, 5, 50, 2, 1, 90],
            [0.01, 0.01, 700, 5, 150, 50, 2, 1, 90],
            *[[0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 30, 950, 15]] * len(ROLES),
        ]
        spacings = [[490, 0.1, 60, 450]] * len(ROLES) + [[60, 440, 60, 440]] * len(
            ROLES
        )
        endings = np.full((_NUM_STATES, FEATURE_SIZES[2]), 200)
        short_sizes = [10, 10, 20, 40, 80, 130, 180, 200, 160, 90, 40, 20, 10, 10]
        long_sizes = [10, 10, 10, 20, 30, 40, 70, 110, 160, 200, 170, 100, 50, 20]
        sizes = [
            short_sizes,
            short_sizes,
            long_sizes,
            *[[870] + [10] * 13] * len(ROLES),
        ]
        return cls(np.hstack([initial, transitions, markers, spacings, endings, sizes]))

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi-decode each line's state for concatenated transcripts of ``lengths`` lines."""
        initial, transitions, *emissions = np.hsplit(
            self.counts, _COUNT_COLUMN_OFFSETS[1:-1]
        )
        (order, _), offsets = pack_by_timestep(lengths)
        scores = sum(
            _counts_to_log_probs(counts).T[values]
            for counts, values in zip(emissions, features[order].T, strict=True)
        )
        scores[: np.count_nonzero(lengths)] += _counts_to_log_probs(initial.T)
        steps = [
            (slice(prev_start, prev_start + stop - start), slice(start, stop))
            for (prev_start, _), (start, stop) in pairwise(pairwise(offsets.tolist()))
        ]
        backpointers = np.zeros(scores.shape, np.int8)
        log_transitions = _counts_to_log_probs(transitions)
        for prev, curr in steps:
            candidate_scores = scores[prev, :, None] + log_transitions
            backpointers[curr] = candidate_scores.argmax(axis=1)
            scores[curr] += candidate_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for prev, curr in reversed(steps):
            states[prev] = backpointers[np.arange(curr.start, curr.stop), states[curr]]
        return states[np.argsort(order)]

    def count_decoded(self, batch: pa.RecordBatch) -> np.ndarray:
        """Count initial states, transitions and emissions along the Viterbi paths of a batch."""
        data, offsets = flatten_texts(batch["observed"])
        features = data.reshape(-1, len(FEATURE_SIZES))
        offsets = offsets // len(FEATURE_SIZES)
        states = self.decode(features, np.diff(offsets))
        is_first = np.isin(np.arange(len(states)), offsets)
        counts = np.zeros(self.counts.shape, np.int64)
        np.add.at(counts, (states[is_first], 0), 1)
        np.add.at(
            counts,
            (
                np.roll(states, 1)[~is_first],
                _COUNT_COLUMN_OFFSETS[1] + states[~is_first],
            ),
            1,
        )
        np.add.at(counts, (states[:, None], _COUNT_COLUMN_OFFSETS[2:-1] + features), 1)
        return counts.ravel()


def fit_transcript_model(
    transcripts: DataFrame, num_iterations: int = 3, text_column: str = "transcript"
) -> TranscriptModel:
    """Fit the model to all of ``transcripts`` by Viterbi training, starting from the prior.

    The text is read only once; each iteration scans materialized features of four bytes per line.
    """

    @arrow_udf("binary")
    def encode_line_features(texts: pa.Array) -> pa.Array:
        observations = (
            observe(text, split_lines(text)) for text in texts.fill_null("").to_pylist()
        )
        return pa.array(
            (
                bytes(value for line in lines for value in line)
                for lines in observations
            ),
            pa.binary(),
        )

    texts_df = repartition_if_small(
        transcripts.select(sanitize_utf8(text_column).alias("text"))
    )
    observations_df = materialize(
        texts_df.select(encode_line_features("text").alias("observed"))
    )
    model = prior = TranscriptModel.prior()
    for _ in range(num_iterations):
        counts = sum_counts(observations_df, model.count_decoded, prior.counts.size)
        model = TranscriptModel(prior.counts + counts.reshape(prior.counts.shape))
    return model


def format_chats(
    transcripts: DataFrame,
    model: TranscriptModel,
    template: ChatTemplate = ChatTemplate(),
    text_column: str = "transcript",
) -> DataFrame:
    """Add each transcript's parsed ``turns``, rendered ``chat`` and ``assistant_spans``.

    A span marks the text to train on: an assistant message and its closing suffix, in zero-based
    code points. Turns are stripped of markers and surrounding whitespace. In ``chat``, control
    tokens within a turn are escaped as ``<| token |>`` so that message text cannot inject a turn.
    A null or blank transcript yields no turns and an empty chat. Ties between roles are broken in
    the order system, user, assistant. Each row is processed in full and independently. Existing
    columns with the same names are replaced.
    """
    result_type = to_arrow_type(StructType.fromDDL(_CHAT_SCHEMA))

    @arrow_udf(_CHAT_SCHEMA)
    def parse_transcripts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parsed = (
                turns
                for chunk in iter_text_chunks(texts)
                for turns in _parse_transcripts(chunk, model)
            )
            yield pa.array(
                (_render_chat(turns, template) for turns in parsed), result_type
            )

    return with_struct_fields(
        repartition_if_small(transcripts),
        parse_transcripts(sanitize_utf8(text_column)),
        _CHAT_SCHEMA,
    )


def _counts_to_log_probs(counts: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(counts / counts.sum(axis=1, keepdims=True))


def _parse_transcripts(
    transcripts: pa.Array, model: TranscriptModel
) -> Iterator[list[dict]]:
    texts = transcripts.fill_null("").to_pylist()
    lines = list(map(split_lines, texts))
    observations = [row for rows in map(observe, texts, lines) for row in rows]
    features = np.array(observations, np.int64).reshape(-1, len(FEATURE_SIZES))
    lengths = np.array(list(map(len, lines)))
    decoded = np.column_stack([model.decode(features, lengths), features[:, 0]])
    return map(_split_turns, texts, lines, np.split(decoded, lengths.cumsum()[:-1]))


def _split_turns(
    transcript: str, lines: Sequence[Line], decoded: np.ndarray
) -> list[dict]:
    """Split a transcript into turns using each line's decoded state and marker type."""
    turns, end = [], len(transcript)
    for line, (state, marker) in zip(
        reversed(lines), reversed(decoded.tolist()), strict=True
    ):
        if state < len(ROLES):
            text = transcript[line.body if marker <= Marker.STRAY else line.start : end]
            turns.append(
                {
                    "role": ROLES[state],
                    "text": _END_MARKER_PATTERN.sub("", text.strip()).rstrip(),
                }
            )
            end = line.start
    return turns[::-1]


def _render_chat(turns: list[dict], template: ChatTemplate) -> dict:
    parts, spans, offset = [], [], 0
    for turn in turns:
        opening = template.opening.format(role=turn["role"])
        body = _CONTROL_TOKEN_PATTERN.sub(r"<| \1 |>", turn["text"]) + template.closing
        if turn["role"] == "assistant":
            spans.append({"start": offset + len(opening), "length": len(body)})
        parts += [opening, body]
        offset += len(opening) + len(body)
    return {"turns": turns, "chat": "".join(parts), "assistant_spans": spans}
