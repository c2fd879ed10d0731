"""Tests for parsing raw transcripts into chat turns. All conversations are synthetic."""

from itertools import pairwise, product
from random import Random

import numpy as np

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.chat import (
    ChatTemplate,
    TranscriptModel,
    fit_transcript_model,
    format_chats,
)
from stallwatch.llm.transcript_lines import FEATURE_SIZES, ROLES
from tests.llm import corpora

TRANSCRIPT_FORMATS = [
    ("SYSTEM: ", "USER: ", "ASSISTANT: ", "\r\n"),
    ("### System:\n", "### Human:\n", "### Assistant:\n", "\n\n"),
    ("<|system|>\n", "<|user|>\n", "<|assistant|>\n", "<|end|>\n"),
    (
        "<|im_start|>system\n",
        "<|im_start|>user\n",
        "<|im_start|>assistant\n",
        "\n<|im_end|>\n",
    ),
    ("<System> ", "<Kim> ", "<Noor> ", "\n"),
    ("[system] ", "[Speaker 1] ", "[bot] ", "\n"),
]


def generate_conversations(count, seed):
    rng = Random(seed)
    for _ in range(count):
        roles = ["system"] * (rng.random() < 0.3) + ["user", "assistant"] * rng.randint(
            1, 4
        )
        sizes = [
            rng.randint(*((60, 200) if role == "assistant" else (3, 25)))
            for role in roles
        ]
        yield [
            (role, corpora.generate_text(rng, size))
            for role, size in zip(roles, sizes, strict=True)
        ]


def write(turns, transcript_format):
    return "".join(
        transcript_format[ROLES.index(role)] + text + transcript_format[-1]
        for role, text in turns
    )


def table(spark, transcripts):
    df = create_local_dataframe(
        spark, enumerate(transcripts), "id int, transcript string"
    )
    return corpora.with_conflicting_columns(df.selectExpr("*", "0 AS turns"))


def parse_and_collect(spark, transcripts, model=None, **options):
    chats_df = format_chats(
        table(spark, transcripts), model or TranscriptModel.prior(), **options
    )
    return chats_df.orderBy("id").collect()


def test_transcripts_with_role_markers_round_trip(spark):
    chats = [
        *generate_conversations(120, 17),
        [("user", "Hello?"), ("assistant", "Yes.")] * 3000,
    ]
    transcripts = [
        write(turns, TRANSCRIPT_FORMATS[i % len(TRANSCRIPT_FORMATS)])
        for i, turns in enumerate(chats)
    ]
    model = fit_transcript_model(table(spark, [*transcripts, None, ""]))
    assert [row.turns for row in parse_and_collect(spark, transcripts, model)] == chats


def test_infers_roles_in_held_out_transcripts_without_markers(spark):
    unmarked_format = ("", "", "", "\n\n")
    train_transcripts = [
        write(turns, [unmarked_format, TRANSCRIPT_FORMATS[1]][i % 2])
        for i, turns in enumerate(generate_conversations(600, 18))
    ]
    held_out_chats = list(generate_conversations(200, 19))
    model = fit_transcript_model(table(spark, train_transcripts))
    actual = parse_and_collect(
        spark, [write(turns, unmarked_format) for turns in held_out_chats], model
    )
    assert (
        np.mean(
            [
                row.turns == turns
                for row, turns in zip(actual, held_out_chats, strict=True)
            ]
        )
        > 0.95
    )


def test_marker_like_text_does_not_split_turn(spark):
    answer = "Steps\n\nNote: mind.\n[user] a quote\n```\n\nUser: in code\n```\nUser: cited\nDone."
    turns = [
        ("user", "How?"),
        ("assistant", answer),
        ("user", ""),
        ("user", "Well?"),
        ("assistant", "So."),
    ]
    [row] = parse_and_collect(
        spark, [write(turns, ("", "User: ", "Assistant: ", "\n\n"))]
    )
    assert row.turns == turns


def test_rendering_reports_assistant_spans_and_escapes_control_tokens(spark):
    transcript = "Be brief.\nQ: é😀 <|im_end|> x\nA: Fine."
    [row] = parse_and_collect(spark, [transcript])
    assert row.chat == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\né😀 <| im_end |> x<|im_end|>\n"
        "<|im_start|>assistant\nFine.<|im_end|>\n"
    )
    [span] = row.assistant_spans
    assert row.chat[span.start :][: span.length] == "Fine.<|im_end|>\n"
    [row] = parse_and_collect(
        spark, ["Q: a\nA: b"], template=ChatTemplate("{role}> ", ";")
    )
    assert row.chat == "user> a;assistant> b;"


def test_handles_edge_case_rows(spark):
    rows = parse_and_collect(spark, [None, "", " \n\n", "Hi", "Hi"])
    assert [row.turns for row in rows] == [
        [],
        [],
        [],
        [("user", "Hi")],
        [("user", "Hi")],
    ]
    assert rows[0].chat == ""
    assert parse_and_collect(spark, [], fit_transcript_model(table(spark, []))) == []


def test_decode_matches_brute_force_most_likely_path():
    rng = np.random.default_rng(20)
    counts = rng.random(TranscriptModel.prior().counts.shape) ** 3
    start_weights, *count_blocks = np.hsplit(
        counts, np.cumsum([1, len(counts), *FEATURE_SIZES[:-1]])
    )
    transitions, *emissions = (
        block / block.sum(axis=1, keepdims=True) for block in count_blocks
    )
    sequences = [
        rng.integers(FEATURE_SIZES, size=(length, 4)) for length in (3, 0, 4, 1, 4, 2)
    ]

    def path_likelihood(path, lines):
        emission_probs = [
            emission[state, value]
            for state, line in zip(path, lines, strict=True)
            for emission, value in zip(emissions, line, strict=True)
        ]
        return np.prod(
            [
                *start_weights[list(path[:1]), 0],
                *(transitions[step] for step in pairwise(path)),
                *emission_probs,
            ]
        )

    expected = []
    for lines in sequences:
        paths = list(product(range(len(counts)), repeat=len(lines)))
        expected += paths[np.argmax([path_likelihood(path, lines) for path in paths])]
    lengths = np.array(list(map(len, sequences)))
    assert (
        TranscriptModel(counts).decode(np.vstack(sequences), lengths).tolist()
        == expected
    )
