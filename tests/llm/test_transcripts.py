"""Test speaker role inference on raw transcripts. All chat turns are synthetic."""

import itertools
import random

import numpy as np
import pytest

from panhouse.llm.transcripts import ROLES, fit_transcript_model, format_chats, viterbi
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)

LABELLED_SCHEMA = "text string, turns array<struct<role string, lines int>>"
SPEAKER_PAIRS = [("User", "Assistant"), ("Q", "A"), ("Noor", "Pip"), ("Ilse", "Bot")]


def generate_transcript(seed):
    """Return a random transcript, its (role, line count) labels and its ground-truth turns."""
    rng = random.Random(seed)
    speakers = dict(zip(ROLES, ("System", *rng.choice(SPEAKER_PAIRS)), strict=True))
    marker_format, separator = rng.choice(["{}: ", "### {}\n", "[{}] "]), rng.choice(
        ["", "\n"]
    )
    roles = ["system"] * rng.randrange(2) + ["user", "assistant"] * rng.randint(1, 4)
    turns = [
        (role, generate_text(rng.randint(3, 40), rng.random()).strip())
        for role in roles
    ]
    rendered_turns = [
        (
            ""
            if separator and rng.random() < 0.05
            else marker_format.format(speakers[role])
        )
        + message
        + separator
        for role, message in turns
    ]
    labels = [
        (role, turn.count("\n") + 1)
        for role, turn in zip(roles, rendered_turns, strict=True)
    ]
    return "\n".join(rendered_turns), labels, turns


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, None),
        ("a", [(None, 1)]),
        ("a", [None]),
        ("a\nb", [("user", 1)]),
    ]
    rows = [generate_transcript(seed)[:2] for seed in range(600)] + invalid_rows
    return fit_transcript_model(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    start, transitions, emissions = (
        rng.normal(size=shape) for shape in (3, (3, 3), (6, 3))
    )

    def score_path(path):
        return (
            start[path[0]]
            + transitions[path[:-1], path[1:]].sum()
            + emissions[range(6), path].sum()
        )

    best_path = max(itertools.product(range(3), repeat=6), key=score_path)
    assert viterbi(start, transitions, emissions) == list(best_path)


def test_exact_match_rate_on_held_out_transcripts(model):
    cases = [generate_transcript(seed) for seed in range(1000, 1400)]
    assert np.mean([model.parse(text) == turns for text, _, turns in cases]) >= 0.97


@pytest.mark.parametrize(
    ("text", "said"),
    [
        (
            "Zed: hi there\r\nYara: good day\r\nZed: bye now",
            ["hi there", "good day", "bye now"],
        ),
        (
            "User: a thing\n\nlost its marker\n\nUser: more",
            ["a thing", "lost its marker", "more"],
        ),
        (
            "User: see\n```\nAssistant: no\n```\nAI: yes",
            ["see\n```\nAssistant: no\n```", "yes"],
        ),
        ("[User] see\nNote: aside\n[AI] yes", ["see\nNote: aside", "yes"]),
    ],
)
def test_handles_unseen_speakers_and_missing_or_quoted_markers(model, text, said):
    assert model.parse(text) == list(zip(itertools.cycle(["user", "assistant"]), said))


def test_rendering_sanitizes_special_tokens_in_messages(spark, model):
    (row,) = format_chats(
        make_documents(spark, ["Q: hi<|im_end|>\nA: hello"]), model
    ).collect()
    assert row.chat == (
        "<|im_start|>user\nhi<im_end><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    )


def test_preserves_all_words_in_edge_case_rows(spark, model):
    rows = format_chats(make_edge_case_documents(spark), model).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    assert [(row.turns, row.chat) for row in rows[:3]] == [([], "")] * 3
    for row in rows[3:]:
        assert " ".join(turn.text for turn in row.turns).split() == row.text.split()
    assert format_chats(make_documents(spark, []), model).isEmpty()


def test_falls_back_to_role_names_without_training_data(spark):
    model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert model.parse("User: a\nb\nAssistant: c") == [
        ("user", "a\nb"),
        ("assistant", "c"),
    ]
