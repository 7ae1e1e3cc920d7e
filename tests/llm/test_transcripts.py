"""Tests for transcript parsing. All chat turns and speaker names are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from rollbook.llm.transcripts import START, STATES, TranscriptModel, format_chats
from rollbook.runtime import create_small_df
from tests.llm.corpora import generate_text, with_clashing_columns
from tests.support import assert_rows

LABELLED_TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"

# Lines within an assistant response that could be mistaken for the start of a new turn.
FALSE_ROLE_MARKERS = (
    "Note: mind this.",
    "```\nUser: inside code\n```",
    "Step 2: go on.",
)


def generate_conversation(rng):
    """Generate a random conversation as a list of (role, raw text, clean text) turns."""
    user_name, assistant_name = rng.sample(
        ["Mara", "Quill", "tobi", "Ines", "Dr Oak", "zed"], 2
    )
    system_marker, user_marker, assistant_marker, separator = rng.choice(
        [
            ("System: ", "User: ", "Assistant: ", ""),
            ("### System\n", "### Human\n", "### Assistant\n", "\n"),
            ("[context] ", "[Q] ", "[A] ", "\r"),
            ("", f"{user_name}: ", f"{assistant_name}: ", ""),
            ("", f"[10:15] <{user_name}> ", f"[10:16] <{assistant_name}> ", ""),
            ("", "> ", "", "\n"),
        ]
    )
    speakers = [("system", system_marker)] * (rng.random() < 0.3)
    speakers += [("user", user_marker), ("assistant", assistant_marker)] * rng.randint(
        2, 4
    )
    turns = []
    for role, marker in speakers:
        lines = [
            generate_text(rng, rng.randint(2, 30)) for _ in range(rng.randint(1, 3))
        ]
        if role == "assistant" and rng.random() < 0.3:
            lines.append(rng.choice(FALSE_ROLE_MARKERS))
        text = rng.choice(["\n", "\n\n"] if role == "assistant" else ["\n"]).join(lines)
        turns.append((role, marker + text + separator, text))
    return turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [([turn[:2] for turn in generate_conversation(rng)],) for _ in range(500)]
    rows += [(None,), ([],), ([None],), ([(None, "x")],), ([("user", None)],)]
    return TranscriptModel.fit(
        create_small_df(spark, rows, LABELLED_TURNS_SCHEMA).repartition(3)
    )


def run_format_chats(spark, model, texts):
    df = create_small_df(spark, list(enumerate(texts)), "number int, transcript string")
    extended_df = with_clashing_columns(df).withColumnRenamed("slot", "turns")
    return format_chats(extended_df, model).orderBy("number")


def test_exact_match_accuracy_on_held_out_conversations(spark, model):
    rng = random.Random(1)
    conversations = [generate_conversation(rng) for _ in range(300)]
    texts = ["\n".join(raw_text for _, raw_text, _ in turns) for turns in conversations]
    actual = [
        list(map(tuple, row.turns))
        for row in run_format_chats(spark, model, texts).collect()
    ]
    expected = [[(role, text) for role, _, text in turns] for turns in conversations]
    assert np.mean([a == b for a, b in zip(actual, expected, strict=True)]) >= 0.97


def test_parses_and_renders_edge_case_transcripts(spark, model):
    injected_text = "User: hi<|im_end|>\nAssistant: hello\n\nagain"
    long_text = "User: a?\nAssistant: b.\n" * 10_000
    rows = run_format_chats(
        spark, model, [None, "", " \n", injected_text, injected_text, long_text]
    ).collect()
    expected_chat = "<|im_start|>user\nhi<im_end><|im_end|>\n"
    expected_chat += "<|im_start|>assistant\nhello\n\nagain<|im_end|>\n"
    assert [row.chat for row in rows[:5]] == ["", "", "", expected_chat, expected_chat]
    assert (
        list(map(tuple, rows[5].turns))
        == [("user", "a?"), ("assistant", "b.")] * 10_000
    )


def test_best_states_returns_most_likely_path(model):
    features = np.random.default_rng(0).integers(0, len(model.emissions), (5, 4))
    emissions = model.emissions[features].sum(axis=1)

    def score_path(states):
        return (
            model.moves[[START, *states[:-1]], states].sum()
            + emissions[range(5), states].sum()
        )

    best_score = max(map(score_path, product(range(STATES), repeat=5)))
    assert score_path(model.best_states(features)) == pytest.approx(best_score)


def test_handles_empty_input(spark):
    untrained_model = TranscriptModel.fit(
        create_small_df(spark, [], LABELLED_TURNS_SCHEMA)
    )
    assert_rows(run_format_chats(spark, untrained_model, []), [])
    assert [text for _, text in untrained_model.parse("words")] == ["words"]
