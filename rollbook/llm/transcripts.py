"""Parse raw chat transcripts into role-tagged turns and render them as ChatML.

Transcript lines are the observations of a hidden Markov model (HMM). Each hidden state encodes a
role and whether the line starts or continues a turn. Speaker markers are features rather than
hard rules, so the model can ignore "Note:" inside an answer, assign roles to unknown speakers,
and detect unmarked turns.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import column
from rollbook.llm.tasks import with_library_shipped

ROLES = ("system", "user", "assistant")

# State 2r starts a turn of role r, and state 2r + 1 continues it. START is the initial state.
STATES = START = 2 * len(ROLES)

# Common speaker names for each role, in ROLES order.
SPEAKER_NAMES = (
    ("system", "context", "developer"),
    (
        "user",
        "human",
        "you",
        "me",
        "q",
        "question",
        "prompt",
        "instruction",
        "customer",
    ),
    ("assistant", "ai", "bot", "model", "a", "answer", "response", "agent"),
)

# An optional timestamp followed by [Name], <Name>, **Name:**, ### Name, Name: or a ">" prompt.
SPEAKER_NAME_PATTERN = r"[^\W\d_][\w.'-]{0,23}(?: \w{1,24})?"
SPEAKER_MARKER = re.compile(
    r"\s{0,3}(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    rf"(?:\[({SPEAKER_NAME_PATTERN})\]:?|<({SPEAKER_NAME_PATTERN})>|\*\*({SPEAKER_NAME_PATTERN})(?::\*\*|\*\*:)|#{{1,6}} ({SPEAKER_NAME_PATTERN})(?::|$)"
    rf"|({SPEAKER_NAME_PATTERN}):|(>)>{{0,2}})(?:\s|$)"
)
CODE_FENCE = "```"

# Marker kinds: no marker, inside a code fence, a prompt sign, a known name (one kind per role), or
# the transcript's first, second or any later unknown name.
UNMARKED, FENCED, PROMPT_SIGN, KNOWN_NAME = range(4)
UNKNOWN_NAME = KNOWN_NAME + len(ROLES)
MARKER_KINDS = UNKNOWN_NAME + 3

# Cardinality of each feature: marker kind crossed with the preceding context (start, blank line,
# text), how typical the marker is of its transcript, line length bucket, and last character.
FEATURE_CARDINALITIES = (3 * MARKER_KINDS, 5, 8, 4)
FEATURE_OFFSETS = np.cumsum([0, *FEATURE_CARDINALITIES])

TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])


@dataclass(frozen=True)
class TranscriptModel:
    """An HMM that segments a transcript into turns.

    `moves[state or START, next state]` holds the transition log probabilities, and
    `emissions[feature value, state]` holds the emission log probabilities.
    """

    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, turns_column: str = "turns", smoothing: float = 0.1
    ) -> "TranscriptModel":
        """Fit the model from smoothed transition and emission counts in labelled transcripts.

        Each transcript is a list of (role, raw text including any marker). Transcripts that are
        null or have a role outside ROLES are skipped. Without training data, all distributions
        are uniform.
        """
        pairs = F.transform(
            column(turns_column), lambda turn: F.array(turn["role"], turn["text"])
        )
        train_df = with_library_shipped(labelled_df).select(pairs.alias("turns"))
        partition_counts_df = train_df.mapInArrow(
            _count_transitions_and_emissions, "cell bigint, n bigint"
        )
        counts = np.full((START + 1 + FEATURE_OFFSETS[-1], STATES), smoothing)
        for flat_index, total in partition_counts_df.groupBy("cell").sum("n").collect():
            counts.flat[flat_index] += total

        transitions, emissions = np.split(counts, [START + 1])
        from_state, to_state = np.indices(transitions.shape)
        valid_mask = (to_state % 2 == 0) | (from_state // 2 == to_state // 2)
        transitions = transitions / (transitions * valid_mask).sum(
            axis=1, keepdims=True
        )
        totals = np.add.reduceat(emissions, FEATURE_OFFSETS[:-1]).repeat(
            FEATURE_CARDINALITIES, axis=0
        )
        return cls(
            np.where(valid_mask, np.log(transitions), -np.inf),
            np.log(emissions / totals),
        )

    def best_states(self, features: np.ndarray) -> list[int]:
        """Return the most likely state sequence by Viterbi decoding. Ties go to lower states."""
        emission_scores = self.emissions[features].sum(axis=1)
        backpointers = np.zeros(emission_scores.shape, np.int8)
        scores = self.moves[START] + emission_scores[0]
        for step in range(1, len(emission_scores)):
            path_scores = scores[:, None] + self.moves[:START]
            backpointers[step], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emission_scores[step],
            )
        states = [int(scores.argmax())]
        for prev_states in backpointers[:0:-1].tolist():
            states.append(prev_states[states[-1]])
        return states[::-1]

    def parse(self, transcript: str) -> list[tuple[str, str]]:
        """Return (role, text) for each turn, stripped of its marker and surrounding whitespace."""
        lines = _split_lines(transcript)
        nonblank_indices, features, marker_ends = _extract_features(lines)
        if not nonblank_indices:
            return []
        tagged_lines = zip(
            nonblank_indices, self.best_states(features), marker_ends, strict=True
        )
        turn_starts = [
            tagged_line for tagged_line in tagged_lines if tagged_line[1] % 2 == 0
        ]
        turn_ends = [start for start, _, _ in turn_starts[1:]] + [len(lines)]
        return [
            (ROLES[state // 2], "\n".join(lines[start:end])[marker_end:].strip())
            for (start, state, marker_end), end in zip(
                turn_starts, turn_ends, strict=True
            )
        ]


def format_chats(
    transcripts_df: DataFrame, model: TranscriptModel, text_column: str = "transcript"
) -> DataFrame:
    """Add `turns`, the parsed list of (role, text), and `chat`, its ChatML rendering.

    A null or blank transcript yields no turns and an empty chat. Transcripts are never truncated;
    only markers and whitespace are removed. Each input row produces exactly one output row,
    including duplicates and regardless of its other columns, so empty input yields empty output.
    Existing `turns` and `chat` columns are overwritten. Does not shuffle.
    """

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.parse(text.as_py() or "") for text in texts], pa.list_(TURN_TYPE)
        )

    turns = parse_turns(column(text_column).cast("string"))
    parsed_df = with_library_shipped(transcripts_df).withColumn("turns", turns)
    return parsed_df.withColumn("chat", render_chatml(F.col("turns")))


def render_chatml(turns: Column) -> Column:
    """Render turns as ChatML.

    Pipes are stripped from any control tokens in the text to prevent turn injection.
    """

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return F.format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return F.array_join(F.transform(turns, render_turn), "")


def _split_lines(text: str) -> list[str]:
    return re.split(r"\r?\n", text)


def _extract_features(lines: list[str]) -> tuple[list[int], np.ndarray, list[int]]:
    """Return the indices, features and marker end offsets of the non-blank lines."""
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
    fence_counts = np.cumsum(
        [lines[i].count(CODE_FENCE) for i in nonblank_indices], dtype=int
    )
    # An unclosed fence does not start a code block.
    code_mask = [
        False,
        *((fence_counts % 2 == 1) & (fence_counts < fence_counts.max(initial=0))),
    ][: len(nonblank_indices)]
    markers = [
        None if in_code else SPEAKER_MARKER.match(lines[i])
        for i, in_code in zip(nonblank_indices, code_mask, strict=True)
    ]
    name_counts = Counter(
        marker[marker.lastindex].lower() for marker in markers if marker
    )
    first_marker_style = next((marker.lastindex for marker in markers if marker), None)

    kind_by_name = {">": PROMPT_SIGN}
    kind_by_name |= {
        name: KNOWN_NAME + role
        for role, aliases in enumerate(SPEAKER_NAMES)
        for name in aliases
    }
    unknown_names = [name for name in name_counts if name not in kind_by_name]
    kind_by_name |= {
        name: UNKNOWN_NAME + min(i, 2) for i, name in enumerate(unknown_names)
    }

    features = []
    for i, in_code, marker in zip(nonblank_indices, code_mask, markers, strict=True):
        line, kind, typicality = lines[i].rstrip(), FENCED if in_code else UNMARKED, 0
        if marker:
            name = marker[marker.lastindex].lower()
            kind = kind_by_name[name]
            typicality = (
                1
                + (name_counts[name] > 1)
                + 2 * (marker.lastindex == first_marker_style)
            )
        prev_line_kind = (
            0 if i == nonblank_indices[0] else 1 + bool(lines[i - 1].strip())
        )
        length_bucket = min((len(line) // 8).bit_length(), 7)
        features.append(
            (
                prev_line_kind * MARKER_KINDS + kind,
                typicality,
                length_bucket,
                ".?:".find(line[-1]) + 1,
            )
        )
    observations = (
        np.array(features, int).reshape(-1, len(FEATURE_CARDINALITIES))
        + FEATURE_OFFSETS[:-1]
    )
    return (
        nonblank_indices,
        observations,
        [marker.end() if marker else 0 for marker in markers],
    )


def _count_transitions_and_emissions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero transition and emission counts as (flat matrix index, count)."""
    counts = np.zeros((START + 1 + FEATURE_OFFSETS[-1], STATES), np.int64)
    for turns in (transcript.as_py() for batch in batches for transcript in batch[0]):
        if not turns or any(role not in ROLES for role, _ in turns):
            continue
        lines, states = [], []
        for role, text in turns:
            turn_lines = _split_lines(text or "")
            nonblank_count = sum(bool(line.strip()) for line in turn_lines)
            lines += turn_lines
            states += [2 * ROLES.index(role) + (i > 0) for i in range(nonblank_count)]
        if states:
            np.add.at(counts, ([START, *states[:-1]], states), 1)
            np.add.at(counts, (START + 1 + _extract_features(lines)[1].T, states), 1)
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})
