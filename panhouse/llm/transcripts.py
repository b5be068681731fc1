"""Chat formatting: infer speaker roles in raw transcripts and render canonical turns.

A hidden Markov model has two states per role: one for a line that starts a turn and one for a
continuation line. Each line emits its speaker marker and a few layout features. Viterbi decoding
combines these with the transition probabilities, so it handles names instead of roles, missing
markers and quoted markers. Spark aggregates the training counts, and parsing requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_replace,
    transform,
)

from panhouse.llm.batches import map_batches, with_text_columns

# Common speaker aliases for each role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "q", "question", "customer", "you"),
    "assistant": ("assistant", "ai", "a", "answer", "agent", "bot", "model"),
}
ROLES = tuple(SPEAKERS)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPEAKER_NAME = r"([^\W\d_]\w{0,19}(?: [0-9]{1,2})?)"
_TIMESTAMP = r"(?:\[[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?\] )?"
_MARKER_STYLES = (
    rf"{_SPEAKER_NAME}:(?: |$)",
    rf"\*\*{_SPEAKER_NAME}(?::\*\*|\*\*:?) ?",
    rf"#{{1,4}} {_SPEAKER_NAME}(?:: ?|$)",
    rf"\[{_SPEAKER_NAME}\]:? ?",
    rf"<\|?{_SPEAKER_NAME}\|?> ?",
)
_MARKER = re.compile(f"{_TIMESTAMP}(?:{'|'.join(_MARKER_STYLES)})")
_ROLE_BY_SPEAKER = {
    name: role for role, names in enumerate(SPEAKERS.values()) for name in names
}

# A line's state is twice its role index, plus 1 if it starts the turn.
_NUM_STATES = 2 * len(ROLES)

# Speaker feature values: no speaker, a known role, or an unknown name (first, second or other).
_NO_SPEAKER = 0
_FIRST_ROLE = 1
_FIRST_STRANGER = 1 + len(ROLES)
_NUM_SPEAKER_VALUES = _FIRST_STRANGER + 3

# Cardinality of each feature: speaker, preceding context, line length and last character.
_FEATURE_SIZES = (_NUM_SPEAKER_VALUES, 5, 5, 4)
_FEATURE_OFFSETS = np.cumsum([0, *_FEATURE_SIZES])
_SMOOTHING = 0.1


class Turn(NamedTuple):
    """One conversation turn, with the speaker marker removed from its text."""

    role: str
    text: str


def _split_lines(text: str) -> list[str]:
    return [line.removesuffix("\r") for line in text.split("\n")]


def _find_markers(lines: Sequence[str]) -> list[re.Match | None]:
    """Return each line's marker, if it uses the most common style and is outside code fences."""
    fences = [index for index, line in enumerate(lines) if line.startswith("```")]
    markers = [_MARKER.match(line) for line in lines]
    for opening, closing in zip(fences[::2], fences[1::2], strict=False):
        markers[opening:closing] = [None] * (closing - opening)
    style_counts = Counter(marker.lastindex for marker in markers if marker)
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    return [
        marker if marker and marker.lastindex == dominant_style else None
        for marker in markers
    ]


def _extract_features(
    lines: Sequence[str], markers: Sequence[re.Match | None]
) -> np.ndarray:
    """Return one row per line, with each feature encoded as an emission table column index."""
    names = [marker and marker[marker.lastindex].lower() for marker in markers]
    name_counts = Counter(name for name in names if name)
    # Assume two main speakers; any other name could just be a heading like "Note:".
    speakers = [
        name
        for name in name_counts
        if _ROLE_BY_SPEAKER.get(name) != ROLES.index("system")
    ]
    main_speakers = sorted(
        speakers, key=lambda name: (name not in _ROLE_BY_SPEAKER, -name_counts[name])
    )[:2]
    order = {
        name: index
        for index, name in enumerate(filter(main_speakers.__contains__, speakers))
    }
    follows_blank = [False, *(not line.strip() for line in lines[:-1])]
    spacing = [
        blank for name, blank in zip(names[1:], follows_blank[1:], strict=True) if name
    ]
    is_spaced = 2 * sum(spacing) >= len(spacing)

    def encode_speaker(name: str | None) -> int:
        if name in _ROLE_BY_SPEAKER:
            return _FIRST_ROLE + _ROLE_BY_SPEAKER[name]
        return _FIRST_STRANGER + order.get(name, 2) if name else _NO_SPEAKER

    rows = [
        (
            encode_speaker(name),
            1 + 2 * is_spaced + blank if index else 0,
            min((len(line.strip()).bit_length() + 1) // 2, 4),
            ".?:".find(line[-1:] or " ") + 1,
        )
        for index, (line, name, blank) in enumerate(
            zip(lines, names, follows_blank, strict=True)
        )
    ]
    return np.array(rows) + _FEATURE_OFFSETS[:-1]


def viterbi(
    start: np.ndarray, transitions: np.ndarray, emissions: np.ndarray
) -> list[int]:
    """Return the most likely state sequence given log probabilities. Ties go to the lower state."""
    scores = start + emissions[0]
    backpointers = np.zeros(emissions.shape, np.int8)
    for step in range(1, len(emissions)):
        candidate_scores = scores[:, None] + transitions
        backpointers[step] = candidate_scores.argmax(axis=0)
        scores = candidate_scores.max(axis=0) + emissions[step]
    path = [int(scores.argmax())]
    for step in range(len(emissions) - 1, 0, -1):
        path.append(int(backpointers[step, path[-1]]))
    return path[::-1]


@dataclass(frozen=True)
class TranscriptModel:
    """Initial, transition and emission log probabilities of the hidden Markov model."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    def parse(self, text: str) -> list[Turn]:
        """Parse a transcript into turns, stripping leading and trailing empty lines from each."""
        if not text.strip():
            return []
        lines = _split_lines(text.strip("\r\n"))
        markers = _find_markers(lines)
        emission_scores = self.emissions.T[_extract_features(lines, markers)].sum(
            axis=1
        )
        states = viterbi(self.start, self.moves, emission_scores)
        turn_starts = [index for index, state in enumerate(states) if state % 2]
        turns = []
        for start, stop in pairwise([*turn_starts, len(lines)]):
            first_line = (
                lines[start][markers[start].end() :] if markers[start] else lines[start]
            )
            content = "\n".join([first_line, *lines[start + 1 : stop]]).strip("\n")
            turns.append(Turn(ROLES[states[start] // 2], content))
        return turns


# The count matrix has one row per state and one for the start. Its columns are the next states,
# followed by the feature values.
_COUNTS_SHAPE = (_NUM_STATES + 1, _NUM_STATES + _FEATURE_OFFSETS[-1])


def _states_from_labels(turns: list[dict] | None, num_lines: int) -> list[int] | None:
    states = []
    for turn in turns or []:
        if (
            not turn
            or turn["role"] not in ROLES
            or not 0 < (turn["lines"] or 0) <= num_lines
        ):
            return None
        state = 2 * ROLES.index(turn["role"])
        states += [state + 1] + [state] * (turn["lines"] - 1)
    return states if len(states) == num_lines else None


def _count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTS_SHAPE, np.int64)
    for batch in batches:
        for text, turns in zip(batch["text"], batch["turns"].to_pylist(), strict=True):
            lines = _split_lines(text.as_py() or "")
            if states := _states_from_labels(turns, len(lines)):
                np.add.at(counts, ([_NUM_STATES, *states[:-1]], states), 1)
                feature_cols = _NUM_STATES + _extract_features(
                    lines, _find_markers(lines)
                )
                np.add.at(counts, (np.array(states)[:, None], feature_cols), 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.take(cells)})


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the model on every `text` whose `turns` give each turn's `role` and number of `lines`.

    Transcripts with an unknown or null role or a mismatched line count are skipped. Duplicates
    count each time. With no examples, the model has only the prior that role names start turns.
    """
    partial_counts = map_batches(
        labelled.select("text", "turns"), _count_events, "cell long, count long"
    )
    counts = np.full(_COUNTS_SHAPE, _SMOOTHING)
    for cell, count in partial_counts.groupBy("cell").sum("count").collect():
        counts.flat[cell] += count
    transitions, emissions = np.split(counts, [_NUM_STATES], axis=1)
    for role in range(len(ROLES)):
        # A continuation state is only reachable from states of the same role.
        transitions[np.arange(_NUM_STATES + 1) // 2 != role, 2 * role] = 0
        emissions[2 * role + 1, _FIRST_ROLE + role] += 1
        emissions[2 * role, _NO_SPEAKER] += 1

    def to_log_probs(table: np.ndarray) -> np.ndarray:
        probs = table / table.sum(axis=1, keepdims=True)
        return np.log(probs, out=np.full(probs.shape, -np.inf), where=probs > 0)

    features = np.split(emissions[:_NUM_STATES], _FEATURE_OFFSETS[1:-1], axis=1)
    transitions = to_log_probs(transitions)
    return TranscriptModel(
        transitions[_NUM_STATES],
        transitions[:_NUM_STATES],
        np.hstack([*map(to_log_probs, features)]),
    )


def render_turns(turns: Column) -> Column:
    """Render turns as canonical chat text, removing the pipes from turn delimiters in the content."""

    def render_turn(turn: Column) -> Column:
        content = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), content, lit(f"{TURN_END}\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse the raw `text` and add `turns` (each turn's `role` and `text`) and the rendered `chat`.

    Null or blank transcripts have no turns and an empty chat, and long ones are never truncated.
    All rows are preserved, including duplicates. Empty input gives empty output.
    """
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def parse_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [pa.array([model.parse(text) for text in texts.to_pylist()], turns_type)]

    parsed = with_text_columns(
        transcripts, parse_batch, "turns array<struct<role string, text string>>"
    )
    return parsed.withColumn("chat", render_turns(col("turns")))
