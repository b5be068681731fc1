"""Deobfuscate words with a noisy channel model: "1d10t", "i d i o t" and "idiooot" become "idiot".

The channel may replace a letter with a homoglyph, repeat it, or insert a separator after it.
Reversing these edits in every possible way gives a lattice of spellings. Viterbi decoding picks the
one with the highest joint probability under the channel and a character language model trained on
the corpus.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from string import ascii_lowercase
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panhouse.llm.batches import (
    map_batches,
    slice_by_bytes,
    get_utf8_buffers,
    with_text_columns,
)
from panhouse.llm.documents import text_or_empty

# The letters that each character stands for in leetspeak.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"

# Model alphabet: 0 for a word boundary, 1 to 26 for a to z, and 27 for any non-ASCII character.
NGRAM_ORDER = 4
_BOUNDARY, _FOREIGN, _SYMBOLS = 0, 27, 28
_SYMBOL_OF_BYTE = bytes(
    _FOREIGN if byte > 0x7F else ascii_lowercase.find(chr(byte).lower()) + 1
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Channel edit costs, in nats. Keeping a homoglyph as a literal next to a letter is also
# penalised, since that is rare in ordinary text.
_SWAP_COST = 1.0
_REPEAT_COST = 1.0
_GAP_COST = 0.3
_FACE_VALUE_COST = 6.0
# A double letter is far more likely to be the correct spelling than a longer run.
_COLLAPSE_REPEAT_COST = 6.0

# These patterns use only syntax supported by both RE2 and Python.
_LETTERS = ascii_lowercase + "".join(
    map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)])
)
_LETTER = f"[{_LETTERS}]"
_FAKE = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_GLYPH = f"[{_LETTERS}0-9!$+@]"
_OUTSIDE = f"[^{_GLYPH[1:]}"
_IN_WORD = f"[*|{_GLYPH[1:]}"
_SPACED = "|".join(rf"(?:{_GLYPH}{re.escape(sep)}){{2,}}{_GLYPH}" for sep in SEPARATORS)
_SUBSTITUTED = f"{_FAKE}{_LETTER}|{_LETTER}[0-9$+@]"
_DOUBLED, _TRIPLED = (
    "|".join(letter * times for letter in _LETTERS) for times in (2, 3)
)
_OBFUSCATION_SIGNALS = (
    f"{_SUBSTITUTED}|{_TRIPLED}|(?:^|{_OUTSIDE})(?:{_SPACED})(?:$|{_OUTSIDE})"
)

# Match clearly obfuscated spans, and words whose only obfuscation signal is a doubled letter.
_SPACED_WORD = f"(?={_GLYPH}{_OUTSIDE})(?:{_SPACED})(?!{_GLYPH})"
_ALTERED = rf"{_IN_WORD}*?(?:{_SUBSTITUTED}|({_LETTER})\1\1)"
_OBFUSCATED = re.compile(
    f"(?<!{_GLYPH})(?:{_SPACED_WORD}|(?<![*|])(?={_ALTERED}){_IN_WORD}+)"
)
_ONLY_DOUBLED = re.compile(
    rf"(?<!{_IN_WORD})(?!{_ALTERED})(?={_IN_WORD}*?({_LETTER})\2){_IN_WORD}+"
)

_History = tuple[int, ...]


def _encode_character(character: str) -> int:
    return _SYMBOL_OF_BYTE[min(ord(character), 0xFF)]


@dataclass(frozen=True, eq=False)
class CharacterModel:
    """Character n-gram model. `costs[k]` holds symbol surprisals, in nats, per k-symbol history."""

    costs: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, counts: np.ndarray) -> Self:
        """Build a model from n-gram counts, with Witten-Bell smoothing."""
        counts = counts.reshape((_SYMBOLS,) * NGRAM_ORDER)
        probs, costs = np.full(_SYMBOLS, 1 / _SYMBOLS), []
        for order in range(1, NGRAM_ORDER + 1):
            order_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
            num_types = np.maximum(
                np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
            )
            probs = (order_counts + num_types * probs) / (
                order_counts.sum(axis=-1, keepdims=True) + num_types
            )
            costs.append(-np.log(probs).astype(np.float32))
        return cls(tuple(costs))

    def knows(self, word: str) -> bool:
        """Return whether the word is more likely under the model than under a uniform baseline."""
        history, total = (_BOUNDARY,), 0.0
        for character in f"{word} ":
            next_history, surprisal = self.step(history, _encode_character(character))
            if not next_history == history == (_BOUNDARY,):
                total += surprisal - math.log(_SYMBOLS)
            history = next_history
        return total < 0

    def step(self, history: _History, symbol: int) -> tuple[_History, float]:
        """Return the next history and the symbol's cost. The history resets at word boundaries."""
        if symbol != _BOUNDARY:
            return (*history, symbol)[1 - NGRAM_ORDER :], self.costs[len(history)].item(
                *history, symbol
            )
        if history == (_BOUNDARY,):
            return history, 0.0
        return (_BOUNDARY,), self.costs[len(history)].item(*history, symbol)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in batches:
        for texts in slice_by_bytes(batch["text"]):
            # Pad each text with boundary symbols so the counts do not depend on batching.
            padded = get_utf8_buffers(
                pc.binary_join_element_wise(texts, " " * (NGRAM_ORDER - 1), "")
            )[1]
            encoded = bytes(NGRAM_ORDER - 1) + padded.translate(
                _SYMBOL_OF_BYTE, _CONTINUATION_BYTES
            )
            symbols = np.frombuffer(encoded, np.uint8)
            ngrams = np.zeros(len(symbols) - NGRAM_ORDER + 1, np.int32)
            for offset in range(NGRAM_ORDER):
                ngrams *= _SYMBOLS
                ngrams += symbols[offset : offset + len(ngrams)]
            counts += np.bincount(ngrams, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"ngram": seen, "count": counts[seen]})


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character n-gram model on all texts. There are at most 28**4 distinct n-grams."""
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = map_batches(texts, _count_ngrams, "ngram long, count long")
    totals = (
        partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_SYMBOLS**NGRAM_ORDER)
    counts[totals["ngram"].to_numpy()] = totals["count"].to_numpy()
    # Consecutive separators between two words count as a single boundary.
    counts.reshape(-1, _SYMBOLS, _SYMBOLS)[:, _BOUNDARY, _BOUNDARY] = 0
    return CharacterModel.of(counts)


def build_lattice(written: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate source characters and their channel costs for each input character."""
    is_spaced = len(set(written[1::2])) == 1 and written[1] in SEPARATORS
    # At the end of a word, these characters and any run of three are usually punctuation.
    trailing_chars = "!*|" + written[-1] * written.endswith(written[-1] * 3)
    word_end = len(written.rstrip(trailing_chars))
    for index, character in enumerate(written):
        if is_spaced and index % 2:
            yield [(character, 0.0), ("", _GAP_COST)]
            continue
        letters = HOMOGLYPHS.get(character, "") if index < word_end else ""
        candidates = [(character, _FACE_VALUE_COST if letters else 0.0)]
        candidates += [
            (letter, _SWAP_COST + math.log(len(letters))) for letter in letters
        ]
        if index and written[index - 1] == character:
            in_long_run = character * 3 in written[max(index - 2, 0) : index + 2]
            candidates.append(
                ("", _REPEAT_COST if in_long_run or letters else _COLLAPSE_REPEAT_COST)
            )
            candidates[0] = (character, 0.0)
        yield candidates


def decode(written: str, model: CharacterModel) -> str:
    """Viterbi-decode a lowercase text span, returning the lowest-cost path through its lattice."""
    # Map each history to the lowest cost of reaching it and that path's letters, as a linked list.
    states: dict[_History, tuple[float, tuple]] = {(_BOUNDARY,): (0.0, ())}
    for candidates in build_lattice(written):
        next_states = {}
        for history, (cost, path) in states.items():
            for char, edit_cost in candidates:
                next_history, surprisal = (
                    model.step(history, _encode_character(char))
                    if char
                    else (history, 0.0)
                )
                total = cost + edit_cost + surprisal
                if (
                    next_history not in next_states
                    or total < next_states[next_history][0]
                ):
                    next_states[next_history] = total, (path, char) if char else path
        states = next_states
    best_history = min(
        states,
        key=lambda history: states[history][0] + model.step(history, _BOUNDARY)[1],
    )
    path, letters = states[best_history][1], []
    while path:
        path, char = path
        letters.append(char)
    return "".join(reversed(letters))


# Common words recur across batch slices. A word evicted from the cache is decoded again.
@lru_cache(maxsize=1 << 17)
def _collapse_repeated_letters(written: str, model: CharacterModel) -> str:
    """Decode a word only if the result is plausible, as any unknown word costs less if shorter."""
    decoded = decode(written, model)
    return decoded if decoded != written and model.knows(decoded) else written


def _decode_matching_spans(
    texts: pa.StringArray,
    separator: str,
    signal_pattern: str,
    span_pattern: re.Pattern,
    decode_span: Callable[[str], str],
) -> pa.StringArray:
    """Split on `separator` and decode spans in each distinct segment matching `signal_pattern`."""
    decode_span = cache(decode_span)
    segments = pc.split_pattern(texts, separator)
    encoded = segments.values.dictionary_encode()
    has_signal = pc.match_substring_regex(encoded.dictionary, signal_pattern)
    decoded = [
        span_pattern.sub(lambda match: decode_span(match[0]), segment)
        for segment in encoded.dictionary.filter(has_signal).to_pylist()
    ]
    dictionary = pc.replace_with_mask(
        encoded.dictionary, has_signal, pa.array(decoded, pa.string())
    )
    restored = pa.ListArray.from_arrays(
        segments.offsets, dictionary.take(encoded.indices)
    )
    return pc.binary_join(restored, separator)


def restore_texts(texts: pa.StringArray, model: CharacterModel) -> pa.StringArray:
    """Lowercase the texts and decode every span that contains an obfuscation signal.

    Signals are a homoglyph next to a letter, any repeated letter, and three or more single
    characters joined by the same separator. Text without any is already its most likely decoding.
    """
    lowered = pc.utf8_lower(texts)
    # Nearly every line has a doubled letter, so match those per word rather than per line.
    collapsed = _decode_matching_spans(
        lowered,
        " ",
        _DOUBLED,
        _ONLY_DOUBLED,
        lambda word: _collapse_repeated_letters(word, model),
    )
    return _decode_matching_spans(
        collapsed,
        "\n",
        _OBFUSCATION_SIGNALS,
        _OBFUSCATED,
        lambda word: decode(word, model),
    )


def with_restored_text(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Add `restored`, the full text decoded by `restore_texts`. Null text gives an empty string."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda texts: [restore_texts(texts, broadcast_model.value)],
        "restored string",
    )
