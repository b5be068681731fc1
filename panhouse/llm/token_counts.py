"""Token counting with a unigram model, using dynamic programming over a shared prefix trie.

A unigram tokenizer segments each pre-token into the pieces with the highest total log probability.
The best score of a prefix does not depend on what follows it, so each task inserts its distinct
pre-tokens into a trie, computes the forward score and piece count once per node, and reads a
pre-token's count from its terminal node. No shuffle is required.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from panhouse.llm.batches import (
    TokenizedTexts,
    concat_ranges,
    get_utf8_buffers,
    with_text_columns,
)
from panhouse.llm.vocabularies import read_tokenizer_file

WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Penalty for an out-of-vocabulary character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10.0

_NUM_CODE_POINTS = 0x110000
# Beyond this depth, trie levels have too few nodes to benefit from vectorization.
_MAX_TRIE_DEPTH = 128


@dataclass(frozen=True)
class UnigramVocabulary:
    """A trie of scored pieces. State 0 is the root, and edge `i` leads to state `i + 1`.

    An edge is encoded as `source_state * _NUM_CODE_POINTS + code_point`. States that are not a
    complete piece have a score of negative infinity.
    """

    edges: np.ndarray
    scores: np.ndarray
    unknown_score: float
    states: dict[str, int]

    @classmethod
    def of(cls, pieces: Mapping[str, float]) -> Self:
        """Build a vocabulary from a mapping of pieces to log probabilities."""
        if not pieces:
            raise ValueError("a vocabulary needs at least one piece")
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        ordered = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: index for index, prefix in enumerate(ordered)}
        edges = [
            states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
            for prefix in ordered[1:]
        ]
        scores = [pieces.get(prefix, -np.inf) for prefix in ordered]
        return cls(
            np.array(edges),
            np.array(scores),
            min(pieces.values()) - UNKNOWN_PENALTY,
            states,
        )

    def step(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each state by one character, returning 0 where there is no matching edge."""
        edge_keys = states * _NUM_CODE_POINTS + characters
        indices = np.minimum(
            np.searchsorted(self.edges, edge_keys), len(self.edges) - 1
        )
        return np.where(self.edges[indices] == edge_keys, indices + 1, 0)


def read_pieces(spark: SparkSession, path: str) -> dict[str, float]:
    """Read the non-reserved pieces of a SentencePiece model and their log probabilities.

    A unigram model stores log probabilities directly. A BPE model only stores integer ranks, which
    are converted to probabilities using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_proto=read_tokenizer_file(spark, path)
    )
    reserved_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(model.vocab_size())
        if not any(check(i) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(map(model.id_to_piece, ids), scores.tolist(), strict=True))


@dataclass(frozen=True)
class _TrieLevel:
    """The trie nodes at one depth, with the partially matched pieces at each node.

    `score` and `count` describe the best segmentation of a node's prefix. Node `n` has `widths[n]`
    partial matches, stored contiguously: their vocabulary states, and the score and count at the
    start of each match.
    """

    score: np.ndarray
    count: np.ndarray
    widths: np.ndarray
    states: np.ndarray
    score_before: np.ndarray
    count_before: np.ndarray

    @classmethod
    def root(cls) -> Self:
        zero = np.zeros(1, np.int64)
        empty = np.zeros(0, np.int64)
        return cls(np.zeros(1), zero, zero, empty, np.zeros(0), empty)

    def below(
        self, parents: np.ndarray, characters: np.ndarray, vocab: UnigramVocabulary
    ) -> Self:
        """Build the next level by extending this level's `parents` nodes with `characters`."""
        # Each node extends its parent's partial matches and starts a new one in its last slot.
        widths = self.widths[parents] + 1
        node = np.repeat(np.arange(len(parents)), widths)
        last = np.cumsum(widths) - 1
        source = concat_ranges((np.cumsum(self.widths) - self.widths)[parents], widths)
        source[last] = len(self.states) + parents
        score_before = np.concatenate([self.score_before, self.score])[source]
        count_before = np.concatenate([self.count_before, self.count])[source]
        states = np.concatenate([self.states, np.zeros_like(self.count)])[source]
        states = vocab.step(states, characters[node])

        scores = score_before + vocab.scores[states]
        counts = count_before + 1
        unknown = last[np.isneginf(scores[last])]
        scores[unknown] = score_before[unknown] + vocab.unknown_score
        counts[unknown] += np.digitize(
            characters[node[unknown]], (0x80, 0x800, 0x10000)
        )

        first = last - widths + 1
        score = np.maximum.reduceat(scores, first)
        count = np.minimum.reduceat(
            np.where(scores == score[node], counts, counts.max()), first
        )
        active = states > 0
        widths = np.bincount(node[active], minlength=len(parents))
        return _TrieLevel(
            score,
            count,
            widths,
            states[active],
            score_before[active],
            count_before[active],
        )


def _segment_long_pretoken(
    pretoken: str, vocab: UnigramVocabulary
) -> tuple[int, float]:
    """Segment one very long pre-token with a scalar form of the `_TrieLevel.below` recurrence."""
    score, count, active = 0.0, 0, []
    for character in pretoken:
        extended = [
            (text + character, s, n) for text, s, n in [*active, ("", score, count)]
        ]
        active = [piece for piece in extended if piece[0] in vocab.states]
        candidates = [
            (s + vocab.scores.item(vocab.states[text]), -n - 1) for text, s, n in active
        ]
        if vocab.scores[vocab.states.get(character, 0)] == -np.inf:
            candidates.append(
                (score + vocab.unknown_score, -count - len(character.encode()))
            )
        score, negated_count = max(candidates)
        count = -negated_count
    return count, score


def segment_pretokens(
    pretokens: pa.StringArray, vocab: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and log probability of each pre-token's best segmentation.

    The trie is traversed breadth-first for all pre-tokens at once, so only one level is in memory.
    """
    lengths = pc.utf8_length(pretokens).to_numpy()
    starts = np.cumsum(lengths) - lengths
    characters = np.frombuffer(
        get_utf8_buffers(pretokens)[1].decode().encode("utf-32-le"), "<u4"
    )
    counts = np.zeros(len(lengths), np.int64)
    scores = np.zeros(len(lengths))
    for index in np.flatnonzero(lengths > _MAX_TRIE_DEPTH):
        counts[index], scores[index] = _segment_long_pretoken(
            pretokens[index].as_py(), vocab
        )
    pending = np.flatnonzero((lengths > 0) & (lengths <= _MAX_TRIE_DEPTH))
    nodes = np.zeros(len(pending), np.int64)
    level = _TrieLevel.root()
    depth = 0
    while len(pending):
        edges = nodes * _NUM_CODE_POINTS + characters[starts[pending] + depth]
        edges, nodes = np.unique(edges, return_inverse=True)
        level = level.below(*np.divmod(edges, _NUM_CODE_POINTS), vocab)
        depth += 1
        is_terminal = lengths[pending] == depth
        counts[pending[is_terminal]] = level.count[nodes[is_terminal]]
        scores[pending[is_terminal]] = level.score[nodes[is_terminal]]
        pending = pending[~is_terminal]
        nodes = nodes[~is_terminal]
    return counts, scores


def count_tokens(docs: DataFrame, pieces: Mapping[str, float]) -> DataFrame:
    """Add `n_pretokens`, `n_tokens` and `log_prob`, the score of the text's best segmentation.

    Pre-tokens are split on ASCII whitespace and prefixed with the word boundary marker. An
    out-of-vocabulary character falls back to one token per UTF-8 byte. Ties go to the segmentation
    with the fewest tokens. Null and empty texts give zeros, and texts are never truncated. Rows
    are counted independently, including duplicates. Empty input gives empty output.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        UnigramVocabulary.of(pieces)
    )

    def count_batch(texts: pa.StringArray) -> list[pa.Array]:
        words = TokenizedTexts.of(texts)
        pretokens = pc.binary_join_element_wise(
            WORD_BOUNDARY_MARKER, words.distinct, ""
        )
        counts, scores = segment_pretokens(pretokens, broadcast_vocab.value)
        return [
            *map(
                pa.array,
                (np.diff(words.bounds), words.totals(counts), words.totals(scores)),
            )
        ]

    return with_text_columns(
        docs, count_batch, "n_pretokens long, n_tokens long, log_prob double"
    )
