"""Test token counts against a per-word Viterbi reference and the Hugging Face unigram tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from panhouse.llm.queries import (
    COUNTING_TOKENIZER,
    read_corpus_table,
    document_token_counts,
)
from panhouse.llm.token_counts import (
    UNKNOWN_PENALTY,
    WORD_BOUNDARY_MARKER,
    UnigramVocabulary,
    segment_pretokens,
    count_tokens,
    read_pieces,
)
from panhouse.llm.vocabularies import tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

PIECES = {
    "▁": -2.0,
    "▁th": -3.0,
    "a": -4.0,
    "n": -4.0,
    "an": -5.0,
    "e": -3.0,
    "ed": -4.0,
}


def find_best_segmentation(word: str, pieces: dict[str, float]) -> tuple[int, float]:
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + pieces[word[start:end]], best[start][1] - 1)
            for start in range(max(end - 8, 0), end)
            if word[start:end] in pieces
        ]
        if (last_char := word[end - 1]) not in pieces:
            score = best[-1][0] + min(pieces.values()) - UNKNOWN_PENALTY
            candidates.append((score, best[-1][1] - len(last_char.encode())))
        best.append(max(candidates))
    return -best[-1][1], best[-1][0]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), min_size=1
    ),
    st.lists(st.text("abé😀", max_size=9)),
)
def test_prefix_sharing_preserves_optimal_segmentation_per_word(pieces, words):
    counts, scores = segment_pretokens(
        pa.array(words, pa.string()), UnigramVocabulary.of(pieces)
    )
    assert list(zip(counts, scores, strict=True)) == [
        find_best_segmentation(word, pieces) for word in words
    ]


def test_matches_hand_computed_example(spark):
    (row,) = count_tokens(make_documents(spark, ["than\ted"]), PIECES).collect()
    assert (row.n_pretokens, row.n_tokens, row.log_prob) == (2, 4, -3 - 5 - 2 - 4)


def test_very_long_word_is_not_truncated(spark):
    word = "thaned😀" * 30_000
    (row,) = count_tokens(make_documents(spark, [word]), PIECES).collect()
    assert (row.n_tokens, row.log_prob) == find_best_segmentation(
        WORD_BOUNDARY_MARKER + word, PIECES
    )


def test_handles_edge_case_rows(spark):
    rows = count_tokens(make_edge_case_documents(spark), PIECES).collect()
    assert [(row.doc_id, row.text) for row in rows] == EDGE_CASE_ROWS
    for row in rows:
        words = [
            WORD_BOUNDARY_MARKER + word.decode()
            for word in (row.text or "").encode().split()
        ]
        segmentations = [find_best_segmentation(word, PIECES) for word in words]
        assert (row.n_pretokens, row.n_tokens) == (
            len(segmentations),
            sum(count for count, _ in segmentations),
        )
        assert row.log_prob == pytest.approx(sum(score for _, score in segmentations))
    assert count_tokens(make_documents(spark, []), PIECES).collect() == []


def test_query_matches_tokenizers_library(spark, season_dir):
    pieces = read_pieces(spark, tokenizer_path(COUNTING_TOKENIZER))
    reserved = [("<unk>", -99.0), *((f"<0x{byte:02X}>", -99.0) for byte in range(256))]
    model = Unigram([*reserved, *pieces.items()], 0, True)
    texts = dict(
        read_corpus_table(spark, season_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: sum(
            len(model.tokenize(WORD_BOUNDARY_MARKER + word)) for word in text.split()
        )
        for doc_id, text in texts.items()
    }
    actual_df = document_token_counts(spark, season_dir).select("doc_id", "n_tokens")
    assert dict(actual_df.collect()) == expected
