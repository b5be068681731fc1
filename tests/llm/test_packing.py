"""Test that sequence packing preserves the tokenizer's exact token ids."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panhouse.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from panhouse.llm.queries import PACKING_TOKENIZER, read_corpus_table, packing_layout
from panhouse.llm.vocabularies import tokenizer_path
from panhouse.llm.word_encoder import WordEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents

EOS_TOKEN_ID = 2
FRAGMENTS = [
    "the",
    "Éé",
    "'s",
    "İ",
    "Σ",
    "é",
    "́",
    "42",
    ".",
    ",",
    "😀",
    "<|endoftext|>",
]
SPACES = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " "]


def read_tokenizer_file(name: str = PACKING_TOKENIZER) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoder(request):
    return WordEncoder(read_tokenizer_file(request.param))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + SPACES) | st.text(max_size=3)).map("".join)
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    offsets, ids = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == expected


def test_edge_case_rows_pack_into_contiguous_token_stream(spark, ids_of):
    pieces = pack_documents(
        make_edge_case_documents(spark),
        tokenizer_path(PACKING_TOKENIZER),
        EOS_TOKEN_ID,
        1000,
    )
    sequences = (
        assemble_sequences(pieces, 1000, pad_id=7).orderBy("sequence_id").collect()
    )
    expected_tokens = [token for _, text in EDGE_CASE_ROWS for token in ids_of(text)]
    padding = [7] * (-len(expected_tokens) % 1000)
    packed = np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE)
    assert packed.tolist() == expected_tokens + padding
    packed_doc_ids = [
        piece.doc_id
        for row in sequences
        for piece in row.boundaries
        if piece.start == 0
    ]
    assert packed_doc_ids == [doc_id for doc_id, _ in EDGE_CASE_ROWS]


def test_splits_at_sequence_boundary_and_does_not_pad_power_of_two_length(spark):
    docs = make_documents(spark, ["a b", "c d e f g", None])
    pieces = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID, 4)
    layout = pieces.select("doc_id", "start", "length", "sequence_id", "offset")
    assert sorted(layout.collect()) == [
        (0, 0, 3, 0, 0),
        (1, 0, 1, 0, 3),
        (1, 1, 4, 1, 0),
        (1, 5, 1, 2, 0),
        (2, 0, 1, 2, 1),
    ]
    assert sorted(
        len(row.ids) // 4 for row in assemble_sequences(pieces, 4).collect()
    ) == [2, 4, 4]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(
        make_documents(spark, []), tokenizer_path(PACKING_TOKENIZER), EOS_TOKEN_ID
    ).isEmpty()


def test_query_packs_every_token_exactly_once(spark, season_dir, ids_of):
    texts = (
        read_corpus_table(spark, season_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = {doc_id: ids_of(text) for doc_id, text in texts}
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    position = 0
    for piece in (
        packing_layout(spark, season_dir).orderBy("sequence_id", "offset").collect()
    ):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens),
        )
        piece_tokens = np.array(
            tokens[piece.start : piece.start + piece.length], ID_TYPE
        )
        assert (
            piece.ids_crc32 == zlib.crc32(piece_tokens)
            and piece.offset + piece.length <= 4096
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
