"""Batch tokenization that encodes each distinct word only once."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panhouse.llm.batches import TokenizedTexts, slice_by_bytes

_BYTES_PER_CALL = 128 << 10
_WORD_CACHE_SIZE = 500_000
_PROBE_TEXT = " One  wÖrd,\tthen\r\nit's 42\x0b\x0cMORE. "
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"


def _normalise_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase alphabetic words and split off a trailing period or comma; leave others as is."""
    normalised = pc.utf8_lower(words)
    for punctuation in ".,":
        normalised = pc.replace_substring(normalised, punctuation, f" {punctuation}")
    return pc.if_else(
        pc.match_substring_regex(words, f"^{_LETTERS}[.,]?$"), normalised, words
    )


def _concat_token_ids(words: TokenizedTexts, ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids from the token ids of the distinct words."""
    ordered_ids = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ordered_ids.offsets.take(words.bounds), ordered_ids.values
    )


class WordEncoder:
    """Produces exactly the token ids of a `tokenizers` definition, without adding special tokens.

    Words are encoded individually only if a probe text indicates a byte-level tokenizer that is
    insensitive to whitespace and case. Otherwise it falls back to encoding whole texts. The first
    words seen, which include the frequent ones, are cached across calls.
    """

    def __init__(self, tokenizer_json: bytes):
        # Each task has one core, and every extra thread would allocate its own heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = pa.array([], pa.string())
        self.known_ids = self._each(self.known)
        probe = pa.array([_PROBE_TEXT])
        self.goes_by_words = self._by_words(probe) == self._each(probe)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and flattened token ids; text i spans `offsets[i]:offsets[i + 1]`."""
        ids = self._by_words(texts) if self.goes_by_words else self._each(texts)
        return ids.offsets.to_numpy(), ids.values.to_numpy()

    def _each(self, texts: pa.StringArray) -> pa.ListArray:
        list_type = pa.list_(pa.uint32())
        encoded_chunks = [pa.array([], list_type)]
        for chunk in slice_by_bytes(texts, _BYTES_PER_CALL):
            encodings = self.tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(encoded_chunks)

    def _by_words(self, texts: pa.StringArray) -> pa.ListArray:
        words = TokenizedTexts.of(texts)
        parts = TokenizedTexts.of(_normalise_words(words.distinct))
        return _concat_token_ids(
            words, _concat_token_ids(parts, self._looked_up(parts.distinct))
        )

    def _looked_up(self, words: pa.StringArray) -> pa.ListArray:
        indices = pc.index_in(words, self.known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        is_alpha = np.asarray(
            pc.match_substring_regex(words.take(misses), f"^{_LETTERS}$")
        )
        alpha_words = words.take(misses[is_alpha])
        other_words = words.take(misses[~is_alpha])
        indices[np.append(misses[is_alpha], misses[~is_alpha])] = len(
            self.known
        ) + np.arange(len(misses))
        lookup = pa.concat_arrays(
            [self.known_ids, self._by_model(alpha_words), self._each(other_words)]
        )
        self.known = pa.concat_arrays([self.known, alpha_words, other_words])[
            :_WORD_CACHE_SIZE
        ]
        self.known_ids = lookup[:_WORD_CACHE_SIZE]
        return lookup.take(indices)

    def _by_model(self, alpha_words: pa.StringArray) -> pa.ListArray:
        """Encode lowercase alphabetic words directly with the model, as each is one pre-token."""
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for chunk in slice_by_bytes(alpha_words, _BYTES_PER_CALL):
            ((byte_level_text, _),) = byte_level.pre_tokenize_str(
                " " + " ".join(chunk.to_pylist())
            )
            separator = byte_level_text[0]
            for word in byte_level_text[1:].split(separator):
                ids += [token.id for token in tokenize(word)]
                offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.uint32()))
