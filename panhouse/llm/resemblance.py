"""Cluster near-duplicates in a sample of texts using MinHash LSH.

The fraction of positions at which two signatures match estimates the Jaccard similarity of their
shingle sets. This is robust to editing one word in fifty, which makes SimHash fingerprints diverge.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from panhouse.llm.batches import TokenizedTexts
from panhouse.llm.pigeonring import _union_sets
from panhouse.llm.simhash import SHINGLE_WORDS

MIN_SIMILARITY = 0.7

_PLACES, _BANDS = 64, 16
_HASH_MULTIPLIERS = np.array(
    [xxh64_intdigest(b"", seed) | 1 for seed in range(_PLACES)], np.uint64
)


def compute_minhash_signatures(texts: pa.StringArray) -> pa.BinaryArray:
    """Compute a MinHash signature over each full text. Texts with no words get all zeros."""
    tokenized = TokenizedTexts.of(texts)
    vocabulary = tokenized.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxh64_intdigest, vocabulary), np.uint64)[
        tokenized.codes
    ]
    shingle_hashes = word_hashes.copy()
    text_indices = tokenized.owners()
    for offset in range(1, SHINGLE_WORDS):
        shingle_hashes *= _HASH_MULTIPLIERS[offset]
        shingle_hashes[:-offset] += word_hashes[offset:] * (
            text_indices[offset:] == text_indices[:-offset]
        )
    has_words = np.diff(tokenized.bounds) > 0
    signatures = np.zeros((len(texts), _PLACES), np.uint64)
    for hash_idx, multiplier in enumerate(_HASH_MULTIPLIERS):
        signatures[has_words, hash_idx] = np.minimum.reduceat(
            shingle_hashes * multiplier, tokenized.bounds[:-1][has_words]
        )
    return pa.array([row.tobytes() for row in signatures.astype("<u4")], pa.binary())


def cluster_near_duplicates(signatures: list[bytes]) -> np.ndarray:
    """Return a cluster id for each signature, independent of input order.

    Within each LSH band bucket, a signature is compared only with the first member and with its
    predecessor, so a large cluster costs no more than the same number of unrelated texts.
    """
    rows = np.frombuffer(b"".join(signatures), "<u4").reshape(-1, _PLACES)
    rows, inverse_indices = np.unique(rows, axis=0, return_inverse=True)
    roots = np.arange(len(rows))
    for band in np.split(rows, _BANDS, axis=1):
        _, first_indices, buckets = np.unique(
            band, axis=0, return_index=True, return_inverse=True
        )
        order = np.argsort(buckets, kind="stable")
        same_bucket = np.diff(buckets[order]) == 0
        right = order[1:][same_bucket]
        for left in (first_indices[buckets[right]], order[:-1][same_bucket]):
            is_similar = (rows[left] == rows[right]).mean(axis=1) >= MIN_SIMILARITY
            _union_sets(roots, left[is_similar], right[is_similar])
    return roots[inverse_indices]
