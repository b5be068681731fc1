"""SimHash near-duplicate detection: link documents by the Hamming distance of their fingerprints.

Text is read once, to compute the fingerprints. Fingerprints are deduplicated before the search, so
a heavily duplicated text costs no more to search than a unique one.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count
from xxhash import xxh64_intdigest

from panhouse.llm.batches import with_text_columns
from panhouse.llm.components import connected_components
from panhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    temp_column_name,
    filter_documents,
)
from panhouse.llm.pigeonring import BITS, BUCKET_LIMIT, link_fingerprints
from panhouse.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Small enough that the 16-bit counters cannot overflow.
_SHINGLES_PER_CHUNK = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognise ASCII letters and whitespace.
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a long with the bits that are set in over half of the shingle hashes.

    Text is split on ASCII whitespace and A to Z are lowercased. A shingle is `shingle_words` words,
    or all words of a shorter text, joined by spaces and hashed with XXH64. Repeated shingles count
    each time and a tied bit is 0. Null texts and texts without words get the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> list[pa.Array]:
        encoded = texts.cast(pa.binary()).to_pylist()
        return [
            pa.array(
                [_compute_fingerprint(text, shingle_words) for text in encoded],
                pa.int64(),
            )
        ]

    return with_text_columns(docs, fingerprint_batch, "fingerprint long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's document key, `fingerprint`, and its component's `root` and `component_id`.

    Fingerprints are linked when their Hamming distance is at most `max_distance`. `root` is the
    smallest fingerprint in the connected component, and `component_id` the smallest `doc_id`.

    Texts are never truncated; null and empty ones are linked like any other. Duplicate rows are all
    returned. Rows with a null `doc_id` are included, and `component_id` is null only if every
    member's id is. Other columns are ignored. Empty input gives empty output.
    """
    fingerprinted = with_fingerprints(
        docs.select(*document_key_columns(), "text"), shingle_words
    )
    fingerprinted = materialize(fingerprinted.select(*DOCUMENT_KEY, "fingerprint"))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        link_fingerprints(distinct, max_distance, bucket_limit)
    )
    # Materialize both sides, because Spark splits a skewed join only between two plain shuffles.
    with_roots = materialize(
        distinct.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = with_roots.join(component_ids, "root").drop("first_id")
    joined = fingerprinted.join(components, "fingerprint")
    return joined.select(*DOCUMENT_KEY, "fingerprint", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row of `docs` per component in `groups`, from `find_near_duplicates`.

    The row with the smallest `doc_id` is kept. Ties and duplicate rows are reduced to one row.
    """
    groups = materialize(groups)
    has_min_id = col("doc_id").eqNullSafe(col("component_id"))
    candidates = filter_documents(docs, groups.filter(~has_min_id), keep=False)
    min_id_rows = groups.filter(has_min_id)
    tie_winners, metrics = materialize_with_metrics(
        min_id_rows.groupBy("root", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("rows"))
        .filter("rows > 1"),
        ties=count("*"),
    )
    if not metrics.ties:
        return candidates
    untied = filter_documents(
        candidates,
        materialize(min_id_rows.join(tie_winners, "root", "semi")),
        keep=False,
    )
    hash_col = temp_column_name("hash")
    tied = filter_documents(candidates, tie_winners, keep=True).withColumn(
        hash_col, document_key_columns()[1]
    )
    return untied.union(tied.dropDuplicates(["doc_id", hash_col]).drop(hash_col))
