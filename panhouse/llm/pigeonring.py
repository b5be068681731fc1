"""Link all 64-bit fingerprints within a given Hamming distance using pigeonring filtering.

The bits are split into a ring of d + 1 segments. If two fingerprints differ in at most d bits, there
is a starting segment from which every chain of k consecutive segments differs in at most
k * d / (d + 1) bits (Qin and Xiao, "Pigeonring", 2018). A chain of length 1 must match exactly, so
Spark uses it as the bucket key. Longer chains prune candidate pairs before the full distance check.

Oversized buckets are not compared pairwise. They are split recursively, using their varying bits as
a new ring, until every bucket is within the size limit. Splitting does not lose any matches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    count,
    floor,
    getbit,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from panhouse.llm.batches import map_batches
from panhouse.sources.scratch import materialize, materialize_with_metrics

BITS = 64
BUCKET_LIMIT = 4096

# Bucket key: the bits all members share, and the ring of segment masks, exact-match segment first.
_BUCKET_KEYS = ["shared", "ring"]
_MAX_BROADCAST_BUCKETS = 200_000


def _segment_masks(varying_bits: Column, num_segments: int) -> Column:
    """Build masks that split the set bits of `varying_bits` evenly into consecutive segments."""
    one = lit(1).cast("long")
    zero = lit(0).cast("long")
    positions = F.filter(
        sequence(lit(0), lit(BITS - 1)), lambda i: getbit(varying_bits, i) == 1
    )

    def build_mask(segment: Column) -> Column:
        segment_positions = F.filter(
            positions,
            lambda _, i: floor(i * num_segments / bit_count(varying_bits)) == segment,
        )
        return aggregate(
            segment_positions,
            zero,
            lambda acc, i: acc.bitwiseOR(call_function("shiftleft", one, i)),
        )

    return transform(sequence(lit(0), lit(num_segments - 1)), build_mask)


def _assign_buckets(df: DataFrame, num_segments: int) -> DataFrame:
    """Assign each fingerprint to one bucket per rotation of its `segments`."""
    masks = [col("segments")[i] for i in range(num_segments)]
    buckets = []
    for start in range(num_segments):
        ring = masks[start:] + masks[:start]
        shared_bits = col("fingerprint")
        for mask in ring[1:]:
            shared_bits = shared_bits.bitwiseAND(bitwise_not(mask))
        buckets.append(struct(shared_bits.alias("shared"), array(*ring).alias("ring")))
    return df.select("fingerprint", inline(array(*buckets)))


def filter_by_chains(
    diff_bits: np.ndarray,
    row_indices: np.ndarray,
    chain_masks: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the `row_indices` whose differing bits satisfy every chain bound and `max_distance`.

    `chain_masks[k - 1]` holds, for each row, the combined mask of the first k segments of its ring.
    """
    for length in range(2, len(chain_masks)):
        bound = length * max_distance // len(chain_masks)
        within_bound = (
            np.bitwise_count(diff_bits & chain_masks[length - 1][row_indices]) <= bound
        )
        row_indices = row_indices[within_bound]
        diff_bits = diff_bits[within_bound]
    return row_indices[np.bitwise_count(diff_bits) <= max_distance]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place. `roots` maps each index to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _bucket_ends(rows: np.ndarray) -> np.ndarray:
    key_changes = np.flatnonzero((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1))
    return np.append(key_changes + 1, len(rows))


def _link_buckets(rows: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return node-to-root edges for the connected components within each bucket.

    `rows` holds (fingerprint, shared, ring) values and must consist of complete, sorted buckets.
    """
    fingerprints = rows[:, 0].astype(np.uint64)
    chain_masks = np.bitwise_or.accumulate(
        rows[:, 2:].astype(np.uint64), axis=1
    ).T.copy()
    ends = _bucket_ends(rows)
    roots = np.arange(len(rows))
    remaining_in_bucket = np.repeat(ends, np.diff(ends, prepend=0)) - roots - 1
    left = np.flatnonzero(remaining_in_bucket)
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        left = left[remaining_in_bucket[left] >= offset]
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        matches = filter_by_chains(diff_bits, left, chain_masks, max_distance)
        _union_sets(roots, matches, matches + offset)
    leaves = np.flatnonzero(roots != np.arange(len(rows)))
    return pa.record_batch({"node": rows[leaves, 0], "root": rows[roots[leaves], 0]})


def _compare_within_buckets(bucketed_df: DataFrame, max_distance: int) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows = np.empty((0, max_distance + 3), np.int64)
        for batch in batches:
            rings = batch["ring"].flatten().to_numpy().reshape(-1, max_distance + 1)
            rows = np.column_stack([batch["fingerprint"], batch["shared"], rings])
            rows = np.vstack([buffered_rows, rows])
            # Buffer the last bucket, since it may continue in the next batch.
            last_bucket_start = np.append(0, _bucket_ends(rows))[-2]
            buffered_rows = rows[last_bucket_start:]
            yield _link_buckets(rows[:last_bucket_start], max_distance)
        yield _link_buckets(buffered_rows, max_distance)

    sorted_df = bucketed_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return map_batches(sorted_df, link_partition, "node long, root long")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return (`node`, `root`) edges with the same components as all pairs within `max_distance`.

    `fingerprints` must be materialized and hold distinct values in a long column `fingerprint`. Each
    bucket emits fewer edges than it has members, regardless of how many of its pairs match.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    num_segments = max_distance + 1
    initial_masks_df = fingerprints.sparkSession.range(1).select(
        _segment_masks(lit(-1).cast("long"), num_segments)
    )
    segments = lit(initial_masks_df.first()[0]).cast("array<long>")
    bucketed_df = _assign_buckets(
        fingerprints.withColumn("segments", segments), num_segments
    )
    edges = (
        fingerprints.select("fingerprint", "fingerprint").toDF("node", "root").limit(0)
    )
    while True:
        bucket_stats = bucketed_df.groupBy(*_BUCKET_KEYS).agg(
            count("*").alias("size"),
            F.min("fingerprint").alias("lowest"),
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying"),
        )
        oversized_buckets, metrics = materialize_with_metrics(
            bucket_stats.filter(col("size") > bucket_limit).withColumn(
                "segments", _segment_masks(col("varying"), num_segments)
            ),
            buckets=count("*"),
        )
        if not metrics.buckets:
            return edges.union(_compare_within_buckets(bucketed_df, max_distance))
        if metrics.buckets <= _MAX_BROADCAST_BUCKETS:
            oversized_buckets = broadcast(oversized_buckets)
        oversized_members = bucketed_df.join(oversized_buckets, _BUCKET_KEYS)
        # If at most `max_distance` bits vary, every pair in the bucket matches.
        is_clique = bit_count("varying") <= max_distance
        edges = edges.union(
            _compare_within_buckets(
                bucketed_df.join(oversized_buckets, _BUCKET_KEYS, "anti"), max_distance
            )
        )
        edges = edges.union(
            oversized_members.filter(is_clique).select("fingerprint", "lowest")
        )
        bucketed_df = materialize(
            _assign_buckets(
                oversized_members.filter(~is_clique), num_segments
            ).distinct()
        )
