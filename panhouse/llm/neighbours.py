"""Approximate nearest neighbour search by inner product, using one pruned graph per shard.

Vectors are hash-partitioned into shards, so shards stay balanced however the vectors cluster. Each
task builds one shard's graph. Queries are hash-partitioned into blocks, each block searches every
shard, and the per-shard top k are merged per query. No task holds more than one shard and one
block. Since every query searches every shard, shards grow with the table up to a task's capacity.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from panhouse.llm.batches import prepare_workers, concat_ranges
from panhouse.llm.pruned_graph import (
    NO_NODE,
    prepare_points,
    prepare_queries,
    beam_search,
    build_graph,
)
from panhouse.sources.scratch import materialize

DEGREE = 32
BUILD_WIDTH = 64
PRUNING_ALPHA = 1.2

# Beam width for up to SMALL_SHARD nodes. Above that, it scales with the square root of shard size.
SEARCH_WIDTH, SMALL_SHARD = 128, 10_000
# Maximum rows and vector components per task, applied separately to the index and the queries.
ROWS_PER_TASK = 100_000
VALUES_PER_TASK = 8_000_000

_INDEX_SCHEMA = (
    "shard int, node int, vec_id long, vector array<double>, edges array<int>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_QUERY_BATCH_SIZE = 256

# Takes a shard's vectors and edges, and returns a function mapping queries to candidate nodes.
_CandidateGenerator = Callable[
    [np.ndarray, np.ndarray], Callable[[np.ndarray], np.ndarray]
]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select `vec_id` and `vector` for rows with an ID and a finite, non-zero `embedding`."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        isnotnull("vec_id") & is_finite & exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _get_row_count_and_task_capacity(df: DataFrame) -> tuple[int, int]:
    """Return the total row count and the number of rows that fit in one task."""
    row_count, avg_dim = df.agg(F.count("*"), avg(size("embedding"))).first()
    return row_count, min(
        ROWS_PER_TASK, math.ceil(VALUES_PER_TASK / max(avg_dim or 1, 1))
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_buckets)).cast("int")


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def build_index(
    df: DataFrame,
    shard_rows: int | None = None,
    degree: int = DEGREE,
    beam_width: int = BUILD_WIDTH,
    alpha: float = PRUNING_ALPHA,
) -> DataFrame:
    """Materialize an index of each valid row's `shard`, `node`, `vec_id`, `vector` and `edges`.

    Identical vectors in a shard share a node, and duplicate rows are dropped. Vectors of different
    dimensions get separate graphs. Other columns are ignored, and empty input gives an empty index.
    """

    def build_shard(shard: pa.Table) -> pa.Table:
        vectors, nodes = np.unique(
            _to_matrix(shard["vector"]), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(vectors))
        edges = build_graph(prepare_points(vectors[order]), degree, beam_width, alpha)
        nodes = np.argsort(order)[nodes].astype(np.int32)
        columns = {name: shard[name] for name in ("shard", "vec_id", "vector")}
        return pa.table(
            {**columns, "node": nodes, "edges": _to_list_array(edges[nodes])}
        )

    prepare_workers(df.sparkSession)
    row_count, task_capacity = _get_row_count_and_task_capacity(df)
    shard_rows = shard_rows or min(
        max(SMALL_SHARD, 40 * math.isqrt(row_count)), task_capacity
    )
    num_shards = max(math.ceil(row_count / shard_rows), 1)
    vectors = select_valid_vectors(df).distinct()
    sharded = vectors.withColumns(
        {"shard": _hash_bucket(num_shards), "length": size("vector")}
    )
    grouped = sharded.repartitionById(num_shards, "shard").groupBy("shard", "length")
    return materialize(grouped.applyInArrow(build_shard, _INDEX_SCHEMA))


def _top_k_in_shard(
    shard: pa.Table, block: pa.Table, candidate_generator: _CandidateGenerator, k: int
) -> pa.Table:
    """Score each query's candidate nodes exactly and return its top k."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
        _, node_offsets, rows_per_node = np.unique(
            shard["node"], return_index=True, return_counts=True
        )
        ids = shard["vec_id"].to_numpy()
        vectors = _to_matrix(shard["vector"])[node_offsets]
        get_candidates = candidate_generator(
            vectors, _to_matrix(shard["edges"])[node_offsets]
        )
        for offset in range(0, len(block), _QUERY_BATCH_SIZE):
            batch = block.slice(offset, _QUERY_BATCH_SIZE)
            queries = _to_matrix(batch["vector"])
            for query_id, query, nodes in zip(
                batch["vec_id"].to_numpy(),
                queries,
                get_candidates(queries),
                strict=True,
            ):
                nodes = nodes[nodes != NO_NODE]
                # Ties go to smaller IDs, so only a vector's first k + 1 copies can be in the top k.
                counts = np.minimum(rows_per_node[nodes], k + 1)
                candidate_ids = ids[concat_ranges(node_offsets[nodes], counts)]
                scores = np.repeat((vectors[nodes] * query).sum(axis=1), counts)
                order = np.lexsort((candidate_ids, -scores))
                top_k = order[candidate_ids[order] != query_id][:k]
                results.append(
                    (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
                )
    columns = map(np.concatenate, zip(*results, strict=True))
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _search(
    index: DataFrame,
    queries: DataFrame,
    candidate_generator: _CandidateGenerator,
    k: int,
    block_rows: int | None,
) -> DataFrame:
    prepare_workers(index.sparkSession)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    query_count, task_capacity = _get_row_count_and_task_capacity(queries)
    num_blocks = max(math.ceil(query_count / (block_rows or task_capacity)), 1)

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_shard_and_block(df: DataFrame):
        keys = {
            "meeting": col("shard") * num_blocks + col("block"),
            "length": size("vector"),
        }
        return (
            df.withColumns(keys)
            .repartitionById(num_shards * num_blocks, "meeting")
            .groupBy(*keys)
        )

    query_blocks = (
        select_valid_vectors(queries)
        .distinct()
        .withColumn("block", _hash_bucket(num_blocks))
    )
    shard_results = (
        group_by_shard_and_block(index.withColumn("block", explode_range(num_blocks)))
        .cogroup(
            group_by_shard_and_block(
                query_blocks.withColumn("shard", explode_range(num_shards))
            )
        )
        .applyInArrow(
            lambda shard, block: _top_k_in_shard(shard, block, candidate_generator, k),
            _RESULT_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have a `vec_id` and an `embedding`. The score is the exact inner product in double
    precision, and ties go to the smaller ID. A query never matches its own ID or a vector of a
    different dimension, and returns fewer than `k` rows only if there are fewer candidates. Invalid
    and duplicate queries are dropped. A wider beam improves recall at a higher compute cost.
    """

    def make_graph_searcher(vectors: np.ndarray, edges: np.ndarray) -> Callable:
        points = prepare_points(vectors)
        search_width = beam_width or round(
            SEARCH_WIDTH * math.sqrt(max(len(points) / SMALL_SHARD, 1))
        )
        return lambda batch: beam_search(
            points, edges, prepare_queries(batch), max(search_width, k + 1)
        )

    return _search(index, queries, make_graph_searcher, k, block_rows)


def find_exact_neighbours(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int | None = None
) -> DataFrame:
    """Score every query against every vector, as a brute-force `find_nearest_neighbours`."""

    def make_brute_force_searcher(vectors: np.ndarray, _: np.ndarray) -> Callable:
        return lambda batch: np.broadcast_to(
            np.arange(len(vectors)), (len(batch), len(vectors))
        )

    return _search(index, queries, make_brute_force_searcher, k, block_rows)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact` is empty."""
    hits = approximate.select("query_id", "vec_id", lit(1).alias("hit"))
    recall = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return recall.fillna(1.0).first()[0]
