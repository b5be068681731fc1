"""Connected components of a graph stored as an edge list.

Iterations alternate the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), and the edge count never grows. To handle skew, a high-degree node's
edges are partially aggregated before each aggregation and split across tasks in each join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, greatest, least

from panhouse.sources.scratch import materialize, materialize_with_metrics


def _find_min_roots(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's minimum root as `lowest`, and the number of nodes with multiple roots.

    The result is materialized because Spark only splits a skewed join between two plain shuffles.
    """
    has_multiple_roots = (F.min("root") < F.max("root")).alias("is_torn")
    roots, metrics = materialize_with_metrics(
        edges.groupBy("node").agg(F.min("root").alias("lowest"), has_multiple_roots),
        torn=count_if("is_torn"),
    )
    return roots.drop("is_torn"), metrics.torn


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the smallest ID in its component. Roots have no row.

    `edges` has two columns of node IDs. Self-loops, duplicates and edges with a null endpoint are
    ignored.
    """
    endpoints = [
        greatest(*edges.columns).alias("node"),
        least(*edges.columns).alias("root"),
    ]
    edges = materialize(edges.select(*endpoints).filter("node != root"))
    while True:
        min_roots, multi_root_count = _find_min_roots(edges)
        joined, metrics = materialize_with_metrics(
            edges.join(min_roots.withColumnRenamed("node", "root"), "root", "left"),
            lifted=count("lowest"),
        )
        if not multi_root_count and not metrics.lifted:
            return min_roots.toDF("node", "root")
        edges = joined.select("node", coalesce("lowest", "root").alias("root"))
        if multi_root_count:
            min_roots, _ = _find_min_roots(edges)
            root_edges = (
                edges.join(min_roots, "node")
                .filter("root != lowest")
                .select("root", "lowest")
            )
            edges = materialize(min_roots.union(root_edges).toDF("node", "root"))
