"""Operating regimes: k-means clusters of the readings, found without the controller's state codes.

Initial centroids are fitted on a grid of weighted cells, which stays small at any polling rate.
They are then refined on the full readings, which normally converges in two iterations.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.measures import is_plausible
from panhouse.models.store import load_model_card, save_model_card
from panhouse.schemas import BLOCK
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import (
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)

SENSORS = ("temperatura", "pressao_vacuo", "brix", "nivel", "vazao_vapor")

_CELLS_PER_DEVIATION = 5
_TRIALS_PER_REGIME = 5

Point = Sequence[float]


@dataclass(frozen=True)
class Regimes:
    """Feature scaling, the centroids used for assignment (`seeds`) and cluster means (`centres`)."""

    means: Point
    scales: Point
    seeds: Sequence[Point]
    centres: Sequence[Point]


def _filter_valid_readings(raw: DataFrame) -> DataFrame:
    for sensor in SENSORS:
        raw = raw.filter(is_plausible(sensor))
    return raw


def _standardise(raw: DataFrame, means: Point, scales: Point) -> DataFrame:
    columns = zip(SENSORS, means, scales, strict=True)
    return _filter_valid_readings(raw).withColumns(
        {s: (col(s) - mean) * scale for s, mean, scale in columns}
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        diffs = [
            f"({name} - {value!r}D)"
            for name, value in zip(SENSORS, centroid, strict=True)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _aggregate_clusters(
    points: DataFrame, regime: Column, *extra_aggs: Column
) -> list[Row]:
    """Collect the total `weight` and weighted `mean` of each non-empty cluster, in `regime` order."""
    weight = col("weight")
    mean = array(*(F.sum(weight * col(name)) / F.sum(weight) for name in SENSORS))
    groups = points.groupBy(regime.alias("regime"))
    return sorted(
        groups.agg(
            F.sum(weight).alias("weight"), mean.alias("mean"), *extra_aggs
        ).collect()
    )


def _merged(clusters: list[Row], num_clusters: int) -> list[Point]:
    """Merge clusters by Ward's method until `num_clusters` remain, and return their centroids."""

    def ward_distance(pair: tuple[Row, Row]) -> float:
        left, right = pair
        return np.sum(np.subtract(left.mean, right.mean) ** 2) / (
            1 / left.weight + 1 / right.weight
        )

    while len(clusters) > num_clusters:
        pair = min(combinations(clusters, 2), key=ward_distance)
        weights = [cluster.weight for cluster in pair]
        mean = np.average(
            [cluster.mean for cluster in pair], axis=0, weights=weights
        ).tolist()
        clusters = [c for c in clusters if c not in pair] + [
            Row(weight=sum(weights), mean=mean)
        ]
    return sorted(cluster.mean for cluster in clusters)


def _run_kmeans(
    points: DataFrame, centroids: Sequence[Point], tolerance: float, max_iterations: int
) -> tuple[Sequence[Point], Sequence[Point]]:
    """Run Lloyd's algorithm until at most a `tolerance` fraction of the weight is reassigned.

    Returns the seeds used for assignment and the centroids of the resulting clusters.
    """
    seeds = None
    for _ in range(max_iterations):
        is_reassigned = (
            _nearest_centroid(centroids) != _nearest_centroid(seeds)
            if seeds
            else lit(True)
        )
        reassigned_weight = F.sum(
            when(is_reassigned, col("weight")).otherwise(0)
        ).alias("moved")
        clusters = _aggregate_clusters(
            points, _nearest_centroid(centroids), reassigned_weight
        )
        if seeds and sum(c.moved for c in clusters) <= tolerance * sum(
            c.weight for c in clusters
        ):
            return seeds, centroids
        seeds, centroids = [centroids[c.regime] for c in clusters], [
            c.mean for c in clusters
        ]
    raise ArithmeticError(f"the regimes did not settle in {max_iterations} passes")


def _fit_grid_centroids(
    points: DataFrame, num_clusters: int, tolerance: float, max_iterations: int
) -> Sequence[Point]:
    """Fit centroids on the grid, over-clustering then merging so outliers don't form a regime."""
    grid = [floor(col(name) * _CELLS_PER_DEVIATION) for name in SENSORS]
    means = [F.round(avg(name), 9).alias(name) for name in SENSORS]
    grouped = points.groupBy(*grid).agg(*means, F.sum("weight").alias("weight"))
    with scratch_scope(points.sparkSession):
        sorted_cells = grouped.select(*SENSORS, "weight").sortWithinPartitions(*SENSORS)
        cells, metrics = materialize_with_metrics(sorted_cells, cells=count("*"))
        if metrics.cells <= num_clusters:
            return sorted(map(list, cells.select(*SENSORS).collect()))
        vectors = cells.withColumn("features", array_to_vector(array(*SENSORS)))
        kmeans = KMeans(
            k=num_clusters * _TRIALS_PER_REGIME, weightCol="weight", maxIter=2, seed=0
        )
        candidates = _aggregate_clusters(
            kmeans.fit(vectors).transform(vectors), col("prediction")
        )
        return _run_kmeans(
            cells, _merged(candidates, num_clusters), tolerance, max_iterations
        )[1]


def fit_regimes(
    raw: DataFrame,
    model_path: str,
    num_clusters: int = 6,
    tolerance: float = 0.01,
    max_iterations: int = 100,
) -> None:
    """Fit and save the regime model.

    At most a `tolerance` fraction of the readings end up closer to another regime's centroid.
    """
    stddevs = [when(F.min(name) < F.max(name), stddev_pop(name)) for name in SENSORS]
    row_count, means, scales = (
        _filter_valid_readings(raw)
        .agg(
            count("*"),
            array(*(zeroifnull(avg(name)) for name in SENSORS)),
            array(*(zeroifnull(try_divide(lit(1), stddev)) for stddev in stddevs)),
        )
        .first()
    )
    points = _standardise(raw, means, scales).withColumn("weight", lit(1))
    if row_count:
        centroids = _fit_grid_centroids(points, num_clusters, tolerance, max_iterations)
        seeds, centroids = _run_kmeans(points, centroids, tolerance, max_iterations)
    else:
        seeds = centroids = [[0.0] * len(SENSORS)]
    save_model_card(
        raw.sparkSession, model_path, **asdict(Regimes(means, scales, seeds, centroids))
    )


def assign_regimes(raw: DataFrame, model_path: str) -> DataFrame:
    """Return each valid reading's `regime` and standardised `distance` from its centroid."""
    model = Regimes(**load_model_card(raw.sparkSession, model_path))
    distance = sqrt(_squared_distances(model.centres)[col("regime")])
    return (
        _standardise(raw, model.means, model.scales)
        .withColumn("regime", _nearest_centroid(model.seeds))
        .select("id", BLOCK, "regime", distance.alias("distance"))
    )


def operating_regimes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Cluster the readings into six operating regimes to cross-check the state codes.

    Returns one row per valid reading, with its distance from its regime's centroid.
    """
    raw = read_table(spark, data_dir, "pan_raw")
    model_path = store or make_scratch_path(spark, "regimes")
    fit_regimes(raw, model_path)
    return assign_regimes(raw, model_path)
