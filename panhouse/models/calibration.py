"""Calibrate each brix probe against laboratory results using Huber regression.

The loss is quadratic for small residuals and linear for large ones, which bounds the influence of
a mistyped result. All blocks are fitted together. Each iteration evaluates several candidate lines
per block and keeps the best. Pairs are aggregated map-side and never collected by block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    signum,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import is_finite
from panhouse.operators.lookups import join_lookup
from panhouse.operators.timeline import join_reading_asof
from panhouse.schemas import BLOCK
from panhouse.sources.dataset import read_tables
from panhouse.sources.scratch import materialize, materialize_with_metrics

# The brix range in which the probes are meant to be accurate.
PROBE_RANGE = (50, 100)

# Hessian weight that each candidate step gives to residuals on the linear part of the loss. 1 is
# iteratively reweighted least squares, which never overshoots; near 0 it becomes Newton's method.
_DAMPING_FACTORS = (1.0, 0.3, 0.1, 0.03, 0.01, 1e-3, 1e-4, 1e-6, 1e-9)
_CONVERGENCE_TOLERANCE = 1e-11


def calibration_pairs(samples: DataFrame, raw: DataFrame) -> DataFrame:
    """Pair each sample's `brix_lab` with the `online` brix as of its sampling time."""
    matched = join_reading_asof(samples.filter(is_finite("brix_lab")), raw, ["brix"])
    pairs = matched.select(
        "sample_id", BLOCK, col("reading.brix").alias("online"), "brix_lab"
    )
    return pairs.filter(col("online").between(*PROBE_RANGE))


def _line(level: Column, slope: Column) -> Column:
    """Build a struct of a line's `level` (its value at the block's mean online brix) and `slope`."""
    return struct(level.alias("level"), slope.alias("slope"))


def _select_best_candidates(
    pairs: DataFrame, fits: DataFrame, num_blocks: int
) -> DataFrame:
    """Return each block's lowest-`loss` candidate, with gradient and Hessian sums for its update."""
    x = col("online") - col("centre")
    residual = col("brix_lab") - col("level") - col("slope") * x
    abs_error = F.abs(residual)
    influence = when(abs_error <= 1, residual).otherwise(signum(residual))
    weights = {
        "near": (abs_error <= 1).cast("double"),
        "far": when(abs_error > 1, 1 / abs_error).otherwise(0.0),
    }
    powers = [lit(1.0), x, x * x]
    terms = {
        "loss": influence * (residual - influence / 2),
        "pull0": influence,
        "pull1": influence * x,
    }
    terms |= {
        f"{k}{p}": w * power
        for k, w in weights.items()
        for p, power in enumerate(powers)
    }
    block_columns = fits.drop("trials").columns
    return (
        join_lookup(pairs, fits, [BLOCK], spread_by="sample_id", size=num_blocks)
        .select(*block_columns, "online", "brix_lab", inline(array_distinct("trials")))
        .groupBy(*block_columns, "level", "slope")
        .agg(*alias_columns({name: F.sum(term) for name, term in terms.items()}))
        .groupBy(*block_columns)
        .agg(F.min(struct(*terms, "level", "slope")).alias("best"))
        .select(*block_columns, "best.*")
    )


def _damped_update(damping: Column) -> Column:
    h0, h1, h2 = (
        col(f"near{power}") + damping * col(f"far{power}") for power in range(3)
    )
    g0, g1 = col("pull0"), col("pull1")
    determinant = h0 * h2 - h1 * h1
    return _line(
        col("level") + zeroifnull(try_divide(h2 * g0 - h1 * g1, determinant)),
        col("slope") + zeroifnull(try_divide(h0 * g1 - h1 * g0, determinant)),
    )


def fit_huber_lines(
    pairs: DataFrame, min_pairs: int = 5, max_iterations: int = 100
) -> DataFrame:
    """Fit a Huber line per block with at least `min_pairs` pairs and two distinct online values."""
    pairs = materialize(pairs)
    initial_fits = (
        pairs.groupBy(BLOCK)
        .agg(
            count("*").alias("pairs"),
            avg("online").alias("centre"),
            (F.min("online") < F.max("online")).alias("varies"),
        )
        .filter(col("varies") & (col("pairs") >= min_pairs))
        .drop("varies")
        .withColumn("last_loss", lit(float("inf")))
        .withColumn("trials", array(_line(col("centre"), lit(1.0))))
    )
    improved = col("last_loss") - col("loss") > _CONVERGENCE_TOLERANCE * (
        col("loss") + 1
    )
    candidates = array_append(
        transform(lit(list(_DAMPING_FACTORS)), _damped_update),
        _line(col("level"), col("slope")),
    )
    fits, metrics = materialize_with_metrics(initial_fits, moving=count("*"))
    converged = []
    for _ in range(max_iterations):
        best, metrics = materialize_with_metrics(
            _select_best_candidates(pairs, fits, metrics.moving),
            moving=count_if(improved),
        )
        converged.append(best.filter(~improved))
        if not metrics.moving:
            intercept = col("level") - col("slope") * col("centre")
            lines = reduce(DataFrame.unionByName, converged)
            return lines.select(
                BLOCK, "pairs", "slope", intercept.alias("intercept"), "loss"
            )
        unconverged = best.filter(improved).withColumns(
            {"last_loss": col("loss"), "trials": candidates}
        )
        fits = unconverged.select(*fits.columns)
    blocks = [block for (block,) in fits.select(BLOCK).orderBy(BLOCK).take(20)]
    raise ArithmeticError(
        f"{metrics.moving} blocks did not settle in {max_iterations} passes, among them {blocks}"
    )


def robust_brix_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each probe's calibration line: laboratory brix = intercept + slope * online brix."""
    samples, raw = read_tables(spark, data_dir, "lab_samples", "pan_raw")
    return fit_huber_lines(calibration_pairs(samples, raw))
