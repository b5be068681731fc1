"""Fixed-size sketches and samples: quantiles, distinct counts, frequent values and sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    row_number,
    when,
    xxhash64,
)

from panhouse.functions.clock import SECOND, date_of, period_no
from panhouse.functions.measures import finite
from panhouse.operators.sensors import aggregate_per_sensor, value_counts
from panhouse.schemas import (
    BINARY,
    BLOCK,
    DATE,
    LONG,
    MEASURES,
    STATE,
    TIME,
    build_schema,
)
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import make_scratch_path
from panhouse.sources.tables import TableLayout, Table

DAILY_SKETCHES = TableLayout(
    "daily sketch",
    build_schema(db_number=LONG, data=DATE, readings=LONG, sketch=BINARY),
    partition_by=["data"],
    sort_by=[BLOCK],
)

# 2**14 registers: at most 16 KB per sketch, and a standard error below 1 percent.
_SKETCH_BITS = 14


def estimate_operating_ranges(raw: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate each sensor's 1st, 50th and 99th percentiles per line and state.

    The relative rank error is at most `1 / accuracy`.
    """
    percentiles = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

    def build_quantile_aggs(sensor: str) -> dict[str, Column]:
        quantiles = percentile_approx(sensor, list(percentiles.values()), accuracy)
        return {"readings": count(sensor), "quantiles": quantiles}

    values = raw.withColumns({sensor: finite(sensor) for sensor in MEASURES})
    return (
        aggregate_per_sensor(values, ["fluxo", STATE], build_quantile_aggs)
        .filter(col("readings") > 0)
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )


def store_daily_sketches(raw: DataFrame, path: str) -> Table:
    """Write a HyperLogLog sketch of the distinct seconds with a reading, per block and day.

    Only the date partitions present in `raw` are overwritten.
    """
    sketches = raw.groupBy(BLOCK, date_of(TIME).alias("data")).agg(
        count("*").alias("readings"),
        hll_sketch_agg(period_no(TIME, SECOND), _SKETCH_BITS).alias("sketch"),
    )
    table = Table(raw.sparkSession, path, DAILY_SKETCHES)
    table.overwrite_partitions(sketches)
    return table


def estimate_reporting_seconds(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct seconds with a reading, per block and day.

    Each block also gets a rollup row with a null date that covers all days.
    """
    overall = sketches.groupBy(BLOCK).agg(
        F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        BLOCK,
        "data",
        "readings",
        hll_sketch_estimate("sketch").alias("seconds_estimate"),
    )


def find_frequent_values(raw: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find values that make up at least `1 / inverse_support` of a sensor's finite readings.

    The first pass finds a bounded set of candidates per sensor, with no false negatives. The second
    computes exact counts for those candidates only, which avoids shuffling the rare values.
    """
    # Adding 0.0 normalises -0.0 to 0.0.
    values = raw.select(*((finite(sensor) + 0.0).alias(sensor) for sensor in MEASURES))
    frequent_items = values.freqItems(
        list(MEASURES), support=0.8 / inverse_support
    ).first()
    candidates = {
        sensor: when(col(sensor).isin([v for v in items if v is not None]), col(sensor))
        for sensor, items in zip(MEASURES, frequent_items, strict=True)
    }
    totals = aggregate_per_sensor(
        values, [], lambda sensor: {"readings": count(sensor)}
    )
    return (
        value_counts(values.withColumns(candidates), [])
        .join(totals, "sensor")
        .filter(col("weight") * inverse_support >= col("readings"))
        .withColumnsRenamed({"value": "observed", "weight": "count_estimate"})
        .select("sensor", "observed", "readings", "count_estimate")
    )


def sample_strata(
    curated: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` rows per line, vessel and shift.

    Each row gets an inverse probability weight. Rows with the lowest seeded hashes are selected, so
    the sample is independent of storage order. Each task emits only its local top-k, which avoids
    shuffling a large stratum in full.
    """
    stratum_key = ["fluxo", "cozedor", "turno"]
    hash_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    sampled = curated.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = curated.groupBy(*stratum_key).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    columns = [
        "id_raw",
        "data",
        "hora",
        "turno",
        "fluxo",
        "cozedor",
        "brix",
        "stratum_rows",
    ]
    return sampled.join(stratum_sizes, stratum_key).select(
        *columns, weight.alias("weight")
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the operating range of every sensor per line and batch state."""
    return estimate_operating_ranges(read_table(spark, data_dir, "pan_raw"))


def approx_reporting_seconds(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate distinct seconds reported per vessel, daily and overall."""
    raw = read_table(spark, data_dir, "pan_raw")
    sketches = store_daily_sketches(raw, store or make_scratch_path(spark, "sketches"))
    return estimate_reporting_seconds(sketches.read())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent values for each sensor, such as fault codes."""
    return find_frequent_values(read_table(spark, data_dir, "pan_raw"))


def stratified_reading_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 random readings per vessel and shift for manual inspection."""
    return sample_strata(read_table(spark, data_dir, "pan_curated"))
