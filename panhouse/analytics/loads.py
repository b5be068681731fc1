"""Incremental load monitoring: backlog, skipped rows and reconciliation between layers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from panhouse.functions.plant import line_of, local_number, with_line_offset
from panhouse.operators.curation import BATCH_SIZE, curate, high_mark
from panhouse.operators.shift_kpis import GROUP_CAP, with_chunk_numbers
from panhouse.schemas import BLOCK, SHIFT_GROUP_KEYS, TIME, VALUE_COLUMNS
from panhouse.sources.dataset import read_table, read_tables
from panhouse.sources.scratch import materialize, make_scratch_path


def audit_vessel_numbers(raw: DataFrame) -> DataFrame:
    """List each block's vessel numbers in the raw table and the curated numbers they map to.

    `numbering` shows whether the collector applied the line offset (plant), omitted it (local) or
    wrote another value (other). `is_shared` flags curated numbers that multiple blocks map to.
    """
    line = line_of(BLOCK)
    local_vessel = local_number(BLOCK)
    line_matches = col("fluxo") == line
    numbering = (
        when(line_matches & (col("cozedor") == col("plant_number")), "plant")
        .when(line_matches & (col("cozedor") == local_vessel), "local")
        .otherwise("other")
    )
    vessel_window = Window.partitionBy("curated_cozedor")
    return (
        raw.groupBy(BLOCK, "fluxo", "cozedor")
        .agg(count("*").alias("readings"))
        .withColumn("plant_number", with_line_offset(local_vessel, line))
        .withColumn("numbering", numbering)
        .withColumn("curated_cozedor", with_line_offset("cozedor", "fluxo"))
        .withColumn(
            "is_shared",
            F.min(BLOCK).over(vessel_window) < F.max(BLOCK).over(vessel_window),
        )
    )


def summarise_backlog(
    raw: DataFrame, curated: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return a single-row summary of the pending, loaded and skipped raw readings."""
    first_id, mark = curated.agg(F.min("id_raw"), zeroifnull(F.max("id_raw"))).first()
    # Only raw ids within the curated range can have been loaded, so filter before joining.
    candidates = raw.select(col("id").alias("id_raw")).filter(
        col("id").between(first_id, mark)
    )
    loaded_count = (
        candidates.join(curated, "id_raw", "semi").select(count("*")).scalar()
    )
    is_pending = col("id") > mark
    totals = raw.agg(
        count("*").alias("raw_rows"),
        count_if(is_pending).alias("pending_rows"),
        F.min(when(is_pending, col(TIME))).alias("oldest_pending_at"),
        F.max(when(is_pending, col(TIME))).alias("newest_pending_at"),
    )
    return totals.withColumn("loaded_rows", loaded_count).select(
        lit(mark).cast("long").alias("high_mark"),
        "raw_rows",
        "pending_rows",
        "loaded_rows",
        (col("raw_rows") - col("pending_rows") - col("loaded_rows")).alias(
            "skipped_rows"
        ),
        ceil(col("pending_rows") / batch_size).alias("batches_needed"),
        "oldest_pending_at",
        "newest_pending_at",
    )


def plan_kpi_run(
    curated: DataFrame, mark: int, chunk_size: int = GROUP_CAP
) -> DataFrame:
    """Return shift groups with rows above the high-water mark, numbered in processing order.

    Previously processed groups that receive late-arriving rows are flagged as `reopened`.
    """
    is_new = col("id_raw") > mark
    groups = materialize(
        curated.groupBy(*SHIFT_GROUP_KEYS)
        .agg(count_if(is_new).alias("new_rows"), count_if(~is_new).alias("old_rows"))
        .filter(col("new_rows") > 0)
        .withColumn("reopened", col("old_rows") > 0)
    )
    group_count = groups.select(count("*")).scalar()
    return with_chunk_numbers(groups, chunk_size).withColumn(
        "total_groups", group_count
    )


def get_midpoint_id(curated: DataFrame) -> int:
    """Return the midpoint of the table's raw id range, or 0 if the table is empty."""
    min_id, max_id = curated.agg(F.min("id_raw"), F.max("id_raw")).first()
    return 0 if min_id is None else (min_id + max_id) // 2


def classify_readings(raw: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the date and reconciliation status of every raw id in either table.

    Ids in both tables are `equal` or `changed`, and curated-only ids are `purged`. Raw-only ids are
    `pending` above the high-water mark and `missed` below it. Pending rows skip the comparison.
    """
    mark = high_mark(curated, "id_raw")
    expected = curate(raw)
    payload = struct("data", "fluxo", "cozedor", *VALUE_COLUMNS)
    source = expected.filter(col("id_raw") <= mark).select(
        "id_raw", payload.alias("due")
    )
    target = curated.groupBy("id_raw").agg(
        F.min(payload).alias("stored"),
        (F.min(payload) == F.max(payload)).alias("consistent"),
    )
    status = (
        when(isnull("due"), "purged")
        .when(isnull("stored"), "missed")
        .when(col("consistent") & (col("due") == col("stored")), "equal")
        .otherwise("changed")
    )
    compared = source.join(target, "id_raw", "full").select(
        "id_raw",
        coalesce("due.data", "stored.data").alias("data"),
        status.alias("status"),
    )
    pending = expected.filter(col("id_raw") > mark).select(
        "id_raw", "data", lit("pending")
    )
    return compared.union(pending)


def reconcile(raw: DataFrame, curated: DataFrame, differences_path: str) -> DataFrame:
    """Count readings per day and status, and write missed and changed ids to a new directory."""
    is_difference = col("status").isin("missed", "changed")
    # Compute both outputs in one pass: keep one row per differing id and aggregate the rest.
    status_counts = materialize(
        classify_readings(raw, curated)
        .groupBy(
            "data", "status", when(is_difference, col("id_raw")).alias("differing_id")
        )
        .agg(
            count("*").alias("ids"),
            F.min("id_raw").alias("low"),
            F.max("id_raw").alias("high"),
        )
    )
    differences = status_counts.filter(is_difference).withColumnRenamed(
        "differing_id", "id_raw"
    )
    differences.select("id_raw", "data", "status").write.parquet(differences_path)
    return status_counts.groupBy("data", "status").agg(
        F.sum("ids").alias("readings"),
        F.min("low").alias("first_id"),
        F.max("high").alias("last_id"),
    )


def vessel_numbering_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each block's vessel number is mapped from the raw to the curated table.

    Shows where inconsistent numbering splits one vessel's KPIs or merges those of two vessels.
    """
    return audit_vessel_numbers(read_table(spark, data_dir, "pan_raw"))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the curation high-water mark and the number of pending and skipped raw rows."""
    return summarise_backlog(*read_tables(spark, data_dir, "pan_raw", "pan_curated"))


def impacted_groups(
    spark: SparkSession, data_dir: str, mark: int | None = None
) -> DataFrame:
    """Plan a KPI run from a high-water mark, which defaults to the midpoint of the curated ids."""
    curated = read_table(spark, data_dir, "pan_curated")
    return plan_kpi_run(curated, get_midpoint_id(curated) if mark is None else mark)


def layer_reconciliation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile the raw and curated tables and count the differences per day.

    Returns one row per day and status. Missed and changed ids are written to a separate directory.
    """
    raw, curated = read_tables(spark, data_dir, "pan_raw", "pan_curated")
    return reconcile(raw, curated, store or make_scratch_path(spark, "differences"))
