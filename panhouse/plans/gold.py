"""Gold: enrich each new day's silver readings with brix KPIs and store them by calendar day."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from panhouse.functions.clock import DateBound, Days, in_date_range, is_in_days
from panhouse.functions.names import date_in_name, contains_date_pattern, silver_path
from panhouse.operators.gold import (
    GOLD_COLUMNS,
    SILVER_FILE,
    compute_brix_kpis,
    enrich_with_kpis,
)
from panhouse.operators.lookups import KEY_ROWS
from panhouse.operators.sequences import with_row_numbers
from panhouse.plans.bad_files import report_bad_files
from panhouse.schemas import SILVER, extend_schema, require_columns, cast_to_schema
from panhouse.session import session_setting
from panhouse.sources import files, layers
from panhouse.sources.bookmarks import Bookmark, parse_bookmark
from panhouse.sources.dataset import read_table, get_table_path
from panhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    make_scratch_path,
    scratch_scope,
)
from panhouse.sources.tables import Source, Table, create_empty_df

# Bookmark date used before the first load.
DEFAULT_BOOKMARK_DATE = date(1900, 1, 1)

# Default starting bookmark for the named queries.
SEASON_BOOKMARK = '{"last_day": "2026-07-27"}'

_BOOKMARK_FIELDS = {"last_day": date.fromisoformat}


@dataclass(frozen=True)
class GoldReport:
    """The file dates processed by a run, with counts of rows written and files skipped."""

    days: tuple[date, ...] = ()
    rows: int = 0
    files_with_impossible_dates: int = 0


def get_day_bookmark(gold: Table) -> Bookmark:
    """Return the gold table's bookmark, whose `last_day` is the latest file date loaded."""
    return Bookmark(gold.spark, gold.control_file("watermark.json"), _BOOKMARK_FIELDS)


def get_last_loaded_day(gold: Table) -> date:
    """Return the bookmark date, or 1900-01-01 if the bookmark is missing. Raise if it is corrupt."""
    state = get_day_bookmark(gold).load()
    return state["last_day"] if state else DEFAULT_BOOKMARK_DATE


def _scan_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver with an explicit schema so optional columns load from any file that has them."""
    if files.exists(spark, path) and files.find_first_data_entry(spark, path) is None:
        return create_empty_df(spark, SILVER)
    # pandas stores `data_ref` in nanoseconds, which Spark has no type for. Gold does not need it.
    with session_setting(spark, "spark.sql.legacy.parquet.nanosAsLong", "true"):
        inferred_schema = spark.read.parquet(path).drop("data_ref").schema
    excluded = {*inferred_schema.names, *SILVER_FILE, "data_ref"}
    optional_fields = {
        field.name: field.dataType for field in SILVER if field.name not in excluded
    }
    df = spark.read.schema(extend_schema(inferred_schema, **optional_fields)).parquet(
        path
    )
    if "source_file" in df.columns:
        return df
    return df.withColumn("source_file", col("_metadata.file_name"))


def read_silver(spark: SparkSession, silver: Source) -> DataFrame:
    """Read silver readings with `source_file` and `file_date`, filling missing columns with null.

    Other tools write one named file per source in `cozedor=N` partitions, with varying schemas.
    For those files, the file name is used as `source_file`.
    """
    df = silver if isinstance(silver, DataFrame) else _scan_silver(spark, silver)
    require_columns(df, SILVER_FILE, "silver")
    if "file_date" not in df.columns:
        df = df.withColumn("file_date", date_in_name("source_file"))
    return cast_to_schema(df, layers.SILVER.schema).where(isnotnull("source_file"))


def _report_invalid_dates(readings: DataFrame, strict: bool) -> int:
    undated_files = readings.where(isnull("file_date")).select("source_file").distinct()
    invalid_files = undated_files.where(contains_date_pattern("source_file"))
    count, example = invalid_files.agg(F.count("*"), F.min("source_file")).first()
    report_bad_files(count, "are named for impossible dates", example, strict)
    return count


def _overwrite_days(
    gold: Table,
    readings: DataFrame,
    columns: Sequence[str],
    full_refresh_days: Days = None,
) -> tuple[tuple[date, ...], int]:
    """Overwrite gold rows by source file, or all rows for `full_refresh_days` if given."""
    file_date = date_in_name("source_file")
    with scratch_scope(gold.spark):
        kpis, metrics = materialize_with_metrics(
            compute_brix_kpis(readings),
            days=collect_set(file_date),
            rows=zeroifnull(F.sum(KEY_ROWS)),
        )
        days = tuple(sorted(full_refresh_days or metrics.days))
        if not days:
            return days, 0
        enriched = enrich_with_kpis(
            readings, kpis.withColumn("file_date", file_date), columns, metrics.rows
        )
        keys = None if full_refresh_days else kpis.select("source_file")
        return days, gold.replace(enriched, keys, is_in_days("file_date", days))


def load_gold(
    spark: SparkSession,
    silver: Source,
    gold_path: str,
    lookback_days: int = 1,
    columns: Sequence[str] = GOLD_COLUMNS,
    strict: bool = False,
    on_stored: Callable[[GoldReport], None] | None = None,
    changed: Days = None,
) -> GoldReport:
    """Overwrite the gold rows for all silver files dated after the bookmark minus the lookback.

    The export includes the incomplete current day, so the bookmark date is reloaded by default.
    If `changed` is given, only those file dates are loaded, regardless of the bookmark.

    Undated files are skipped. Invalid dates are logged as errors, or fail the run if `strict`.
    `on_stored` is called after the write and before saving the bookmark, which never moves back.
    """
    gold = Table(spark, gold_path, layers.GOLD)
    last_day = get_last_loaded_day(gold)
    readings = read_silver(spark, silver)
    includes_undated = changed is None or None in changed
    invalid_file_count = (
        _report_invalid_dates(readings, strict) if includes_undated else 0
    )
    if changed is None:
        date_filter = col("file_date") > max(
            last_day - timedelta(days=lookback_days), DEFAULT_BOOKMARK_DATE
        )
    else:
        changed = [day for day in changed if day]
        date_filter = is_in_days("file_date", changed)
    days, row_count = _overwrite_days(
        gold, readings.where(date_filter), columns, changed
    )
    report = GoldReport(days, row_count, invalid_file_count)
    if days:
        if on_stored:
            on_stored(report)
        get_day_bookmark(gold).save(last_day=max(last_day, *days))
    return report


def reload_gold(
    spark: SparkSession,
    silver: Source,
    gold_path: str,
    start: DateBound,
    end: DateBound,
    columns: Sequence[str] = GOLD_COLUMNS,
) -> GoldReport:
    """Reload a file date range for late data outside the lookback. The bookmark is unchanged."""
    readings = read_silver(spark, silver).where(
        col("file_date") > DEFAULT_BOOKMARK_DATE
    )
    in_range_df = readings.where(in_date_range("file_date", start, end))
    return GoldReport(
        *_overwrite_days(Table(spark, gold_path, layers.GOLD), in_range_df, columns)
    )


def pending_files(silver: DataFrame, last_day: date) -> DataFrame:
    """Return each silver file's load status and queue position, plus the next bookmark date."""
    status = (
        when(~contains_date_pattern("source_file"), "undated")
        .when(isnull("file_date"), "bad_date")
        .when(col("file_date") > last_day, "pending")
        .otherwise("done")
    )
    listing = materialize(
        silver.groupBy(*SILVER_FILE)
        .agg(F.count("*").alias("row_count"))
        .withColumn("silver_path", silver_path("cozedor", "source_file"))
        .withColumn("file_date", date_in_name("source_file"))
        .withColumn("status", status)
    )
    is_pending = col("status") == "pending"
    queue = with_row_numbers(
        listing.where(is_pending), ["file_date", "silver_path"], "queue_no"
    )
    next_last_day = listing.select(greatest(F.max("file_date"), lit(last_day))).scalar()
    all_files = queue.unionByName(listing.where(~is_pending), allowMissingColumns=True)
    return all_files.withColumn("next_last_day", next_last_day)


def lake_gold_incremental(
    spark: SparkSession, data_dir: str, bookmark: str = SEASON_BOOKMARK
) -> DataFrame:
    """Load the silver files dated after the bookmark into a scratch gold table and return it."""
    gold = Table(spark, make_scratch_path(spark, "gold"), layers.GOLD)
    get_day_bookmark(gold).save(**parse_bookmark(bookmark, _BOOKMARK_FIELDS))
    load_gold(spark, get_table_path(data_dir, "pan_silver"), gold.path, lookback_days=0)
    return gold.read()


def silver_pending_files(
    spark: SparkSession, data_dir: str, bookmark: str = SEASON_BOOKMARK
) -> DataFrame:
    """Return the plan for the next gold run: which silver files are pending, and in what order."""
    last_day = parse_bookmark(bookmark, _BOOKMARK_FIELDS)["last_day"]
    return pending_files(read_table(spark, data_dir, "pan_silver"), last_day)
