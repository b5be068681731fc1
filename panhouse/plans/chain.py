"""Orchestrate the seven pipeline stages. Each reads the stored output of its upstream stage.

    frames -> raw -> curated -> shift KPIs
                        '-> daily CSV -> bronze -> silver -> gold

Every stage is idempotent, so an interrupted pipeline is resumed by rerunning it. The stages after
curation are incremental: each processes only the days whose input has changed.
"""

import logging
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from panhouse.functions.clock import DateBound, Days, date_of
from panhouse.functions.columns import alias_columns
from panhouse.functions.names import EXPORT_FOLDER, LANDING_PREFIX
from panhouse.operators.curation import curate, filter_loadable
from panhouse.operators.frames import Numbering
from panhouse.operators.shift_kpis import GROUP_CAP
from panhouse.operators.silver import parse_object_headers, parse_lines
from panhouse.plans.bronze import land_objects
from panhouse.plans.curation import load_curated
from panhouse.plans.export import export_days
from panhouse.plans.gold import get_last_loaded_day, load_gold, reload_gold
from panhouse.plans.ingest import ingest_frames
from panhouse.plans.shift_kpis import (
    KpiReport,
    correct_shift_kpis,
    load_shift_kpis,
    read_shift_kpis,
)
from panhouse.plans.silver import load_silver
from panhouse.sources import files, layers
from panhouse.sources.changes import (
    Versions,
    changed_days,
    get_table_versions,
    compute_daily_versions,
)
from panhouse.sources.daily_csv import read_daily_csv
from panhouse.sources.dataset import get_table_path
from panhouse.sources.layers import Locations
from panhouse.sources.objects import list_objects
from panhouse.sources.scratch import materialize, make_scratch_path, scratch_scope
from panhouse.sources.tables import Table

log = logging.getLogger(__name__)

PLANT_STAGES = ("ingest", "curate", "shift_kpis")
LAKE_STAGES = ("export", "bronze", "silver", "gold")
STAGES = PLANT_STAGES + LAKE_STAGES


@dataclass(frozen=True)
class ChainOptions:
    """Configuration for the pipeline stages.

    `prefix` is the export store folder that the export writes to and bronze reads from. Setting
    `start` or `end` makes the lake stages reprocess every day in that range, changed or not.
    """

    numbering: Numbering = "plant"
    batch_size: int | None = None
    group_cap: int | None = GROUP_CAP
    processed_at: datetime | None = None
    prefix: str | None = None
    start: DateBound = None
    end: DateBound = None
    strict: bool = False

    @property
    def export_folder(self) -> str:
        """The store folder that daily exports are written to."""
        return f"{self.prefix.strip('/')}/" if self.prefix else EXPORT_FOLDER

    @property
    def landing_prefix(self) -> str:
        """The key prefix that bronze ingests. The default includes the export folder's siblings."""
        return self.export_folder if self.prefix else LANDING_PREFIX


def _update_kpis(
    spark: SparkSession, at: Locations, options: ChainOptions
) -> KpiReport:
    """Load KPIs for new ids, then correct for rows a stream or repair added below the bookmark."""
    curated = Table(spark, at.curated, layers.CURATED)
    is_first_load = not Table(spark, at.shift_kpis, layers.SHIFT_KPIS).has_data()
    with changed_days(
        spark, at.shift_kpis, get_table_versions(curated, "data")
    ) as days:
        curated_df = curated.read()
        processed_at = options.processed_at
        report = load_shift_kpis(
            spark, curated_df, at.shift_kpis, options.group_cap, processed_at
        )
        if days and not is_first_load:
            report += correct_shift_kpis(
                spark, curated_df, at.shift_kpis, days, processed_at
            )
    return report


def _lake_input(
    spark: SparkSession, stage: str, at: Locations, options: ChainOptions
) -> tuple[str, Versions]:
    """Return a lake stage's output path and the per-day versions of its input."""
    match stage:
        case "export":
            target = files.join(at.export, options.export_folder)
            return target, get_table_versions(
                Table(spark, at.curated, layers.CURATED), "data"
            )
        case "bronze":
            with scratch_scope(spark):
                listing = list_objects(spark, at.export, options.landing_prefix)
                return at.bronze, compute_daily_versions(listing, col("file_date"))
        case "silver":
            return at.silver, get_table_versions(
                Table(spark, at.bronze, layers.BRONZE), "file_date"
            )
    return at.gold, get_table_versions(
        Table(spark, at.silver, layers.SILVER), "file_date"
    )


def _load_lake(
    spark: SparkSession, stage: str, at: Locations, options: ChainOptions, days: Days
) -> object:
    date_args = {"start": options.start, "end": options.end, "days": days}
    match stage:
        case "export":
            curated = Table(spark, at.curated, layers.CURATED).read()
            return export_days(
                spark, curated, at.export, folder=options.export_folder, **date_args
            )
        case "bronze":
            return land_objects(
                spark, at.export, at.bronze, options.landing_prefix, **date_args
            )
        case "silver":
            bronze = Table(spark, at.bronze, layers.BRONZE).read()
            return load_silver(
                spark,
                bronze,
                at.silver,
                at.line_quarantine,
                strict=options.strict,
                **date_args,
            )
    silver = Table(spark, at.silver, layers.SILVER).read()
    if days is None:
        return reload_gold(spark, silver, at.gold, options.start, options.end)
    return load_gold(spark, silver, at.gold, strict=options.strict, changed=days)


def run_stage(
    spark: SparkSession, stage: str, at: Locations, options: ChainOptions
) -> dict:
    """Run one stage and return its report. Incremental lake runs also report the changed `days`."""
    if stage not in STAGES:
        raise ValueError(f"unknown stage {stage!r}; the stages are {list(STAGES)}")
    if stage == "ingest":
        report = ingest_frames(
            spark, at.frames, at.raw, at.frame_quarantine, options.numbering
        )
        return asdict(report)
    if stage == "curate":
        raw = Table(spark, at.raw, layers.RAW).read()
        return asdict(load_curated(spark, raw, at.curated, options.batch_size))
    if stage == "shift_kpis":
        return asdict(_update_kpis(spark, at, options))
    if options.start or options.end:
        return asdict(_load_lake(spark, stage, at, options, None))
    with changed_days(spark, *_lake_input(spark, stage, at, options)) as days:
        report = asdict(_load_lake(spark, stage, at, options, days)) if days else {}
    return {"days": days} | report


def run_chain(
    spark: SparkSession,
    at: Locations,
    stages: Collection[str] = STAGES,
    options: ChainOptions | None = None,
) -> dict[str, dict]:
    """Run the given stages sequentially in pipeline order and return their reports."""
    if unknown := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown)}; the stages are {list(STAGES)}"
        )
    reports = {}
    for stage in sorted(stages, key=STAGES.index):
        reports[stage] = run_stage(spark, stage, at, options or ChainOptions())
        log.info("%s: %s", stage, reports[stage])
    return reports


def layer_counts(
    spark: SparkSession, at: Locations, folder: str = EXPORT_FOLDER
) -> DataFrame:
    """Count each layer's readings per day and vessel for reconciliation. All seven should match."""
    exported = read_daily_csv(spark, files.join(at.export, folder))
    bronze = Table(spark, at.bronze, layers.BRONZE).read()
    kpis = read_shift_kpis(spark, at.shift_kpis)
    gold = Table(spark, at.gold, layers.GOLD)
    count = F.count("*")
    day = col("data")
    reference_date = date_of("data_ref")

    def aggregate_daily(
        df: DataFrame, date_column: Column, **aggregates: Column
    ) -> DataFrame:
        return df.groupBy(date_column.alias("data"), "cozedor").agg(
            *alias_columns(aggregates)
        )

    layer_summaries = [
        aggregate_daily(
            curate(filter_loadable(Table(spark, at.raw, layers.RAW).read())),
            day,
            raw_rows=count,
        ),
        aggregate_daily(
            Table(spark, at.curated, layers.CURATED).read(), day, curated_rows=count
        ),
        aggregate_daily(kpis, day, kpi_groups=count, kpi_rows=F.sum("qtd_registros")),
        aggregate_daily(exported, day, export_rows=count),
        aggregate_daily(
            parse_lines(bronze, materialize(parse_object_headers(bronze))),
            reference_date,
            bronze_rows=count,
        ),
        aggregate_daily(
            Table(spark, at.silver, layers.SILVER).read(),
            reference_date,
            silver_rows=count,
        ),
        aggregate_daily(
            gold.read(),
            make_date("ano", "mes", "dia"),
            gold_rows=count,
            kpi_producao=F.max("kpi_producao"),
            brix_media_cozedor=F.max("brix_media_cozedor"),
        ),
    ]
    joined = reduce(
        lambda left, right: left.join(right, ["data", "cozedor"], "full"),
        layer_summaries,
    )
    count_columns = [name for name in joined.columns if name.endswith("_rows")]
    return joined.fillna(0, count_columns).withColumn(
        "last_day", lit(get_last_loaded_day(gold))
    )


def _create_scratch_locations(spark: SparkSession, **given: str) -> Locations:
    return replace(Locations.under(make_scratch_path(spark, "chain")), **given)


def plant_chain_frames_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plant stages on the dataset's frames in scratch storage and return the KPI table."""
    at = _create_scratch_locations(spark, frames=get_table_path(data_dir, "pan_frames"))
    run_chain(spark, at, PLANT_STAGES)
    return read_shift_kpis(spark, at.shift_kpis)


def lake_chain_curated_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lake stages on the dataset's curated table in scratch storage and return gold."""
    at = _create_scratch_locations(
        spark, curated=get_table_path(data_dir, "pan_curated")
    )
    run_chain(spark, at, LAKE_STAGES)
    return Table(spark, at.gold, layers.GOLD).read().drop("source_file", "file_date")


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the dataset's frames in scratch storage and return per-layer counts."""
    at = _create_scratch_locations(spark, frames=get_table_path(data_dir, "pan_frames"))
    run_chain(spark, at)
    return layer_counts(spark, at).drop("kpi_groups")
