"""One scheduled cycle of the plant pipeline: a curation batch, the KPI load and an audit record."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panhouse.operators.curation import BATCH_SIZE, high_mark
from panhouse.plans.curation import import_curated, load_curated
from panhouse.plans.shift_kpis import load_shift_kpis, refresh_shift_kpis
from panhouse.schemas import INT, LONG, build_schema
from panhouse.sources import layers
from panhouse.sources.dataset import read_table
from panhouse.sources.layers import Locations
from panhouse.sources.scratch import make_scratch_path
from panhouse.sources.tables import TableLayout, Source, Table

_AUDIT_SCHEMA = build_schema(
    run_no=INT,
    mark_before=LONG,
    mark_after=LONG,
    linhas_inseridas=LONG,
    grupos_impactados=LONG,
    grupos_removidos=LONG,
    grupos_inseridos=LONG,
    kpi_rows=LONG,
)
AUDIT = TableLayout("audit", _AUDIT_SCHEMA, partition_by=[], sort_by=["run_no"])


def run_audited_cycle(
    spark: SparkSession,
    raw: Source,
    paths: Locations,
    batch_size: int | None = BATCH_SIZE,
) -> dict[str, int]:
    """Curate one batch, update the KPIs, and append the counts to the audit table."""
    curation_report = load_curated(spark, raw, paths.curated, batch_size, max_batches=1)
    kpi_report = load_shift_kpis(
        spark, Table(spark, paths.curated, layers.CURATED).read(), paths.shift_kpis
    )
    audit = Table(spark, paths.audit, AUDIT)
    record = {
        "run_no": high_mark(audit.read(), "run_no") + 1,
        "mark_before": curation_report.mark_before,
        "mark_after": curation_report.mark_after,
        "linhas_inseridas": curation_report.rows_inserted,
        "grupos_impactados": kpi_report.groups_impacted,
        "grupos_removidos": kpi_report.groups_removed,
        "grupos_inseridos": kpi_report.groups_inserted,
        "kpi_rows": Table(spark, paths.shift_kpis, layers.SHIFT_KPIS).read().count(),
    }
    audit.append(
        spark.range(1).select(*(lit(record[name]).alias(name) for name in record))
    )
    return record


def load_audit(spark: SparkSession, data_dir: str, cycles: int = 3) -> DataFrame:
    """Process the backlog in equal batches on a copy of the dataset and return the audit trail.

    One extra cycle runs at the end; its audit record shows that the backlog is empty.
    """
    paths = Locations.under(make_scratch_path(spark, "audit"))
    raw = read_table(spark, data_dir, "pan_raw")
    curated = import_curated(
        spark, read_table(spark, data_dir, "pan_curated"), paths.curated
    ).read()
    refresh_shift_kpis(spark, curated, paths.shift_kpis, groups=curated)
    backlog_count = raw.filter(col("id") > high_mark(curated, "id_raw")).count()
    for _ in range(cycles + 1):
        run_audited_cycle(
            spark, raw, paths, batch_size=max(math.ceil(backlog_count / cycles), 1)
        )
    return Table(spark, paths.audit, AUDIT).read()
