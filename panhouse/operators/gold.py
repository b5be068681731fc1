"""Compute the three brix KPIs that the gold layer adds to every reading.

Each KPI is scoped to the reading's silver file, which holds one vessel's rows from one source file.
Files can be arbitrarily large, so the KPIs are aggregated and joined back instead of windowed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, try_divide, when

from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import nan_to_null
from panhouse.operators.lookups import KEY_ROWS, join_summaries

# Silver columns carried into gold, where present. Exports name their pressure `pressao_vacuo`,
# so it is included only if a caller lists it explicitly.
GOLD_COLUMNS = (
    "ano",
    "mes",
    "dia",
    "hora",
    "turno",
    "cozedor",
    "brix",
    "temperatura",
    "pressao",
)

SILVER_FILE = ("source_file", "cozedor")
_DATE_PARTS = ("ano", "mes", "dia")


def _grouping_keys(silver: DataFrame) -> list[str]:
    return [
        name for name in (*SILVER_FILE, *_DATE_PARTS, "turno") if name in silver.columns
    ]


def _file_total(column: str, *keys: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*SILVER_FILE, *keys))


def _file_mean(*keys: str) -> Column:
    return try_divide(_file_total("brix_sum", *keys), _file_total("brix_count", *keys))


def compute_brix_kpis(silver: DataFrame) -> DataFrame:
    """Compute the KPIs per silver file, day and shift, ignoring null and NaN brix values.

    `brix_media_cozedor` is the file mean, `brix_media_turno` the shift mean (only if there is a
    shift column) and `kpi_producao` the daily value count. An unknown shift or day gets a null KPI.
    """
    keys = _grouping_keys(silver)
    brix = nan_to_null("brix")
    partial_aggs = silver.groupBy(*keys).agg(
        count("*").alias(KEY_ROWS),
        F.sum(brix).alias("brix_sum"),
        count(brix).alias("brix_count"),
    )
    kpis = {"brix_media_cozedor": _file_mean()}
    if "turno" in keys:
        kpis["brix_media_turno"] = when(isnotnull("turno"), _file_mean("turno"))
    has_date = isnotnull("ano") & isnotnull("mes") & isnotnull("dia")
    kpis["kpi_producao"] = when(has_date, _file_total("brix_count", *_DATE_PARTS))
    return partial_aggs.select(*keys, KEY_ROWS, *alias_columns(kpis))


def enrich_with_kpis(
    silver: DataFrame,
    kpis: DataFrame,
    columns: Sequence[str] = GOLD_COLUMNS,
    row_count: int | None = None,
) -> DataFrame:
    """Join the KPIs to every silver row, keeping `source_file` and any of `columns` that exist.

    Very large files are salted across tasks. `row_count` is the number of silver rows, if known.
    """
    keys = _grouping_keys(silver)
    selected_cols = [name for name in columns if name in silver.columns]
    kpi_cols = kpis.drop(*keys, KEY_ROWS).columns
    salt_cols = [
        name for name in (*keys, *selected_cols, "id_raw") if name in silver.columns
    ]
    joined = join_summaries(silver.drop(*kpi_cols), kpis, keys, salt_cols, row_count)
    return joined.select(*selected_cols, *kpi_cols, "source_file")
