"""Crash recovery checks: interrupt a load between its data write and bookmark update, then rerun.

The checks run against scratch copies on the cluster's own storage and show that a worst-case crash
causes neither data loss nor duplicate rows.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from panhouse.operators.curation import high_mark
from panhouse.operators.shift_kpis import shift_groups
from panhouse.plans.curation import import_curated, load_curated
from panhouse.plans.shift_kpis import load_shift_kpis, read_shift_kpis
from panhouse.sources.dataset import read_table, read_tables
from panhouse.sources.scratch import make_scratch_path


class _StopLoad(Exception):
    """Raised from an `on_stored` callback to abort a load."""


@contextmanager
def stop_after(writes: int) -> Iterator[Callable[[object], None]]:
    """Yield an `on_stored` callback that exits the `with` block after the given number of writes."""
    write_counter = count(1)

    def callback(_report: object) -> None:
        if next(write_counter) == writes:
            raise _StopLoad

    with suppress(_StopLoad):
        yield callback


def _one_third_row_count(df: DataFrame) -> int:
    return max(math.ceil(df.count() / 3), 1)


def curate_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt curation in batch two of three, rerun, and return row and id counts per shift."""
    raw, curated = read_tables(spark, data_dir, "pan_raw", "pan_curated")
    table = import_curated(spark, curated, make_scratch_path(spark, "curated"))
    batch_size = _one_third_row_count(
        raw.filter(col("id") > high_mark(curated, "id_raw"))
    )
    with stop_after(writes=2) as stop:
        load_curated(spark, raw, table.path, batch_size, on_stored=stop)
    load_curated(spark, raw, table.path, batch_size)
    by_shift = table.read().groupBy("data", "turno")
    return by_shift.agg(
        F.count("*").alias("row_count"),
        count_distinct("id_raw").alias("distinct_ids"),
        F.min("id_raw").alias("first_id_raw"),
        F.max("id_raw").alias("last_id_raw"),
    )


def shift_kpi_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the KPI load after the first of three chunks, rerun, and return the KPI table."""
    curated = read_table(spark, data_dir, "pan_curated")
    path = make_scratch_path(spark, "kpis")
    group_cap = _one_third_row_count(shift_groups(curated.filter(col("id_raw") > 0)))
    with stop_after(writes=1) as stop:
        load_shift_kpis(spark, curated, path, group_cap, on_stored=stop)
    load_shift_kpis(spark, curated, path, group_cap)
    return read_shift_kpis(spark, path)
