"""Curate raw readings by deriving their date, time, shift and plant-wide vessel number."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, zeroifnull

from panhouse.functions.clock import date_of, distinct_days, time_of_day
from panhouse.functions.plant import SHIFTS, ShiftTable, shift_of, with_line_offset
from panhouse.operators.sequences import nth_lowest, with_row_numbers
from panhouse.schemas import TIME, VALUE_COLUMNS

BATCH_SIZE = 120_000


def curate(raw: DataFrame, shifts: ShiftTable = SHIFTS) -> DataFrame:
    """Return one curated row per raw reading. Values are unchanged; `id` starts as the raw id."""
    return raw.select(
        "id",
        date_of(TIME).alias("data"),
        time_of_day(TIME).alias("hora"),
        shift_of(TIME, shifts).alias("turno"),
        "fluxo",
        with_line_offset("cozedor", "fluxo").alias("cozedor"),
        *VALUE_COLUMNS,
        col("id").alias("id_raw"),
    )


def filter_loadable(raw: DataFrame) -> DataFrame:
    """Return the readings eligible for an initial load: those with a positive id."""
    return raw.filter(col("id") > 0)


def high_mark(rows: DataFrame, column: str) -> int:
    """Return the high watermark: the column's maximum id, or 0 for an empty table."""
    return rows.agg(zeroifnull(F.max(column))).first()[0]


def get_next_batch(
    raw: DataFrame, watermark: int, size: int | None
) -> tuple[DataFrame, int]:
    """Return the `size` readings with the lowest ids above the watermark, and the new watermark.

    The batch is an id range, so it is read in parallel at any size. `size=None` means no limit.
    """
    if size is not None and size < 1:
        raise ValueError(f"the batch size must be positive or None, not {size}")
    pending = raw.filter(col("id") > watermark)
    last_id = nth_lowest(pending, "id", size)
    next_watermark = watermark if last_id is None else last_id
    return pending.filter(col("id") <= next_watermark), next_watermark


def plan_batches(
    raw: DataFrame, watermark: int, size: int | None, most: int | None
) -> list[Row]:
    """Return the `last_id` and `days` of each batch above the watermark, in id order.

    `most` limits the number of batches. All batches are planned together, using only the ids and
    timestamps. Each returned row corresponds to one write.
    """
    if size is not None and size < 1:
        raise ValueError(f"the batch size must be positive or None, not {size}")
    if most == 0:
        return []
    pending = raw.filter(col("id") > watermark)
    if size and most:
        pending, _ = get_next_batch(raw, watermark, size * most)
    pending = pending.select("id", date_of(TIME).alias("data"))
    batch_aggs = [F.max("id").alias("last_id"), distinct_days("data").alias("days")]
    summary = pending.agg(*batch_aggs, count("*").alias("rows")).first()
    if size is None or summary.rows <= size:
        return [summary] if summary.rows else []
    numbered = with_row_numbers(pending, ["id"], "row_no")
    batches = numbered.groupBy(ceil(col("row_no") / size)).agg(*batch_aggs)
    return sorted(batches.collect(), key=lambda batch: batch.last_id)
