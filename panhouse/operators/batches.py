"""Detect boiling batches: runs of non-decreasing state between charging and discharging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from panhouse.functions.plant import CHARGING, DISCHARGING, has_known_state
from panhouse.operators.runs import RunRule, find_runs, with_run_boundaries
from panhouse.operators.sequences import Fold
from panhouse.schemas import BLOCK, READING_ORDER, STATE


def _is_same_or_later_state(earlier: Column, later: Column) -> Column:
    before, after = earlier[STATE], later[STATE]
    return (before == after) | (
        (before >= CHARGING) & (before < after) & (after <= DISCHARGING)
    )


_BATCH_RULE = RunRule([BLOCK], [STATE], _is_same_or_later_state)


def _is_complete() -> Column:
    return (col("first")[STATE] == CHARGING) & (col("last")[STATE] == DISCHARGING)


def find_batches(raw: DataFrame, **folds: Fold) -> DataFrame:
    """Return one row per batch with an `is_complete` flag, ignoring readings of unknown state."""
    runs = find_runs(raw.filter(has_known_state()), _BATCH_RULE, **folds)
    batches = runs.filter(col("first")[STATE].between(CHARGING, DISCHARGING))
    return batches.withColumn("is_complete", _is_complete())


def get_complete_batch_readings(raw: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the readings of complete batches, each with its batch's `first` and `last` reading."""
    readings = raw.filter(has_known_state()).select(
        BLOCK, *READING_ORDER, STATE, *measures
    )
    return with_run_boundaries(readings, _BATCH_RULE).filter(_is_complete())
