"""Sessionize readings into runs: maximal sequences of consecutive readings that satisfy a rule.

Segments are first detected within each time slice. Each is a complete run, except a slice's first
and last, which may continue in an adjacent slice. Only those go through a series-wide window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from panhouse.functions.clock import is_within
from panhouse.functions.plant import MAX_SILENCE
from panhouse.operators.sequences import SLICE, Fold, with_slices
from panhouse.schemas import READING_ORDER, TIME
from panhouse.sources.scratch import materialize

_PIECE = "_piece"
_PLACE = "_place"
_LANE = "_lane"
_RUN = "_run"


@dataclass(frozen=True)
class RunRule:
    """Rule for grouping readings into runs within each series identified by `keys`.

    `continues(earlier, later)` compares two adjacent readings, passed as structs of their time, id
    and `fields`. A gap longer than `max_step` always ends a run.
    """

    keys: Sequence[str]
    fields: Sequence[str]
    continues: Callable[[Column, Column], Column]
    max_step: timedelta = MAX_SILENCE

    @property
    def columns(self) -> tuple[str, ...]:
        """The field names of the struct that represents a reading."""
        return (*READING_ORDER, *self.fields)

    def follows(self, earlier: Column, later: Column) -> Column:
        """Check whether the later reading is within `max_step` of the earlier one."""
        return is_within(earlier[TIME], later[TIME], self.max_step)

    def links(self, earlier: Column, later: Column) -> Column:
        """Check whether two adjacent readings are in the same run; false if either is null."""
        is_same_run = self.continues(earlier, later) & self.follows(earlier, later)
        return is_same_run.eqNullSafe(True)


def _with_segment_ids(rows: DataFrame, rule: RunRule) -> DataFrame:
    window = Window.partitionBy(*rule.keys, SLICE).orderBy(*READING_ORDER)
    reading = struct(*rule.columns)
    window_cols = {
        "next": lead(reading).over(window),
        _PLACE: row_number().over(window),
    }
    boundary_count = count_if(~rule.links(reading, col("next")))
    return (
        with_slices(rows, READING_ORDER)
        .withColumns(window_cols)
        .withColumn(
            _PIECE,
            boundary_count.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
    )


def _merge_segments(
    segmented: DataFrame, rule: RunRule, folds: Mapping[str, Fold]
) -> DataFrame:
    def select_reading(selector: Callable, prefix: str = "") -> Column:
        # Aggregate field by field, since aggregating a struct would require a sort.
        return struct(
            *(selector(prefix + name, _PLACE).alias(name) for name in rule.columns)
        )

    segments = segmented.groupBy(*rule.keys, SLICE, _PIECE).agg(
        select_reading(min_by).alias("first"),
        select_reading(max_by).alias("last"),
        select_reading(max_by, "next.").alias("next"),
        count("*").alias("readings"),
        *(
            fold.aggregate(fold.value, col(_PLACE)).alias(name)
            for name, fold in folds.items()
        ),
    )
    is_slice_start = col(_PIECE) == 0
    is_slice_end = isnull("next.id")
    # Interior segments are partitioned by slice; a series' boundary segments share a null `_LANE`.
    window = Window.partitionBy(*rule.keys, _LANE).orderBy(SLICE, _PIECE)
    continues_run = is_slice_start & rule.links(lag("last").over(window), col("first"))
    next_reading = when(is_slice_end, lead("first").over(window)).otherwise(col("next"))
    return (
        segments.withColumn(_LANE, when(~is_slice_start & ~is_slice_end, col(SLICE)))
        .withColumns({"next": next_reading, "_goes_on": continues_run})
        .withColumn(_RUN, count_if(~col("_goes_on")).over(window))
    )


def find_runs(rows: DataFrame, rule: RunRule, **folds: Fold) -> DataFrame:
    """Return one row per run with its keys, `readings` count, aggregates and boundary structs.

    `first` and `last` are the run's first and last readings. `next` is the reading that ended it,
    or null if none followed within the rule's `max_step`.
    """
    segments = _merge_segments(_with_segment_ids(rows, rule), rule, folds)
    runs = segments.groupBy(*rule.keys, _LANE, _RUN).agg(
        min_by("first", SLICE).alias("first"),
        max_by("last", SLICE).alias("last"),
        max_by("next", SLICE).alias("next"),
        F.sum("readings").alias("readings"),
        *(
            fold.aggregate(col(name), col(SLICE)).alias(name)
            for name, fold in folds.items()
        ),
    )
    is_within_max_step = rule.follows(col("last"), col("next"))
    return runs.withColumn("next", when(is_within_max_step, col("next"))).drop(
        _LANE, _RUN
    )


def with_run_boundaries(rows: DataFrame, rule: RunRule) -> DataFrame:
    """Add the `first` and `last` reading of each row's run."""
    segmented = _with_segment_ids(rows, rule)
    segment_keys = [*rule.keys, SLICE, _PIECE]
    window = Window.partitionBy(*rule.keys, _LANE, _RUN)
    bounds = _merge_segments(segmented, rule, {}).select(
        *segment_keys,
        F.min("first").over(window).alias("first"),
        F.max("last").over(window).alias("last"),
    )
    return segmented.join(materialize(bounds), segment_keys).select(
        *rows.columns, "first", "last"
    )
