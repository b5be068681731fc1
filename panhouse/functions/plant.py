"""Plant conventions for production lines, vessel numbers, shifts and batch states."""

from dataclasses import dataclass
from datetime import time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit, pmod, when

from panhouse.functions.clock import to_micros, micros_of_day, since_midnight
from panhouse.functions.columns import ColumnOrName, as_column
from panhouse.schemas import STATE

# Blocks 200 and above belong to line 2, whose vessels are numbered after the five on line 1.
FIRST_LINE_2_BLOCK = 200
LINE_2_OFFSET = 5

# Batch state codes, in process order.
IDLE, CHARGING, CONCENTRATING, GRAINING, GROWING, TIGHTENING, DISCHARGING, WASHING = (
    range(8)
)

# A vessel's last reading is considered stale after a gap longer than this.
MAX_SILENCE = timedelta(minutes=30)


@dataclass(frozen=True)
class ShiftTable:
    """Shift schedule of inclusive (name, start, end) spans; other times default to `otherwise`."""

    spans: tuple[tuple[str, time, time], ...]
    otherwise: str


# Shift schedule used by the stored tables, in UTC. Times between 14:00 and 14:01 fall in shift C.
SHIFTS = ShiftTable(
    (("A", time(6), time(14)), ("B", time(14, 1), time(22))), otherwise="C"
)


def line_of(block: ColumnOrName) -> Column:
    """Return the production line (1 or 2) of a controller block."""
    return when(as_column(block) < FIRST_LINE_2_BLOCK, 1).otherwise(2)


def local_number(block: ColumnOrName) -> Column:
    """Return the vessel number within its production line."""
    return pmod(block, 100).cast("int")


def with_line_offset(
    vessel: ColumnOrName, line: ColumnOrName, offset: int = LINE_2_OFFSET
) -> Column:
    """Return the vessel number, adding `offset` for vessels on line 2."""
    return as_column(vessel) + when(as_column(line) == 2, offset).otherwise(0)


def shift_of(moment: ColumnOrName, shifts: ShiftTable = SHIFTS) -> Column:
    """Return the name of the shift that a timestamp falls in."""
    time_micros = micros_of_day(moment)
    shift_cases = [
        when(
            time_micros.between(
                to_micros(since_midnight(start)), to_micros(since_midnight(end))
            ),
            name,
        )
        for name, start, end in shifts.spans
    ]
    return coalesce(*shift_cases, lit(shifts.otherwise))


def is_boiling() -> Column:
    """Check whether the reading was taken under vacuum (concentrating through tightening)."""
    return col(STATE).between(CONCENTRATING, TIGHTENING)


def has_known_state() -> Column:
    """Check whether the reading's state is one of the controller's eight codes."""
    return isnotnull(STATE) & col(STATE).between(IDLE, WASHING)
