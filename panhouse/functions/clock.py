"""Date and time arithmetic for TIMESTAMP_NTZ columns.

`date_format`, `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These expressions use interval arithmetic instead.
"""

from collections.abc import Collection, Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    collect_set,
    expr,
    isnull,
    lit,
    overlay,
    pmod,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from panhouse.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

DateBound = date | str | None
# Dates to filter on, or None for no filter. A None element matches null dates.
Days = Collection[date | None] | None

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // _MICROSECOND


def since_midnight(clock_time: time) -> timedelta:
    """Convert a time of day to the duration since midnight."""
    return datetime.combine(_EPOCH, clock_time) - _EPOCH


def interval(duration: timedelta) -> Column:
    """Build an interval literal."""
    return expr(f"INTERVAL {to_micros(duration)} MICROSECONDS")


def timestamp(moment: datetime | date) -> Column:
    """Build a TIMESTAMP_NTZ literal; `lit` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat()}'")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return call_function(
        "div", as_column(end) - as_column(start), interval(_MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, including fractional seconds."""
    return micros_between(start, end) / to_micros(SECOND)


def is_within(start: ColumnOrName, end: ColumnOrName, duration: timedelta) -> Column:
    """Check whether `end` is at most `duration` after `start`."""
    return as_column(end) <= as_column(start) + interval(duration)


def epoch_micros(moment: ColumnOrName) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    return micros_between(timestamp(_EPOCH), moment)


def period_of_micros(micros: Column, duration: timedelta) -> Column:
    """Return the period index of a microsecond offset, rounding down even if it is negative."""
    # `div` truncates towards zero, so first add whole periods to make the value positive.
    offset_periods = (1 << 62) // to_micros(duration)
    return (
        call_function(
            "div",
            micros + offset_periods * to_micros(duration),
            lit(to_micros(duration)),
        )
        - offset_periods
    )


def period_no(moment: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period (e.g. 15 minutes) containing the timestamp."""
    return period_of_micros(epoch_micros(moment), duration)


def period_start(period_index: ColumnOrName, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp(_EPOCH) + interval(duration) * as_column(period_index)


def floor_time(moment: ColumnOrName, duration: timedelta) -> Column:
    """Round a timestamp down to the start of its period."""
    return period_start(period_no(moment, duration), duration)


def date_of(moment: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(moment).cast("date")


def micros_of_day(moment: ColumnOrName) -> Column:
    """Return a timestamp's time of day as microseconds since midnight."""
    return pmod(epoch_micros(moment), to_micros(DAY))


def time_of_day(moment: ColumnOrName) -> Column:
    """Format the time as HH:mm:ss.SSSSSS; the fixed width makes it sort chronologically."""
    unpadded_time = substring_index(as_column(moment).cast("string"), " ", -1)
    return overlay(lit("00:00:00.000000"), unpadded_time, 1)


def without_zero_fraction(time_str: ColumnOrName) -> Column:
    """Strip all-zero fractional seconds from a time string, as in ISO formatting."""
    return regexp_replace(time_str, r"\.000000\z", "")


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse an ISO timestamp, returning null unless it is valid and fully matches `pattern`."""
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("timestamp_ntz"))


def in_date_range(
    day: ColumnOrName, start: DateBound = None, end: DateBound = None
) -> Column:
    """Check whether a date is within inclusive bounds; None or an empty string means unbounded."""
    condition = lit(True)
    if start:
        condition &= as_column(day) >= date.fromisoformat(str(start))
    if end:
        condition &= as_column(day) <= date.fromisoformat(str(end))
    return condition


def distinct_days(day: ColumnOrName) -> Column:
    """Collect the distinct dates, including null. Dates are low-cardinality, so the set is small."""
    return collect_set(struct(as_column(day).alias("day")))["day"]


def is_in_days(column: str, days: Iterable[date | None]) -> Column:
    """Check whether a date is in `days`, where None matches null. Supports partition pruning."""
    unique_days = set(days)
    literals = ", ".join(f"DATE'{day}'" for day in sorted(unique_days - {None}))
    condition = expr(f"{column} IN ({literals})") if literals else lit(False)
    return condition | isnull(column) if None in unique_days else condition


def matches_date_filter(
    column: str, start: DateBound, end: DateBound, days: Days
) -> Column:
    """Check whether a date is within the range and, unless `days` is None, also in `days`."""
    in_range = in_date_range(column, start, end)
    return in_range if days is None else in_range & is_in_days(column, days)
