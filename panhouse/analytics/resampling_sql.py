"""DuckDB SQL for the resampled views."""

from panhouse.analytics.common_sql import (
    FINITE_VALUES,
    HELD_READINGS,
    seconds_between_sql,
)
from panhouse.schemas import MEASURES

_LATEST_VALUES = ", ".join(
    f"last({name} ORDER BY timestamp_utc, id) FILTER (isfinite({name})) AS {name}"
    for name in ("temperatura", "pressao_vacuo", "brix", "nivel")
)

GRID = f"""
    SELECT db_number, grid_time, max(timestamp_utc) AS last_seen, {_LATEST_VALUES}
    FROM (
        SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp_utc)
            + to_minutes(unnest(range(0, 40, 5))) AS grid_time
        FROM pan_raw)
    WHERE grid_time BETWEEN timestamp_utc AND timestamp_utc + INTERVAL 30 MINUTE
    GROUP BY db_number, grid_time"""

_OVERLAP_SECONDS = seconds_between_sql(
    "greatest(timestamp_utc, hour_start)",
    "least(held_until, hour_start + INTERVAL 1 HOUR)",
)

WEIGHTED_MEANS = f"""
    SELECT db_number, hour_start, sensor, sum({_OVERLAP_SECONDS}) AS covered_s,
        sum({_OVERLAP_SECONDS} * value) / covered_s AS weighted_mean
    FROM (
        SELECT *, date_trunc('hour', timestamp_utc) + to_hours(unnest([0, 1])) AS hour_start
        FROM ({HELD_READINGS})) UNPIVOT (value FOR sensor IN ({", ".join(MEASURES)}))
    WHERE isfinite(value) AND {_OVERLAP_SECONDS} > 0 GROUP BY db_number, hour_start, sensor"""

HOURLY_OHLC = f"""
    SELECT db_number, sensor, date_trunc('hour', timestamp_utc) AS hour_start, count(*) AS readings,
        first(value ORDER BY timestamp_utc, id) AS opening,
        last(value ORDER BY timestamp_utc, id) AS closing,
        min(value) AS lowest, first(timestamp_utc ORDER BY value, timestamp_utc) AS lowest_at,
        max(value) AS highest, first(timestamp_utc ORDER BY value DESC, timestamp_utc) AS highest_at
    FROM ({FINITE_VALUES}) GROUP BY ALL"""
