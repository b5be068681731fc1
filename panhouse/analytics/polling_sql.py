"""DuckDB SQL for the polling reports."""

from panhouse.analytics.common_sql import seconds_between_sql
from panhouse.schemas import MEASURES, VALUE_COLUMNS

LATE_ARRIVALS = f"""
    SELECT *, {seconds_between_sql("timestamp_utc", "frontier")} AS late_s,
        (frontier::DATE - timestamp_utc::DATE)::INT AS days_behind
    FROM (
        SELECT id, db_number, timestamp_utc, max(timestamp_utc)
            OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
        FROM pan_raw)
    WHERE timestamp_utc < frontier - INTERVAL 5 MINUTE"""

_VALUES_DIFFER = " OR ".join(
    f"other.{name} IS DISTINCT FROM winner.{name}" for name in VALUE_COLUMNS
)

DEDUPLICATED_RETRIES = f"""
    SELECT winner.*, count(*) AS copies, bool_or({_VALUES_DIFFER}) AS conflicting
    FROM pan_raw winner JOIN pan_raw other USING (db_number, timestamp_utc)
    GROUP BY ALL HAVING winner.id = max(other.id)"""

GAPS = f"""
    SELECT *, {seconds_between_sql("gap_start", "gap_end")} AS gap_s,
        (SELECT count(*) FROM pan_raw r WHERE r.db_number <> g.db_number
            AND r.timestamp_utc > gap_start AND r.timestamp_utc < gap_end) AS other_readings
    FROM (
        SELECT db_number,
            lag(timestamp_utc) OVER (PARTITION BY db_number ORDER BY timestamp_utc) AS gap_start,
            timestamp_utc AS gap_end
        FROM pan_raw QUALIFY gap_end > gap_start + INTERVAL 30 MINUTE) g"""

COVERAGE = f"""
    WITH readings AS (
        SELECT db_number, timestamp_utc::DATE AS data,
            time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS quarter_start,
            {" AND ".join(f"isfinite({name})" for name in MEASURES)} AS good
        FROM pan_raw),
    expected AS (
        SELECT db_number, unnest((SELECT list(DISTINCT data) FROM readings)) AS data,
            db_number IN (SELECT db_number FROM poll_blocks) AS listed
        FROM (SELECT db_number FROM poll_blocks UNION SELECT db_number FROM pan_raw))
    SELECT db_number, data, listed, count(quarter_start) AS readings,
        count(DISTINCT quarter_start) AS covered_quarters,
        count(DISTINCT quarter_start) FILTER (good) AS good_quarters,
        good_quarters / 96 AS availability
    FROM expected LEFT JOIN readings USING (db_number, data) GROUP BY db_number, data, listed"""
