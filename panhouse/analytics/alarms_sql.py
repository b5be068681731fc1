"""DuckDB reference queries for the alarm reports."""

from panhouse.analytics.common_sql import CHECKS, with_run_numbers

EXCURSIONS = f"""
    SELECT arg_min(id, place) AS first_id, sensor, db_number, min(timestamp_utc) AS started_at,
        max(timestamp_utc) AS ended_at, count(*) AS readings,
        max(greatest(low - value, value - high)) AS worst_excess,
        last(next_at ORDER BY place) AS recovered_at
    FROM ({with_run_numbers(CHECKS, "db_number, sensor", "failed AND lag(failed) OVER w")})
    WHERE failed GROUP BY db_number, sensor, run_no"""

ALARM_FLOODS = f"""
    WITH checks AS (
        SELECT *, time_bucket(INTERVAL 10 MINUTE, timestamp_utc) AS opening FROM ({CHECKS})),
    flooded AS (
        SELECT fluxo, sensor, opening, count(DISTINCT db_number) FILTER (failed) AS failing,
            opening - to_minutes(10 * row_number()
                OVER (PARTITION BY fluxo, sensor ORDER BY opening)) AS flood
        FROM checks GROUP BY fluxo, sensor, opening
        HAVING failing >= 3 AND 2 * failing >= count(DISTINCT db_number))
    SELECT fluxo, sensor, min(opening) AS started_at, max(opening) + INTERVAL 10 MINUTE AS ended_at,
        max(failing) AS peak_pans, count(DISTINCT db_number) AS pans, count(*) AS failed_checks
    FROM flooded JOIN checks USING (fluxo, sensor, opening)
    WHERE failed GROUP BY fluxo, sensor, flood"""
