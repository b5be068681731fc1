"""DuckDB SQL for the sensor health reports."""

from panhouse.analytics.common_sql import FINITE_VALUES, SENSOR_VALUES, with_run_numbers

PROFILE = f"""
    SELECT db_number, sensor, count(*) - count(value) AS null_rows,
        count(*) FILTER (isnan(value)) AS nan_rows, count(*) FILTER (isinf(value)) AS infinite_rows,
        count(good) AS finite_rows, min(good) AS lowest, max(good) AS highest,
        avg(good) AS mean_value, median(good) AS median_value, stddev_samp(good) AS std_dev
    FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS good FROM ({SENSOR_VALUES}))
    GROUP BY db_number, sensor"""

STUCK_RUNS = f"""
    SELECT arg_min(id, place) AS first_id, sensor, db_number, min(timestamp_utc) AS started_at,
        max(timestamp_utc) AS ended_at, min(value) AS stuck_value, count(*) AS readings
    FROM ({with_run_numbers(FINITE_VALUES, "db_number, sensor", "value = lag(value) OVER w")})
    GROUP BY db_number, sensor, run_no
    HAVING readings >= 5 AND stuck_value <> 0 AND ended_at >= started_at + INTERVAL 30 MINUTE"""

CORRELATIONS = f"""
    WITH boiling AS (SELECT * FROM ({SENSOR_VALUES}) WHERE estado_batelada BETWEEN 2 AND 5)
    SELECT db_number, sensor_a, sensor_b, count(x) AS pairs,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (
        SELECT a.db_number, a.sensor AS sensor_a, b.sensor AS sensor_b,
            isfinite(a.value) AND isfinite(b.value) AS usable,
            CASE WHEN usable THEN a.value END AS x, CASE WHEN usable THEN b.value END AS y
        FROM boiling a JOIN boiling b ON a.id = b.id AND a.sensor < b.sensor)
    GROUP BY db_number, sensor_a, sensor_b"""
