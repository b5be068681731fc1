"""DuckDB SQL equivalents of the vacuum control chart and CUSUM queries."""

HOURLY_VACUUM = """
    SELECT db_number, date_trunc('hour', timestamp_utc) AS hour_start,
        avg(pressao_vacuo) AS vacuum_mean
    FROM pan_raw WHERE estado_batelada BETWEEN 2 AND 5 AND pressao_vacuo BETWEEN -1 AND 0
    GROUP BY ALL"""

CONTROL_CHART = f"""
    SELECT *, coalesce(abs(vacuum_mean - centre) > 3 * sigma + 1e-9, false) AS beyond_limits,
        count(*) OVER w = 8 AND (min(vacuum_mean) OVER w > centre + 1e-9
            OR max(vacuum_mean) OVER w < centre - 1e-9) AS long_run
    FROM (
        SELECT * EXCLUDE (previous), avg(vacuum_mean) OVER (PARTITION BY db_number) AS centre,
            avg(abs(vacuum_mean - previous)) OVER (PARTITION BY db_number) / 1.128 AS sigma
        FROM (
            SELECT *, lag(vacuum_mean) OVER (PARTITION BY db_number ORDER BY hour_start) AS previous
            FROM ({HOURLY_VACUUM})))
    WINDOW w AS (PARTITION BY db_number ORDER BY hour_start ROWS 7 PRECEDING)"""

DRIFT_CUSUM = f"""
    WITH RECURSIVE points AS MATERIALIZED (
        SELECT *, avg(vacuum_mean) OVER (PARTITION BY db_number) AS target,
            row_number() OVER (PARTITION BY db_number ORDER BY hour_start) AS place
        FROM ({HOURLY_VACUUM})),
    summed AS (
        SELECT *, greatest(vacuum_mean - target - 0.005, 0) AS cusum FROM points WHERE place = 1
        UNION ALL
        SELECT p.*, greatest(if(s.cusum > 0.1, 0, s.cusum) + p.vacuum_mean - p.target - 0.005, 0)
        FROM summed s JOIN points p ON p.db_number = s.db_number AND p.place = s.place + 1)
    SELECT * EXCLUDE (place), cusum > 0.1 AS alarm FROM summed"""
