"""DuckDB SQL for the interpolated, rolling and smoothed brix views."""

from panhouse.analytics.common_sql import seconds_between_sql

INTERPOLATED_BRIX = f"""
    SELECT id, db_number, timestamp_utc, a.id AS before_id, b.id AS after_id,
        CASE WHEN a.moment = b.moment THEN a.brix
            WHEN b.moment <= a.moment + INTERVAL 30 MINUTE THEN a.brix + (b.brix - a.brix)
                * ({seconds_between_sql("a.moment", "timestamp_utc")}) / ({seconds_between_sql("a.moment", "b.moment")})
            END AS brix_filled
    FROM (
        SELECT *, lag(good IGNORE NULLS) OVER w AS a, lead(good IGNORE NULLS) OVER w AS b
        FROM (
            SELECT *, CASE WHEN isfinite(brix)
                THEN struct_pack(id, brix, moment := timestamp_utc) END AS good
            FROM pan_raw)
        WINDOW w AS (PARTITION BY db_number ORDER BY timestamp_utc, id))
    WHERE good IS NULL"""

ROLLING_BRIX = """
    SELECT id, db_number, timestamp_utc, count(good) OVER w AS brix_count,
        avg(good) OVER w AS brix_mean, min(good) OVER w AS brix_min, max(good) OVER w AS brix_max
    FROM (SELECT *, CASE WHEN isfinite(brix) THEN brix END AS good FROM pan_raw)
    WINDOW w AS (PARTITION BY db_number ORDER BY timestamp_utc
        RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW)"""

SMOOTHED_BRIX = f"""
    WITH RECURSIVE used AS MATERIALIZED (
        SELECT id, db_number, timestamp_utc, brix, row_number() OVER w AS place,
            exp(-{seconds_between_sql("lag(timestamp_utc) OVER w", "timestamp_utc")} / 600) AS weight
        FROM pan_raw WHERE brix BETWEEN 0 AND 100
        WINDOW w AS (PARTITION BY db_number ORDER BY timestamp_utc, id)),
    filtered AS (
        SELECT *, brix AS smoothed FROM used WHERE place = 1
        UNION ALL
        SELECT u.*, u.weight * f.smoothed + (1 - u.weight) * u.brix
        FROM filtered f JOIN used u ON u.db_number = f.db_number AND u.place = f.place + 1)
    SELECT id, db_number, timestamp_utc, brix, smoothed FROM filtered"""
