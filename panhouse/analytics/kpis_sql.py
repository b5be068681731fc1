"""DuckDB SQL equivalents of the management KPI reports."""

from panhouse.analytics.common_sql import finite_means_sql
from panhouse.plans.plant_sql import CURATED_VESSEL

PRODUCTION_DAYS = f"""
    SELECT (local_time - INTERVAL 6 HOUR)::DATE AS production_day,
        CASE WHEN hour(local_time) BETWEEN 6 AND 13 THEN 'A'
            WHEN hour(local_time) BETWEEN 14 AND 21 THEN 'B' ELSE 'C' END AS turno,
        db_number, count(*) AS readings, {finite_means_sql("temperatura", "brix", "pureza", "vazao_vapor")}
    FROM (SELECT *, timestamp_utc - INTERVAL 3 HOUR AS local_time FROM pan_raw) GROUP BY ALL"""

ROLLUP = f"""
    SELECT CASE grouping(data, turno, fluxo, cozedor) WHEN 0 THEN 'vessel' WHEN 1 THEN 'line'
            WHEN 3 THEN 'shift' WHEN 7 THEN 'day' ELSE 'total' END AS grain,
        data, turno, fluxo, cozedor, count(*) AS readings,
        {finite_means_sql("brix", "pureza", "vazao_vapor")}
    FROM pan_curated GROUP BY ROLLUP (data, turno, fluxo, cozedor) HAVING count(*) > 0"""


def _pivot_by_shift_sql(prefix: str, aggregate: str, condition: str) -> str:
    return ", ".join(
        f"{aggregate} FILTER (turno = '{shift}' AND {condition}) AS {prefix}_{shift.lower()}"
        for shift in "ABC"
    )


SHIFTS_SIDE_BY_SIDE = f"""
    SELECT *, CASE WHEN list_count([vapor_a, vapor_b, vapor_c]) >= 2
        THEN greatest(vapor_a, vapor_b, vapor_c) - least(vapor_a, vapor_b, vapor_c)
        END AS vapor_spread
    FROM (
        SELECT data, fluxo, cozedor, {_pivot_by_shift_sql("readings", "count(*)", "true")},
            {_pivot_by_shift_sql("pureza", "avg(pureza)", "isfinite(pureza)")},
            {_pivot_by_shift_sql("vapor", "avg(vazao_vapor)", "isfinite(vazao_vapor)")}
        FROM pan_curated GROUP BY data, fluxo, cozedor)"""

PURITY_TREND = """
    WITH used AS (
        SELECT db_number, timestamp_utc::DATE AS day, pureza FROM pan_raw WHERE isfinite(pureza))
    SELECT db_number, data, count(*) FILTER (day = data) AS readings,
        avg(pureza) FILTER (day = data) AS pureza_mean,
        pureza_mean - avg(pureza) FILTER (day = data - 1) AS day_change,
        avg(pureza) FILTER (day >= data - 6) AS trailing_mean,
        avg(pureza) FILTER (day >= date_trunc('month', data)) AS month_mean
    FROM (SELECT DISTINCT db_number, day AS data FROM used) JOIN used USING (db_number)
    WHERE day <= data GROUP BY db_number, data"""

WEEKLY_HISTORY = f"""
    WITH taken AS (
        SELECT 'curated' AS layer, id_raw, data, cozedor, brix FROM pan_curated
        UNION ALL
        SELECT 'raw', id, timestamp_utc::DATE, {CURATED_VESSEL}, brix
        FROM pan_raw WHERE id NOT IN (SELECT id_raw FROM pan_curated)
        UNION ALL
        SELECT DISTINCT 'silver', id_raw, data_ref::DATE, cozedor,
            CASE WHEN isfinite(brix) THEN brix END
        FROM pan_silver
        WHERE data_ref IS NOT NULL AND id_raw IS NOT NULL
            AND id_raw NOT IN (SELECT id_raw FROM pan_curated UNION SELECT id FROM pan_raw))
    SELECT date_trunc('week', data)::DATE AS week_start, cozedor,
        count(*) FILTER (layer = 'silver') AS silver_rows,
        count(*) FILTER (layer = 'curated') AS curated_rows,
        count(*) FILTER (layer = 'raw') AS raw_rows, count(DISTINCT data) AS active_days,
        {finite_means_sql("brix")}
    FROM taken GROUP BY week_start, cozedor"""
