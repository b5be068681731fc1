"""DuckDB SQL for the batch quality records."""

from panhouse.analytics.batches_sql import BATCH_ROWS
from panhouse.analytics.common_sql import CHECKS

QUALITY_RECORDS = f"""
    WITH batches AS (
        SELECT db_number, row_number() OVER (PARTITION BY db_number ORDER BY run_no) AS batch_no,
            started_at, ended_at, is_complete, count(sensor) AS checks,
            count(*) FILTER (failed) AS failed_checks,
            coalesce(string_agg(DISTINCT sensor, ',' ORDER BY sensor) FILTER (failed), '')
                AS failed_sensors
        FROM ({BATCH_ROWS}) LEFT JOIN (SELECT id, sensor, failed FROM ({CHECKS})) USING (id)
        GROUP BY db_number, run_no, started_at, ended_at, is_complete)
    SELECT b.db_number, batch_no, started_at, ended_at, is_complete, count(sample_id) AS samples,
        last(brix_lab ORDER BY sampled_at, sample_id) FILTER (isfinite(brix_lab)) AS final_brix_lab,
        avg(pureza_lab) FILTER (isfinite(pureza_lab)) AS pureza_lab_mean,
        checks, failed_checks, failed_sensors,
        CASE WHEN checks = 0 THEN 'unchecked' WHEN failed_checks > 0 THEN 'deviating'
            ELSE 'conforming' END AS status
    FROM batches b LEFT JOIN lab_samples s
        ON s.db_number = b.db_number AND sampled_at BETWEEN started_at AND ended_at
    GROUP BY ALL"""
