"""DuckDB SQL equivalents of the laboratory comparison reports."""

from panhouse.analytics.common_sql import MATCHED_SAMPLES, seconds_between_sql

INSTRUMENT_ERRORS = f"""
    SELECT sample_id, db_number, sampled_at, id AS reading_id,
        {seconds_between_sql("timestamp_utc", "sampled_at")} AS age_s,
        if(isfinite(brix) AND isfinite(brix_lab), brix - brix_lab, NULL) AS brix_error,
        if(isfinite(pureza) AND isfinite(pureza_lab), pureza - pureza_lab, NULL) AS pureza_error
    FROM ({MATCHED_SAMPLES})"""

PROBE_DRIFT = f"""
    SELECT db_number, count(brix_error) AS samples, count(*) - count(brix_error) AS set_aside,
        max(sampled_at) FILTER (usable) AS last_sampled_at,
        avg(brix_error) AS mean_error,
        if(min(day) < max(day), regr_slope(brix_error, day), NULL) AS drift_per_day,
        mean_error + coalesce(drift_per_day, 0) * (max(day) - avg(day)) AS latest_error,
        abs(latest_error) > 1 AS needs_calibration
    FROM (
        SELECT *, brix_lab BETWEEN 10.5 AND 100 AND brix BETWEEN 0 AND 150 AS usable,
            if(usable, brix - brix_lab, NULL) AS brix_error,
            if(usable, epoch_us(sampled_at) / 86400e6, NULL) AS day
        FROM ({MATCHED_SAMPLES}))
    WHERE db_number IS NOT NULL GROUP BY db_number"""
