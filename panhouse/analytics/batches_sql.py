"""DuckDB reference queries for the phase and batch reports."""

from panhouse.analytics.common_sql import (
    finite_means_sql,
    seconds_between_sql,
    with_run_numbers,
)

_PHASE_ROWS = with_run_numbers(
    "SELECT * FROM pan_raw WHERE estado_batelada IS NOT NULL",
    "db_number",
    "estado_batelada = lag(estado_batelada) OVER w",
)
_RISING_ROWS = with_run_numbers(
    "SELECT * FROM pan_raw WHERE estado_batelada BETWEEN 0 AND 7",
    "db_number",
    "lag(estado_batelada) OVER w BETWEEN 1 AND estado_batelada",
)

BATCH_ROWS = f"""
    SELECT *, arg_min(id, place) OVER batch AS first_id,
        min(timestamp_utc) OVER batch AS started_at, max(timestamp_utc) OVER batch AS ended_at,
        min(estado_batelada) OVER batch = 1 AND max(estado_batelada) OVER batch = 6 AS is_complete
    FROM ({_RISING_ROWS}) WHERE estado_batelada BETWEEN 1 AND 6
    WINDOW batch AS (PARTITION BY db_number, run_no)"""

PHASES = f"""
    SELECT arg_min(id, place) AS first_id, db_number, estado_batelada,
        min(timestamp_utc) AS started_at, max(timestamp_utc) AS ended_at, count(*) AS readings,
        last(if(next_at IS NULL, NULL, following_state) ORDER BY place) AS next_state,
        {seconds_between_sql("started_at", "coalesce(last(next_at ORDER BY place), ended_at)")} AS duration_s
    FROM ({_PHASE_ROWS}) GROUP BY db_number, estado_batelada, run_no"""

DURATION_PERCENTILES = f"""
    SELECT grade, estado_batelada, count(*) AS phases,
        quantile_cont(duration_s / 60, 0.1) AS minutes_p10,
        quantile_cont(duration_s / 60, 0.5) AS minutes_p50,
        quantile_cont(duration_s / 60, 0.9) AS minutes_p90
    FROM ({PHASES}) JOIN poll_blocks USING (db_number)
    WHERE grade IS NOT NULL AND estado_batelada BETWEEN 0 AND 7
        AND next_state = (estado_batelada::BIGINT + 1) % 8
    GROUP BY grade, estado_batelada"""

TRANSITIONS = f"""
    SELECT db_number, estado_batelada AS from_state, following_state AS to_state,
        count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY db_number, estado_batelada) AS share,
        max(next_at) AS last_at
    FROM ({_PHASE_ROWS}) WHERE next_at IS NOT NULL AND following_state <> estado_batelada
    GROUP BY db_number, estado_batelada, following_state"""

BATCHES = f"""
    SELECT db_number, row_number() OVER w AS batch_no, started_at, ended_at, is_complete,
        count(*) AS readings, arg_max(brix, place) FILTER (isfinite(brix)) AS final_brix,
        {finite_means_sql("pureza", "vazao_vapor")},
        {seconds_between_sql("lag(ended_at) OVER w", "started_at")} AS turnaround_s
    FROM ({BATCH_ROWS}) GROUP BY db_number, run_no, started_at, ended_at, is_complete
    WINDOW w AS (PARTITION BY db_number ORDER BY run_no)"""

CURVE_POINTS = f"""
    SELECT db_number, started_at, first_id,
        floor({seconds_between_sql("started_at", "timestamp_utc")} / 600)::INT AS step_no, avg(brix) AS value
    FROM ({BATCH_ROWS}) WHERE is_complete AND isfinite(brix) GROUP BY ALL"""

CURVE_PERCENTILES = f"""
    SELECT grade, step_no, count(*) AS batches, quantile_cont(value, 0.1) AS brix_p10,
        quantile_cont(value, 0.5) AS brix_p50, quantile_cont(value, 0.9) AS brix_p90
    FROM ({CURVE_POINTS}) JOIN poll_blocks USING (db_number)
    WHERE grade IS NOT NULL GROUP BY grade, step_no"""
