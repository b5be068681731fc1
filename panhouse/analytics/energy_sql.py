"""DuckDB reference queries for the steam and feed reports."""

from panhouse.analytics.batches_sql import BATCH_ROWS
from panhouse.analytics.common_sql import HELD_READINGS, seconds_between_sql
from panhouse.plans.plant_sql import SHIFT

_HOURS_HELD = f"""
    SELECT *, timestamp_utc::DATE AS data, {SHIFT} AS turno,
        {seconds_between_sql("timestamp_utc", "held_until")} / 3600 AS hours
    FROM ({HELD_READINGS})"""


def _integrate_rate_sql(rate: str, condition: str) -> str:
    return f"coalesce(sum({rate} * hours) FILTER ({condition}), 0)"


def _consumption_sql(flow_col: str) -> str:
    return _integrate_rate_sql(flow_col, f"isfinite({flow_col}) AND {flow_col} >= 0")


SHIFT_CONSUMPTION = f"""
    SELECT data, turno, db_number, sum(hours) AS held_hours, {_consumption_sql("vazao_vapor")} AS steam_t,
        {_consumption_sql("vazao_alimentacao")} AS feed_m3, {_consumption_sql("condensado")} AS condensate_t,
        condensate_t / nullif(steam_t, 0) AS condensate_return
    FROM ({_HOURS_HELD}) GROUP BY data, turno, db_number"""

BATCH_CONSUMPTION = f"""
    SELECT first_id, db_number, grade, started_at, ended_at,
        {_integrate_rate_sql("vazao_vapor", "vazao_vapor BETWEEN 0 AND 50")} AS steam_t,
        {_integrate_rate_sql("vazao_alimentacao", "vazao_alimentacao BETWEEN 0 AND 160")} AS feed_m3,
        steam_t / nullif(volume_m3, 0) AS steam_per_m3
    FROM ({BATCH_ROWS})
    JOIN (
        SELECT id, {seconds_between_sql("timestamp_utc", "held_until")} / 3600 AS hours
        FROM ({HELD_READINGS} WHERE estado_batelada BETWEEN 0 AND 7)) USING (id)
    LEFT JOIN poll_blocks USING (db_number)
    WHERE is_complete GROUP BY first_id, db_number, grade, started_at, ended_at, volume_m3"""

INTENSITY_RANKING = """
    SELECT data, db_number, pan_name, grade, readings, intensity,
        (rank() OVER (PARTITION BY data, grade ORDER BY round(intensity, 6)))::INT AS grade_rank,
        median(intensity) OVER (PARTITION BY data, grade) AS grade_median
    FROM (
        SELECT timestamp_utc::DATE AS data, db_number, count(*) AS readings,
            sum(vazao_vapor) / sum(vazao_alimentacao) AS intensity
        FROM pan_raw
        WHERE isfinite(vazao_vapor) AND isfinite(vazao_alimentacao)
            AND vazao_vapor >= 0 AND vazao_alimentacao >= 0
        GROUP BY data, db_number HAVING sum(vazao_alimentacao) > 0)
    JOIN poll_blocks USING (db_number)"""

STEAM_PEAKS = """
    SELECT fluxo, quarter_start::DATE AS data,
        (row_number() OVER (PARTITION BY fluxo, quarter_start::DATE
            ORDER BY round(sum(flow), 6) DESC, quarter_start))::INT AS peak_no,
        quarter_start, sum(flow) AS demand, count(*) AS pans_reporting,
        count(*) FILTER (flow > 0) AS pans_drawing
    FROM (
        SELECT fluxo, time_bucket(INTERVAL 15 MINUTE, timestamp_utc) AS quarter_start, db_number,
            avg(vazao_vapor) AS flow
        FROM pan_raw WHERE vazao_vapor BETWEEN 0 AND 50 GROUP BY ALL)
    GROUP BY fluxo, quarter_start QUALIFY peak_no <= 3"""

_FLOWS_IN_RANGE = "vazao_vapor BETWEEN 0 AND 50 AND vazao_alimentacao BETWEEN 0 AND 160"

EFFICIENCY = f"""
    WITH operation AS (
        SELECT data, turno, db_number,
            {_integrate_rate_sql("1", "estado_batelada BETWEEN 0 AND 7")} AS observed_hours,
            {_integrate_rate_sql("1", "estado_batelada BETWEEN 1 AND 6")} AS batch_hours,
            {_integrate_rate_sql("vazao_vapor", _FLOWS_IN_RANGE)} AS steam_t,
            {_integrate_rate_sql("vazao_alimentacao", _FLOWS_IN_RANGE)} AS feed_m3,
            avg(pureza) FILTER (estado_batelada BETWEEN 2 AND 5 AND pureza BETWEEN 0 AND 100)
                AS online_purity
        FROM ({_HOURS_HELD}) GROUP BY ALL),
    bench AS (
        SELECT timestamp_utc::DATE AS data, {SHIFT} AS turno, db_number, count(*) AS analyses,
            avg(pureza_lab) AS lab_purity
        FROM (SELECT *, sampled_at AS timestamp_utc FROM lab_samples)
        WHERE pureza_lab BETWEEN 0 AND 100 GROUP BY ALL),
    compared AS (
        SELECT data, turno, db_number, pan_name, grade, observed_hours, steam_t, feed_m3,
            feed_m3 / nullif(volume_m3, 0) AS fillings,
            feed_m3 / nullif(steam_t, 0) AS feed_per_steam, coalesce(analyses, 0) AS lab_samples,
            coalesce(lab_purity, online_purity) AS purity,
            batch_hours / nullif(observed_hours, 0) AS utilisation,
            feed_per_steam * sum(steam_t) OVER peers / nullif(sum(feed_m3) OVER peers, 0)
                AS economy,
            purity / nullif(avg(purity) OVER peers, 0) AS pureness
        FROM operation LEFT JOIN bench USING (data, turno, db_number)
        LEFT JOIN poll_blocks USING (db_number) WINDOW peers AS (PARTITION BY data, grade))
    SELECT * EXCLUDE (economy, pureness), if(economy > 1, 1, economy) AS steam_economy,
        if(pureness > 1, 1, pureness) AS quality,
        if(utilisation = 0, 0, utilisation * steam_economy * quality) AS efficiency
    FROM compared"""
