"""DuckDB reference queries for the expected output of the plant-side jobs on a data directory."""

from panhouse.schemas import KPI_MEANS, VALUE_COLUMNS

SHIFT = """CASE WHEN timestamp_utc::TIME BETWEEN '06:00:00' AND '14:00:00' THEN 'A'
    WHEN timestamp_utc::TIME BETWEEN '14:01:00' AND '22:00:00' THEN 'B' ELSE 'C' END"""
CURATED_VESSEL = "cozedor + CASE WHEN fluxo = 2 THEN 5 ELSE 0 END"
HIGH_WATER_MARK = "(SELECT coalesce(max(id_raw), 0) FROM pan_curated)"
MIDPOINT_ID = "(SELECT (min(id_raw)::HUGEINT + max(id_raw)) / 2 FROM pan_curated)"


def build_curated_sql(raw_query: str) -> str:
    """Build SQL that transforms the rows of `raw_query` into curated rows."""
    return f"""
        SELECT timestamp_utc::DATE AS data, strftime(timestamp_utc, '%H:%M:%S.%f') AS hora,
            {SHIFT} AS turno, fluxo, {CURATED_VESSEL} AS cozedor, {", ".join(VALUE_COLUMNS)}, id AS id_raw
        FROM ({raw_query})"""


def _build_rounded_mean_sql(measure: str) -> str:
    """Round the mean as DECIMAL for exact ties. A mean that overflows has no fraction to round."""
    mean_expr = f"avg({measure}) FILTER (isfinite({measure}))"
    return f"coalesce(round(try_cast({mean_expr}::VARCHAR AS DECIMAL(38, 22)), 3)::DOUBLE, {mean_expr})"


def build_shift_kpis_sql(curated_query: str) -> str:
    """Build SQL that aggregates the rows of `curated_query` into shift KPIs."""
    mean_exprs = ", ".join(
        f"{_build_rounded_mean_sql(measure)} AS {alias}"
        for measure, alias in KPI_MEANS.items()
    )
    return f"""
        SELECT data, turno, fluxo, cozedor, count(*) AS qtd_registros, {mean_exprs},
            max(id_raw) AS ultimo_raw_id
        FROM ({curated_query}) GROUP BY data, turno, fluxo, cozedor"""


def _build_float_decode_sql(offset: int) -> str:
    return f"payload[{offset + 1}:{offset + 4}]::BIT::FLOAT::DOUBLE"


DECODED_FRAMES = f"""
    SELECT id, timestamp_utc, db_number, CASE WHEN db_number < 200 THEN 1 ELSE 2 END AS fluxo,
        ((db_number % 100 + 100) % 100 + CASE WHEN db_number < 200 THEN 0 ELSE 5 END)::INT
            AS cozedor,
        {_build_float_decode_sql(0)} AS temperatura, {_build_float_decode_sql(4)} AS pressao_vacuo, {_build_float_decode_sql(8)} AS brix,
        {_build_float_decode_sql(12)} AS nivel, {_build_float_decode_sql(16)} AS vazao_vapor,
        {_build_float_decode_sql(20)} AS vazao_alimentacao, payload[25:26]::BIT::SMALLINT::INT AS estado_batelada,
        {_build_float_decode_sql(26)} AS pureza, {_build_float_decode_sql(30)} AS condensado
    FROM (SELECT DISTINCT * FROM pan_frames WHERE octet_length(payload) = 34)"""

FAILED_READS = """
    SELECT DISTINCT id, timestamp_utc, db_number, octet_length(payload)::INT AS payload_bytes,
        CASE WHEN payload IS NULL THEN 'read_failed'
            WHEN octet_length(payload) < 34 THEN 'too_short' ELSE 'too_long' END AS reason
    FROM pan_frames WHERE octet_length(payload) IS DISTINCT FROM 34"""

PENDING_RAW = f"SELECT * FROM pan_raw WHERE id > {HIGH_WATER_MARK}"
UNCURATED_RAW = (
    "SELECT * FROM pan_raw WHERE id > 0 AND id NOT IN (SELECT id_raw FROM pan_curated)"
)

CURATED_AFTER_LOAD = (
    f"SELECT * EXCLUDE (id) FROM pan_curated UNION ALL {build_curated_sql(PENDING_RAW)}"
)
NEXT_CURATION_BATCH = build_curated_sql(f"{PENDING_RAW} ORDER BY id LIMIT 120000")
REPAIRED_ROWS = build_curated_sql(f"{UNCURATED_RAW} AND id <= {HIGH_WATER_MARK}")

CURATED_SHIFT_COUNTS = f"""
    SELECT data, turno, count(*) AS row_count, count(DISTINCT id_raw) AS distinct_ids,
        min(id_raw) AS first_id_raw, max(id_raw) AS last_id_raw
    FROM ({CURATED_AFTER_LOAD}) GROUP BY data, turno"""

CURATED_FRAMES = build_curated_sql(f"SELECT * FROM ({DECODED_FRAMES}) WHERE id > 0")
KPIS_FROM_FRAMES = build_shift_kpis_sql(CURATED_FRAMES)
KPIS_FROM_RAW = build_shift_kpis_sql(
    build_curated_sql("SELECT * FROM pan_raw WHERE id > 0")
)
LOADED_KPIS = (
    f"FROM ({build_shift_kpis_sql('FROM pan_curated')}) WHERE ultimo_raw_id > 0"
)

_CURATED_AFTER_REPAIR = (
    f"SELECT * EXCLUDE (id) FROM pan_curated UNION ALL {REPAIRED_ROWS}"
)
KPIS_AFTER_REPAIR = (
    f"FROM ({build_shift_kpis_sql(_CURATED_AFTER_REPAIR)}) WHERE ultimo_raw_id > 0"
)

AUDIT_TRAIL = f"""
    WITH loaded AS (
        SELECT data, turno, fluxo, cozedor, id_raw, 0 AS run FROM pan_curated
        UNION ALL
        SELECT data, turno, fluxo, cozedor, id_raw,
            ceil(row_number() OVER (ORDER BY id_raw) / ceil(count(*) OVER () / 3))
        FROM ({build_curated_sql(PENDING_RAW)})),
    touched AS (
        SELECT run, count(*) AS readings, max(id_raw) AS top_id,
            min(run) OVER (PARTITION BY data, turno, fluxo, cozedor) AS first_run
        FROM loaded GROUP BY data, turno, fluxo, cozedor, run)
    SELECT run_no::INT AS run_no,
        coalesce(max(top_id) FILTER (run < run_no), 0) AS mark_before,
        coalesce(max(top_id), 0) AS mark_after,
        coalesce(sum(readings) FILTER (run = run_no), 0)::BIGINT AS linhas_inseridas,
        count(*) FILTER (run = run_no) AS grupos_impactados,
        count(*) FILTER (run = run_no AND first_run < run) AS grupos_removidos,
        count(*) FILTER (run = run_no) AS grupos_inseridos,
        count(*) FILTER (run = first_run) AS kpi_rows
    FROM range(1, 5) AS runs(run_no) LEFT JOIN touched ON run <= run_no GROUP BY run_no"""

RAW_AFTER_RETENTION = f"""
    SELECT *, CASE WHEN timestamp_utc >= TIMESTAMP '2026-09-01 12:00:00' THEN 'recent'
        WHEN id IN (SELECT id_raw FROM ({CURATED_AFTER_LOAD})) THEN 'archived'
        ELSE 'held_back' END AS status
    FROM pan_raw"""
