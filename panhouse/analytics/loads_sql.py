"""DuckDB SQL equivalents of the incremental load reports."""

from panhouse.plans.plant_sql import (
    CURATED_VESSEL,
    HIGH_WATER_MARK,
    MIDPOINT_ID,
    build_curated_sql,
)
from panhouse.schemas import VALUE_COLUMNS

VESSEL_NUMBERS = f"""
    WITH numbered AS (
        SELECT db_number, fluxo, cozedor, count(*) AS readings,
            CASE WHEN db_number < 200 THEN 1 ELSE 2 END AS line,
            ((db_number % 100 + 100) % 100)::INT AS local_number,
            local_number + 5 * (line - 1) AS plant_number, {CURATED_VESSEL} AS curated_cozedor
        FROM pan_raw GROUP BY db_number, fluxo, cozedor)
    SELECT db_number, fluxo, cozedor, readings, plant_number,
        CASE WHEN fluxo = line AND cozedor = plant_number THEN 'plant'
            WHEN fluxo = line AND cozedor = local_number THEN 'local' ELSE 'other' END AS numbering,
        curated_cozedor,
        EXISTS (FROM numbered o WHERE o.curated_cozedor = n.curated_cozedor
            AND o.db_number <> n.db_number) AS is_shared
    FROM numbered n"""

BACKLOG = f"""
    SELECT {HIGH_WATER_MARK} AS high_mark, count(*) AS raw_rows, count(*) FILTER (pending) AS pending_rows,
        count(*) FILTER (loaded) AS loaded_rows,
        count(*) FILTER (NOT pending AND NOT loaded) AS skipped_rows,
        ceil(pending_rows / 120000)::BIGINT AS batches_needed,
        min(timestamp_utc) FILTER (pending) AS oldest_pending_at,
        max(timestamp_utc) FILTER (pending) AS newest_pending_at
    FROM (
        SELECT *, id > {HIGH_WATER_MARK} AS pending, id IN (SELECT id_raw FROM pan_curated) AS loaded
        FROM pan_raw)"""

IMPACTED_GROUPS = f"""
    SELECT *, old_rows > 0 AS reopened,
        row_number() OVER (ORDER BY data, turno, fluxo, cozedor) AS group_no,
        ceil(group_no / 10000)::BIGINT AS chunk_no, count(*) OVER () AS total_groups
    FROM (
        SELECT data, turno, fluxo, cozedor, count(*) FILTER (id_raw > {MIDPOINT_ID}) AS new_rows,
            count(*) FILTER (id_raw <= {MIDPOINT_ID}) AS old_rows
        FROM pan_curated GROUP BY data, turno, fluxo, cozedor)
    WHERE new_rows > 0"""

_COLUMNS_MATCH = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM c.{name}"
    for name in ("data", "fluxo", "cozedor", *VALUE_COLUMNS)
)

RECONCILIATION = f"""
    SELECT data, status, count(*) AS readings, min(id_raw) AS first_id, max(id_raw) AS last_id
    FROM (
        SELECT id_raw, coalesce(r.data, c.data) AS data,
            CASE WHEN r.data IS NULL THEN 'purged'
                WHEN c.data IS NULL AND id_raw > {HIGH_WATER_MARK} THEN 'pending'
                WHEN c.data IS NULL THEN 'missed'
                WHEN {_COLUMNS_MATCH} THEN 'equal' ELSE 'changed' END AS status
        FROM ({build_curated_sql("FROM pan_raw")}) r FULL JOIN pan_curated c USING (id_raw))
    GROUP BY data, status"""
