"""DuckDB SQL equivalents of the collector log reports."""

from panhouse.analytics.common_sql import seconds_between_sql


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN doc ->> '{path}' END"


_LINES = rf"""
    SELECT log_id, collector, {_json_string_sql("$.level")} AS level, {_json_string_sql("$.message")} AS message,
        {_json_string_sql("$.extra.exception")} AS error_text,
        CASE WHEN regexp_full_match({_json_string_sql("$.timestamp")},
                '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(doc ->> '$.timestamp' AS TIMESTAMP) END AS logged_at,
        CASE WHEN json_type(doc, '$.extra.db') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.extra.db' AS BIGINT) END AS db,
        level IS NOT NULL AND message IS NOT NULL AND logged_at IS NOT NULL AS valid
    FROM (
        SELECT DISTINCT log_id, collector,
            CASE WHEN json_valid(line_text) THEN line_text END AS doc
        FROM collector_logs)"""

EVENT_COUNTS = rf"""
    SELECT collector, if(valid, logged_at::DATE, NULL) AS data, if(valid, level, NULL) AS log_level,
        CASE WHEN NOT valid THEN 'unparsed' WHEN failed_read THEN 'read failed'
            ELSE message END AS event,
        CASE WHEN NOT valid THEN NULL WHEN failed_read THEN message[15:]::BIGINT
            ELSE db END AS db_number,
        count(*) AS line_count
    FROM (
        SELECT *, regexp_full_match(message, 'read failed DB\d{{1,18}}') AS failed_read
        FROM ({_LINES}))
    GROUP BY ALL"""

OUTAGES = f"""
    WITH lines AS (
        SELECT * FROM ({_LINES})
        WHERE valid AND message IN ('loop failed', 'connected', 'connecting')),
    openings AS (
        SELECT log_id AS first_log_id, collector, logged_at AS started_at,
            min(log_id) FILTER (message = 'connected')
                OVER (PARTITION BY collector ORDER BY log_id DESC) AS closing_id
        FROM lines WHERE message <> 'connecting'
        QUALIFY message = 'loop failed' AND lag(message)
            OVER (PARTITION BY collector ORDER BY log_id) IS DISTINCT FROM 'loop failed')
    SELECT first_log_id, collector, started_at,
        max(logged_at) FILTER (log_id = closing_id) AS ended_at,
        {seconds_between_sql("started_at", "ended_at")} AS duration_s,
        count(*) FILTER (message = 'loop failed') AS failures,
        count(*) FILTER (message = 'connecting') AS attempts
    FROM openings JOIN lines USING (collector)
    WHERE log_id BETWEEN first_log_id AND coalesce(closing_id, log_id)
    GROUP BY first_log_id, collector, started_at"""

LOST_READINGS = f"""
    SELECT log_id, collector, logged_at AS failed_at, error_text,
        coalesce(lead(message) OVER w = 'row stored' AND lead(logged_at) OVER w
            BETWEEN logged_at AND logged_at + INTERVAL 10 SECOND, false) AS logged_as_stored,
        CASE WHEN logged_as_stored THEN lead(db) OVER w END AS db_number
    FROM ({_LINES}) WHERE valid WINDOW w AS (PARTITION BY collector ORDER BY log_id)
    QUALIFY message = 'store failed'"""
