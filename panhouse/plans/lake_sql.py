"""DuckDB reference queries for the expected output of the lake-side jobs on a data directory."""

from panhouse.plans.plant_sql import CURATED_FRAMES
from panhouse.schemas import STATE, VALUE_COLUMNS

IS_LANDED = "starts_with(object_key, 'curated/') AND ends_with(object_key, '.csv')"
FILE_NAME = "regexp_extract(object_key, '[^/]*$')"
_SAFE_NAME = f"regexp_replace({FILE_NAME}, '[^A-Za-z0-9_.-]', '_', 'g')"
SILVER_NAME = f"replace({_SAFE_NAME}, '.csv', '.parquet')"
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def extract_date_sql(name_expr: str) -> str:
    """Build SQL that extracts the first date in a name, or null if it is missing or invalid."""
    return f"try_cast(regexp_extract({name_expr}, '{_DATE}') AS DATE)"


def _fields(line_expr: str) -> str:
    return f"""list_transform(regexp_extract_all(';' || {line_expr}, ';((?:"[^"]*"?|[^";])*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def headers_sql(lines_query: str) -> str:
    """Build SQL that parses the header column names of each landed object in `lines_query`."""
    return rf"""
        SELECT object_key, CASE WHEN header <> '' THEN list_transform({_fields("header")},
            lambda f: lower(regexp_replace(f, '^\s+|\s+$', '', 'g'))) ELSE [] END AS names
        FROM (
            SELECT object_key,
                regexp_replace(max(line_text) FILTER (line_no = 1), '^' || chr(65279), '') AS header
            FROM ({lines_query}) WHERE {IS_LANDED} GROUP BY object_key)"""


def _text_field_sql(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _numeric_field_sql(name: str, sql_type: str) -> str:
    float_pattern = (
        "(?i)[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)"
    )
    pattern = float_pattern if sql_type == "DOUBLE" else "[+-]?[0-9]+"
    return f"""CASE WHEN regexp_full_match(trim({_text_field_sql(name)}), '{pattern}')
        THEN try_cast(trim({_text_field_sql(name)}) AS {sql_type}) END AS {name}"""


def parsed_lines_sql(lines_query: str) -> str:
    """Build SQL that parses each data line of a query into typed columns and a reject reason."""
    value_exprs = ", ".join(
        _numeric_field_sql(name, "INT" if name == STATE else "DOUBLE")
        for name in VALUE_COLUMNS
    )
    return f"""
        SELECT * EXCLUDE (names, fields, date_text), year(data_ref)::INT AS ano,
            month(data_ref)::INT AS mes, day(data_ref)::INT AS dia,
            CASE WHEN NOT list_has_any(names, ['data_ref', 'data']) THEN 'no_date_column'
                WHEN len(fields) > len(names) THEN 'too_many_fields'
                WHEN date_text IS NOT NULL AND data_ref IS NULL THEN 'bad_date'
                WHEN cozedor IS NULL THEN 'bad_vessel' END AS reason
        FROM (
            SELECT object_key, line_no, line_text, names, fields, {SILVER_NAME} AS source_file,
                {_text_field_sql("hora")} AS hora, {_text_field_sql("turno")} AS turno, {_numeric_field_sql("fluxo", "INT")},
                {_numeric_field_sql("cozedor", "INT")}, {value_exprs}, {_numeric_field_sql("id_raw", "BIGINT")},
                CASE WHEN list_contains(names, 'data_ref') THEN {_text_field_sql("data_ref")}
                    ELSE {_text_field_sql("data")} END AS date_text,
                CASE WHEN regexp_full_match(date_text, '{_DATE}( ([01].|2[0-3]):[0-5].:[0-5].)?')
                    THEN try_cast(date_text AS TIMESTAMP) END AS data_ref
            FROM (SELECT *, {_fields("line_text")} AS fields FROM ({lines_query}))
            JOIN ({headers_sql(lines_query)}) USING (object_key)
            WHERE line_no > 1 AND line_text <> '')"""


def gold_sql(silver_query: str) -> str:
    """Build SQL that adds the brix KPIs to the rows of `silver_query`."""
    return f"""
        SELECT ano, mes, dia, hora, turno, cozedor, brix, temperatura,
            avg(known) OVER (PARTITION BY source_file, cozedor) AS brix_media_cozedor,
            CASE WHEN turno IS NOT NULL
                THEN avg(known) OVER (PARTITION BY source_file, cozedor, turno)
                END AS brix_media_turno,
            CASE WHEN ano + mes + dia IS NOT NULL
                THEN count(known) OVER (PARTITION BY source_file, cozedor, ano, mes, dia)
                END AS kpi_producao,
            source_file, {extract_date_sql("source_file")} AS file_date
        FROM (SELECT *, CASE WHEN NOT isnan(brix) THEN brix END AS known FROM ({silver_query}))"""


EXPORTED_ROWS = """
    SELECT * REPLACE (
            nullif(regexp_replace(c.hora, '[.]000000$', ''), '') AS hora,
            nullif(turno, '') AS turno),
        'pans_curated_' || data || '.csv' AS file_name,
        row_number() OVER (PARTITION BY data ORDER BY fluxo, cozedor, c.hora, id_raw) AS row_no
    FROM pan_curated c"""

EXPORT_MANIFEST = """
    SELECT data, 'curated/pans/data=' || data || '/pans_curated_' || data || '.csv' AS object_name,
        count(*) AS linhas, row_number() OVER (ORDER BY data) AS file_no,
        count(*) OVER () AS total_files, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM pan_curated GROUP BY data"""

BRONZE_LINES = f"""
    SELECT object_key, line_no, {FILE_NAME} AS file_name, {extract_date_sql(FILE_NAME)} AS file_date,
        coalesce(line_text, '') AS line_text
    FROM export_lines WHERE {IS_LANDED} AND line_no >= 1"""

_PARSED_EXPORTS = parsed_lines_sql("SELECT * FROM export_lines")

SILVER_READINGS = f"""
    SELECT * EXCLUDE (object_key, line_no, line_text, reason)
    FROM ({_PARSED_EXPORTS}) WHERE reason IS NULL"""

REJECTED_LINES = f"""
    SELECT object_key, line_no, reason, line_text
    FROM ({_PARSED_EXPORTS}) WHERE reason IS NOT NULL"""

GOLD_AFTER_BOOKMARK = gold_sql(
    f"SELECT * FROM pan_silver WHERE {extract_date_sql('source_file')} > DATE '2026-07-27'"
)

PENDING_SILVER_FILES = f"""
    SELECT *,
        CASE WHEN status = 'pending'
            THEN row_number() OVER (PARTITION BY status ORDER BY file_date, silver_path)
            END AS queue_no,
        greatest(max(file_date) OVER (), DATE '2026-07-27') AS next_last_day
    FROM (
        SELECT source_file, cozedor, count(*) AS row_count,
            'pans/cozedor=' || cozedor || '/' || source_file AS silver_path,
            {extract_date_sql("source_file")} AS file_date,
            CASE WHEN NOT regexp_matches(source_file, '{_DATE}') THEN 'undated'
                WHEN file_date IS NULL THEN 'bad_date'
                WHEN file_date > DATE '2026-07-27' THEN 'pending' ELSE 'done' END AS status
        FROM pan_silver GROUP BY source_file, cozedor)"""

_SILVER_FROM_CURATED = f"""
    SELECT *, file_name AS source_file, year(data)::INT AS ano, month(data)::INT AS mes,
        day(data)::INT AS dia
    FROM ({EXPORTED_ROWS})"""

GOLD_FROM_CURATED = f"""
    SELECT * EXCLUDE (source_file, file_date) FROM ({gold_sql(_SILVER_FROM_CURATED)})"""

LAKE_COUNTS = """
    count(*) AS export_rows, count(*) AS bronze_rows, count(*) AS silver_rows,
    count(*) AS gold_rows, count(*) FILTER (NOT isnan(brix)) AS kpi_producao,
    avg(brix) FILTER (NOT isnan(brix)) AS brix_media_cozedor"""

LAYER_COUNTS_FROM_FRAMES = f"""
    SELECT data, cozedor, count(*) AS raw_rows, count(*) AS curated_rows, count(*) AS kpi_rows,
        {LAKE_COUNTS}, max(data) OVER () AS last_day
    FROM ({CURATED_FRAMES}) GROUP BY data, cozedor"""

LAYER_COUNTS_AFTER_RENUMBERING = f"""
    SELECT data, cozedor, count(*) AS curated_rows, count(DISTINCT (turno, fluxo)) AS kpi_groups,
        count(*) AS kpi_rows, {LAKE_COUNTS}
    FROM (
        SELECT * REPLACE (cozedor - if(fluxo = 2 AND cozedor >= 11, 5, 0) AS cozedor)
        FROM pan_curated)
    GROUP BY data, cozedor"""
