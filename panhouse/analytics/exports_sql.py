"""DuckDB SQL equivalents of the export store checks."""

from panhouse.plans.lake_sql import FILE_NAME, SILVER_NAME, headers_sql
from panhouse.schemas import CURATED

INVENTORY = f"""
    SELECT *, replace(silver_name, '.parquet', '_gold.parquet') AS gold_name,
        nullif(count(silver_name) OVER (PARTITION BY silver_name), 0) AS same_name
    FROM (
        SELECT object_key, {FILE_NAME} AS file_name, count(*) FILTER (line_no >= 1) AS line_count,
            CASE WHEN NOT starts_with(object_key, 'curated/') THEN 'outside_prefix'
                WHEN ends_with(object_key, '/') THEN 'folder'
                WHEN NOT ends_with(object_key, '.csv') THEN 'not_csv' ELSE 'landed' END AS decision,
            CASE WHEN decision = 'landed' THEN {SILVER_NAME} END AS silver_name
        FROM export_lines GROUP BY object_key)"""


def _list_difference_sql(columns: str, but_not: str) -> str:
    difference = (
        f"list_filter({columns}, lambda name: NOT list_contains({but_not}, name))"
    )
    return f"coalesce(array_to_string(list_sort(list_distinct({difference})), ','), '')"


HEADER_DRIFT = f"""
    SELECT object_key, len(names)::INT AS column_count,
        {_list_difference_sql("required", but_not="names")} AS missing_columns,
        {_list_difference_sql("names", but_not="required")} AS extra_columns,
        list_has_all(names, required) AS passes, names = required AS in_order,
        CASE WHEN list_contains(names, 'data_ref') THEN 'data_ref'
            WHEN list_contains(names, 'data') THEN 'data' END AS date_column
    FROM (SELECT *, {CURATED.names} AS required FROM ({headers_sql("FROM export_lines")}))"""
