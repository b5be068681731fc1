"""SQL fragments shared by the reports' DuckDB reference queries.

The reference queries define each report's output as simply as possible, using whole-series windows
and range joins that would not scale. The tests compare the Spark queries against them.
"""

from panhouse.schemas import MEASURES


def finite_means_sql(*measures: str) -> str:
    """Build SQL for the mean of each measure's finite values, aliased as `<measure>_mean`."""
    return ", ".join(f"avg({m}) FILTER (isfinite({m})) AS {m}_mean" for m in measures)


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL for the difference between two timestamps in fractional seconds."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def with_run_numbers(query: str, partition_by: str, continues_run: str) -> str:
    """Build SQL adding `run_no` and `next_at` to a query; `continues_run` may use `lag(...) OVER w`."""
    window = f"WINDOW w AS (PARTITION BY {partition_by} ORDER BY timestamp_utc, id)"
    return f"""
        SELECT *, count(*) FILTER (linked IS NOT TRUE) OVER w AS run_no,
            row_number() OVER w AS place,
            CASE WHEN lead(timestamp_utc) OVER w <= timestamp_utc + INTERVAL 30 MINUTE
                THEN lead(timestamp_utc) OVER w END AS next_at,
            lead(estado_batelada) OVER w AS following_state
        FROM (
            SELECT *, ({continues_run})
                AND timestamp_utc <= lag(timestamp_utc) OVER w + INTERVAL 30 MINUTE AS linked
            FROM ({query}) {window})
        {window}"""


SENSOR_VALUES = f"""
    SELECT * FROM pan_raw UNPIVOT INCLUDE NULLS (value FOR sensor IN ({", ".join(MEASURES)}))"""

FINITE_VALUES = f"SELECT * FROM ({SENSOR_VALUES}) WHERE isfinite(value)"

CHECKS = f"""
    SELECT *, nullif(low_limit, 'NaN') AS low, nullif(high_limit, 'NaN') AS high,
        coalesce(value < low OR value > high, false) AS failed
    FROM ({FINITE_VALUES}) JOIN sensor_limits USING (db_number, estado_batelada, sensor)"""

HELD_READINGS = """
    SELECT *, least(timestamp_utc + INTERVAL 30 MINUTE, coalesce(
        lead(timestamp_utc) OVER (PARTITION BY db_number ORDER BY timestamp_utc, id),
        timestamp_utc)) AS held_until
    FROM pan_raw"""

MATCHED_SAMPLES = """
    SELECT s.*, r.* EXCLUDE (db_number)
    FROM lab_samples s LEFT JOIN pan_raw r ON r.db_number = s.db_number
        AND r.timestamp_utc BETWEEN s.sampled_at - INTERVAL 15 MINUTE AND s.sampled_at
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY timestamp_utc DESC, id DESC) = 1"""
