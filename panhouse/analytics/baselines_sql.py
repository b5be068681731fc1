"""DuckDB reference queries for the outlier and baseline reports."""

from panhouse.analytics.common_sql import FINITE_VALUES

_VALUES = f"SELECT * FROM ({FINITE_VALUES}) WHERE estado_batelada IS NOT NULL"
_SERIES_WINDOW = "(PARTITION BY db_number, estado_batelada, sensor)"

OUTLIERS = f"""
    SELECT id, sensor, db_number, estado_batelada, value AS observed, centre, spread,
        0.6745 * (value - centre) / spread AS score
    FROM (
        SELECT *, median(abs(value - centre)) OVER {_SERIES_WINDOW} AS spread
        FROM (SELECT *, median(value) OVER {_SERIES_WINDOW} AS centre FROM ({_VALUES})))
    WHERE spread > 0 AND abs(score) > 3.5"""


def _sigma_clip_sql(iterations: int) -> str:
    if not iterations:
        return f"SELECT *, [count(*) OVER {_SERIES_WINDOW}] AS sizes FROM ({_VALUES})"
    return f"""
        SELECT * REPLACE (list_append(sizes, count(*) OVER {_SERIES_WINDOW}) AS sizes)
        FROM (
            SELECT * FROM ({_sigma_clip_sql(iterations - 1)})
            QUALIFY min(value) OVER {_SERIES_WINDOW} = max(value) OVER {_SERIES_WINDOW}
                OR abs(value - avg(value) OVER {_SERIES_WINDOW}) <= 3 * stddev(value) OVER {_SERIES_WINDOW})"""


CLIPPED_BASELINES = f"""
    SELECT db_number, estado_batelada, sensor, sizes[1] AS readings,
        (list_unique(sizes) - 1)::INT AS rounds, count(*) AS kept, avg(value) AS baseline_mean,
        stddev_samp(value) AS baseline_std
    FROM ({_sigma_clip_sql(5)}) GROUP BY db_number, estado_batelada, sensor, sizes"""
