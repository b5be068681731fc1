"""Read the plant's tables from a data directory, each stored as NAME.parquet (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from panhouse import schemas
from panhouse.sources import files
from panhouse.sources.tables import read_source

TABLE_SCHEMAS = {
    "pan_frames": schemas.FRAMES,
    "pan_raw": schemas.RAW,
    "pan_curated": schemas.CURATED,
    "export_lines": schemas.OBJECT_LINES,
    "pan_silver": schemas.SILVER,
    "collector_logs": schemas.COLLECTOR_LOGS,
    "lab_samples": schemas.LAB_SAMPLES,
    "poll_blocks": schemas.POLL_BLOCKS,
    "sensor_limits": schemas.SENSOR_LIMITS,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table and validate that it has the required columns."""
    return read_source(
        spark,
        get_table_path(data_dir, table_name),
        TABLE_SCHEMAS[table_name],
        table_name,
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from the data directory, in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
