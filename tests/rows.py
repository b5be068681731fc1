"""Helpers for building small test tables and inspecting stored output. All rows are synthetic."""

import struct
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panhouse.schemas import VALUE_COLUMNS
from panhouse.sources.dataset import TABLE_SCHEMAS

DAY = date(2026, 5, 1)
DEFAULT_VALUES = dict(
    zip(VALUE_COLUMNS, (65.5, -0.75, 88.25, 50.0, 12.5, 30.0, 3, 85.5, 10.25))
)


class Stop(Exception):
    """Simulated crash after a job writes its data but before it commits its bookmark."""


def stop(_report: object) -> None:
    raise Stop


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_timestamp(time_of_day: str = "07:00:00", days: int = 0) -> datetime:
    return datetime.fromisoformat(f"{day(days)} {time_of_day}")


def payload(**overrides: float) -> bytes:
    return struct.pack(">6fh2f", *(DEFAULT_VALUES | overrides).values())


def make_frame(
    number: int, timestamp: datetime | None = None, block: int = 101, **changes: object
) -> dict:
    row = {
        "id": number,
        "timestamp_utc": timestamp or make_timestamp(),
        "db_number": block,
    }
    return row | {"payload": payload()} | changes


def make_reading(
    number: int, timestamp: datetime | None = None, block: int = 101, **changes: object
) -> dict:
    production_line = 1 if block < 200 else 2
    row = {
        "id": number,
        "timestamp_utc": timestamp or make_timestamp(),
        "db_number": block,
        "fluxo": production_line,
    }
    return (
        row
        | {"cozedor": block % 100 + 5 * (production_line - 1)}
        | DEFAULT_VALUES
        | changes
    )


def curated_row(number: int, **changes: object) -> dict:
    row = {
        "id": number,
        "data": DAY,
        "hora": "07:00:00.000000",
        "turno": "A",
        "fluxo": 1,
    }
    return row | {"cozedor": 1} | DEFAULT_VALUES | {"id_raw": number} | changes


def make_silver_row(days: int = 0, **changes: object) -> dict:
    ref_date = day(days)
    row = {
        "source_file": f"pans_{ref_date}.parquet",
        "hora": "07:00:00",
        "turno": "A",
        "fluxo": 1,
    }
    date_fields = {"ano": ref_date.year, "mes": ref_date.month, "dia": ref_date.day}
    date_fields["data_ref"] = make_timestamp("00:00", days)
    return row | {"cozedor": 1} | DEFAULT_VALUES | date_fields | changes


def make_object_lines(key: str, *lines: str | None) -> list[dict]:
    numbered_lines = enumerate(lines, start=1) if lines else [(0, None)]
    return [
        {"object_key": key, "line_no": number, "line_text": text}
        for number, text in numbered_lines
    ]


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_file(path: str | Path, schema: StructType, rows: Iterable[dict]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    for name, rows in tables.items():
        write_file(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect column values (tuples for multiple columns), sorted ascending with nulls first."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()), key=_nulls_first_key
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file in the directory tree to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
