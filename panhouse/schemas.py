"""Schemas for every layer, and helpers to validate and enforce them.

Column names are Portuguese because the plant's tables use them; the README has a glossary.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BINARY, BOOLEAN = BinaryType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

BLOCK = "db_number"
TIME = "timestamp_utc"
STATE = "estado_batelada"

# Maps each measure to its mean column in the shift KPI table.
KPI_MEANS = {
    "temperatura": "temperatura_media",
    "pressao_vacuo": "pressao_vacuo_media",
    "brix": "brix_medio",
    "nivel": "nivel_medio",
    "vazao_vapor": "vazao_vapor_media",
    "vazao_alimentacao": "vazao_alimentacao_media",
    "pureza": "pureza_media",
    "condensado": "condensado_medio",
}
MEASURES = tuple(KPI_MEANS)
VALUE_COLUMNS = (*MEASURES[:6], STATE, *MEASURES[6:])

SHIFT_GROUP_KEYS = ("data", "turno", "fluxo", "cozedor")
READING_ORDER = (TIME, "id")

# Some collectors name the block column differently.
COLUMN_ALIASES = {"db": BLOCK}


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *build_schema(**columns)])


_VALUE_TYPES = {name: INT if name == STATE else DOUBLE for name in VALUE_COLUMNS}

FRAMES = build_schema(id=LONG, timestamp_utc=TIMESTAMP, db_number=LONG, payload=BINARY)
FRAME_REJECTS = build_schema(
    id=LONG, timestamp_utc=TIMESTAMP, db_number=LONG, payload_bytes=INT, reason=TEXT
)
RAW = build_schema(
    id=LONG,
    timestamp_utc=TIMESTAMP,
    db_number=LONG,
    fluxo=INT,
    cozedor=INT,
    **_VALUE_TYPES,
)
CURATED = build_schema(
    id=LONG,
    data=DATE,
    hora=TEXT,
    turno=TEXT,
    fluxo=INT,
    cozedor=INT,
    **_VALUE_TYPES,
    id_raw=LONG,
)
SHIFT_KPIS = build_schema(
    id=LONG,
    data=DATE,
    turno=TEXT,
    fluxo=INT,
    cozedor=INT,
    qtd_registros=LONG,
    **dict.fromkeys(KPI_MEANS.values(), DOUBLE),
    ultimo_raw_id=LONG,
    data_processamento=TIMESTAMP,
)

OBJECT_LINES = build_schema(object_key=TEXT, line_no=LONG, line_text=TEXT)
BRONZE = build_schema(
    object_key=TEXT, line_no=LONG, file_name=TEXT, file_date=DATE, line_text=TEXT
)
SILVER = build_schema(
    source_file=TEXT,
    hora=TEXT,
    turno=TEXT,
    fluxo=INT,
    cozedor=INT,
    **_VALUE_TYPES,
    id_raw=LONG,
    data_ref=TIMESTAMP,
    ano=INT,
    mes=INT,
    dia=INT,
)
SILVER_REJECTS = build_schema(
    object_key=TEXT, line_no=LONG, reason=TEXT, line_text=TEXT
)
GOLD = build_schema(
    ano=INT,
    mes=INT,
    dia=INT,
    hora=TEXT,
    turno=TEXT,
    cozedor=INT,
    brix=DOUBLE,
    temperatura=DOUBLE,
    brix_media_cozedor=DOUBLE,
    brix_media_turno=DOUBLE,
    kpi_producao=LONG,
    source_file=TEXT,
    file_date=DATE,
)

COLLECTOR_LOGS = build_schema(log_id=LONG, collector=TEXT, line_text=TEXT)
LAB_SAMPLES = build_schema(
    sample_id=LONG,
    db_number=LONG,
    sampled_at=TIMESTAMP,
    brix_lab=DOUBLE,
    pureza_lab=DOUBLE,
)
POLL_BLOCKS = build_schema(db_number=LONG, pan_name=TEXT, grade=TEXT, volume_m3=DOUBLE)
SENSOR_LIMITS = build_schema(
    db_number=LONG,
    estado_batelada=INT,
    sensor=TEXT,
    low_limit=DOUBLE,
    high_limit=DOUBLE,
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table_name: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"the {table_name} table lacks the columns {self.missing}")


def require_columns(
    df: DataFrame, column_names: Iterable[str], table_name: str
) -> None:
    """Raise if any required column is missing. Column order and extra columns are ignored."""
    missing = set(column_names) - set(df.columns)
    if missing:
        raise MissingColumnsError(table_name, missing)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema's types, adding any missing columns as nulls."""
    actual_types = {field.name: field.dataType for field in df.schema}
    casts = {
        field.name: (col(field.name) if field.name in actual_types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def _find_column_aliases(df: DataFrame) -> dict[str, str]:
    names = set(df.columns)
    return {
        alias: canonical
        for alias, canonical in COLUMN_ALIASES.items()
        if alias in names and canonical not in names
    }


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate the column names, then cast and select exactly the schema's columns, in order."""
    if aliases := _find_column_aliases(df):
        df = df.withColumnsRenamed(aliases)
    require_columns(df, schema.names, table_name)
    typed_df = cast_to_schema(df, schema)
    return (
        typed_df if typed_df.columns == schema.names else typed_df.select(*schema.names)
    )


def resolve_source_schema(
    schema: StructType, df: DataFrame, table_name: str
) -> StructType:
    """Validate the column names, then return the schema with the names used by the source."""
    conform_to_schema(df, schema, table_name)
    source_names = {
        canonical: alias for alias, canonical in _find_column_aliases(df).items()
    }
    return build_schema(
        **{source_names.get(field.name, field.name): field.dataType for field in schema}
    )
