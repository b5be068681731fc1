"""Parse CSV lines into typed readings, using each file's own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    coalesce,
    col,
    day,
    get,
    isnotnull,
    isnull,
    lit,
    month,
    size,
    struct,
    when,
    year,
)

from panhouse.functions.clock import parse_timestamp
from panhouse.functions.columns import alias_columns
from panhouse.functions.csv_fields import header_names, parse_field, split_fields
from panhouse.functions.names import ISO_DATE, base_name, date_in_name, silver_name
from panhouse.operators.lookups import KEY_ROWS, join_summaries
from panhouse.schemas import SILVER, SILVER_REJECTS, VALUE_COLUMNS

# Accepted date column names, in order of precedence.
DATE_COLUMNS = ("data_ref", "data")

_DATE_FIELD = rf"{ISO_DATE}(?: \d{{2}}:\d{{2}}:\d{{2}})?"
_NAMED_FIELDS = ("hora", "turno", "fluxo", "cozedor", *VALUE_COLUMNS, "id_raw")


def parse_object_headers(lines: DataFrame) -> DataFrame:
    """Return each object's header `names`, `date_column`, silver file name, date and line count.

    The date column is chosen per file, not per row: `data_ref` takes precedence even when empty.
    """
    header_candidates = lines.select(
        "object_key", when(col("line_no") == 1, col("line_text")).alias("header")
    )
    date_candidates = [
        when(array_contains("names", name), name) for name in DATE_COLUMNS
    ]
    return (
        header_candidates.groupBy("object_key", "header")
        .count()
        .groupBy("object_key")
        .agg(F.max("header").alias("header"), F.sum("count").alias(KEY_ROWS))
        .select("object_key", KEY_ROWS, header_names(col("header")).alias("names"))
        .withColumns(
            {
                "date_column": coalesce(*date_candidates),
                "source_file": silver_name(base_name("object_key")),
                "file_date": date_in_name(base_name("object_key")),
            }
        )
    )


def _field_index(name: Column) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the header, or -1."""
    return (array_position("names", name) - 1).cast("int")


def parse_lines(
    lines: DataFrame, headers: DataFrame, line_count: int | None = None
) -> DataFrame:
    """Parse non-empty data lines into silver columns, setting `reason` on invalid lines.

    Very large objects are split across tasks to avoid skew. Pass `line_count` if it is known.
    """
    indexes = {name: _field_index(lit(name)) for name in _NAMED_FIELDS}
    indexes["data_ref"] = _field_index(col("date_column"))
    header_lookup = headers.select(
        "object_key",
        "source_file",
        "file_date",
        KEY_ROWS,
        size("names").alias("width"),
        struct(*alias_columns(indexes)).alias("index"),
    )
    raw_fields = {name: get("fields", col("index")[name]) for name in indexes}
    typed = {
        name: parse_field(raw_fields[name], SILVER[name].dataType)
        for name in _NAMED_FIELDS
    }
    typed["data_ref"] = parse_timestamp(raw_fields["data_ref"], _DATE_FIELD)
    reject_reason = (
        when(isnull("index.data_ref"), "no_date_column")
        .when(size("fields") > col("width"), "too_many_fields")
        .when((raw_fields["data_ref"] != "") & isnull("data_ref"), "bad_date")
        .when(isnull("cozedor"), "bad_vessel")
    )
    date_parts = {
        "ano": year("data_ref"),
        "mes": month("data_ref"),
        "dia": day("data_ref"),
    }
    data_lines = (
        lines.filter((col("line_no") > 1) & (col("line_text") != ""))
        .select("object_key", "line_no", "line_text")
        .withColumn("fields", split_fields(col("line_text")))
    )
    return (
        join_summaries(
            data_lines, header_lookup, ["object_key"], ["line_no"], line_count
        )
        .withColumns(typed)
        .withColumns({**date_parts, "reason": reject_reason})
    )


def compact_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Drop intermediate columns, keeping the object key and raw text only for rejected lines."""
    is_rejected = isnotnull("reason")
    reject_columns = {
        name: when(is_rejected, col(name)) for name in SILVER_REJECTS.names
    }
    return parsed.select(*SILVER.names, "file_date", *alias_columns(reject_columns))


def accepted_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed lines as silver readings, including duplicates."""
    return parsed.filter(isnull("reason")).select(*SILVER.names, "file_date")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and the first matching rejection reason."""
    return parsed.filter(isnotnull("reason")).select(*SILVER_REJECTS.names, "file_date")
