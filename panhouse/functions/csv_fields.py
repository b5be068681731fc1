"""Expressions for splitting semicolon-delimited lines and casting their fields.

Spark's CSV reader applies one schema by position to every file in a read. These expressions
parse line by line, so a single scan can handle files with different headers.
"""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import DataType, DoubleType

# Matches a field and its leading semicolon. An unclosed quote extends to the end of the line.
_FIELD_PATTERN = r';((?:[^";]++|"[^"]*+"?+)*+)'
_NUMBER_PATTERN = (
    r"(?i)\A\s*[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*\z"
)
_NAN_PATTERN = r"(?i)\A\s*[+-]?nan\s*\z"


def _unquote(field: Column) -> Column:
    is_quoted = (length(field) > 1) & field.startswith('"') & field.endswith('"')
    content = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line on semicolons outside double quotes and unquote each field."""
    fields = regexp_extract_all(concat(lit(";"), line), lit(_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ";")
    )


def _normalise_column_name(field: Column) -> Column:
    """Trim and lowercase, avoiding Unicode case tables if possible (seconds to load per executor)."""
    trimmed = regexp_replace(field, r"(?U)\A\s+|\s+\z", "")
    ascii_lowered = translate(trimmed, ascii_uppercase, ascii_lowercase)
    return when(field.rlike(r"[^\p{ASCII}\p{Ll}]"), lower(trimmed)).otherwise(
        ascii_lowered
    )


def header_names(line: Column) -> Column:
    """Return trimmed, lowercase column names without the BOM; an empty header gives an empty array."""
    header = regexp_replace(line, r"\A\x{FEFF}", "")
    names = transform(split_fields(header), _normalise_column_name)
    return when(header != "", names).otherwise(array().cast("array<string>"))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as a string, integer or double, returning null if it is empty or invalid."""
    if isinstance(data_type, DoubleType):
        # A plain cast would also accept Java literals such as 1f and 0x1p3.
        number = when(text.rlike(_NUMBER_PATTERN), text.cast(data_type))
        return number.when(text.rlike(_NAN_PATTERN), math.nan)
    return when(text != "", text.try_cast(data_type))
