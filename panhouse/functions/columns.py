"""Helpers for functions that accept either a column or its name."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]
