"""Expressions for building and parsing file names and keys in the export store and data lake."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from panhouse.functions.columns import ColumnOrName, as_column

LANDING_PREFIX = "curated/"
EXPORT_FOLDER = "curated/pans/"
ISO_DATE = r"\d{4}-\d{2}-\d{2}"

# Spark's calendar accepts year 0, but such dates are invalid.
_YEAR_ZERO = r"0000-\d{2}-\d{2}"
# Characters that are not allowed in data lake file names.
_UNSAFE_CHAR_PATTERN = r"[^a-zA-Z0-9_\-\.]"


def daily_file_name(day: ColumnOrName) -> Column:
    """Build the logical file name of a daily export."""
    return concat(lit("pans_curated_"), as_column(day).cast("string"), lit(".csv"))


def daily_object_key(prefix: Column, day: ColumnOrName) -> Column:
    """Build the logical object key of a daily export; `prefix` must be empty or end with a slash."""
    date_str = as_column(day).cast("string")
    return concat(prefix, lit("data="), date_str, lit("/"), daily_file_name(day))


def base_name(key: ColumnOrName) -> Column:
    """Return the part of an object key after the last slash."""
    return substring_index(key, "/", -1)


def is_landed(key: ColumnOrName, prefix: str = LANDING_PREFIX) -> Column:
    """Check whether a key qualifies for bronze: a lowercase .csv at any depth under `prefix`."""
    return as_column(key).startswith(prefix) & as_column(key).endswith(".csv")


def landing_decision(key: ColumnOrName, prefix: str = LANDING_PREFIX) -> Column:
    """Return `landed`, or the first matching reason for skipping the object."""
    return (
        when(is_landed(key, prefix), "landed")
        .when(~as_column(key).startswith(prefix), "outside_prefix")
        .when(as_column(key).endswith("/"), "folder")
        .otherwise("not_csv")
    )


def contains_date_pattern(name: ColumnOrName) -> Column:
    """Check whether a name contains a YYYY-MM-DD pattern, even if the date is invalid."""
    return as_column(name).rlike(ISO_DATE)


def date_in_name(name: ColumnOrName) -> Column:
    """Extract the first YYYY-MM-DD date from a name, or null if it is missing or invalid."""
    return regexp_extract(name, f"{_YEAR_ZERO}|({ISO_DATE})", 1).try_cast("date")


def silver_name(file_name: ColumnOrName) -> Column:
    """Convert a bronze file name to its sanitised silver file name."""
    return replace(
        regexp_replace(file_name, _UNSAFE_CHAR_PATTERN, "_"),
        lit(".csv"),
        lit(".parquet"),
    )


def gold_name(silver_file: ColumnOrName) -> Column:
    """Convert a silver file name to its logical gold file name."""
    return replace(silver_file, lit(".parquet"), lit("_gold.parquet"))


def silver_path(vessel: ColumnOrName, silver_file: ColumnOrName) -> Column:
    """Build the logical path of a silver file within a vessel's partition."""
    return format_string("pans/cozedor=%d/%s", vessel, silver_file)
