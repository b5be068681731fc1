"""Bookmarks: small JSON files that track the progress of an incremental load.

A job saves its bookmark after writing its data. A failure in between makes the next run reprocess
some data, which is safe because every load is idempotent; it never causes data to be skipped.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from panhouse.sources import files

FieldParsers = Mapping[str, Callable[[Any], Any]]


class CorruptBookmarkError(ValueError):
    """Raised when a bookmark cannot be parsed. Silently starting over would hide the corruption."""


def parse_bookmark(text: str, parsers: FieldParsers) -> dict[str, Any]:
    """Parse bookmark JSON, converting each field with its parser."""
    try:
        raw_fields = json.loads(text)
        return {name: parse(raw_fields[name]) for name, parse in parsers.items()}
    except (ValueError, KeyError, TypeError) as error:
        raise CorruptBookmarkError(
            f"expected JSON with {list(parsers)}, got {text!r}"
        ) from error


@dataclass(frozen=True)
class Bookmark:
    """A bookmark file and the parsers for its required fields."""

    spark: SparkSession
    path: str
    parsers: FieldParsers

    def load(self) -> dict[str, Any] | None:
        """Return the saved fields, or None if the bookmark does not exist."""
        text = files.read_text(self.spark, self.path)
        return None if text is None else parse_bookmark(text, self.parsers)

    def save(self, **fields: Any) -> None:
        """Overwrite the bookmark atomically."""
        files.write_text(self.spark, self.path, json.dumps(fields, default=str))
