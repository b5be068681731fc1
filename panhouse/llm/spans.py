"""Text spans detected by a scan, with helpers to sort, convert, mask and format them."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat_ws,
    lit,
    sort_array,
    struct,
    transform,
)


class Span(NamedTuple):
    """Code points from `start` to `end` (exclusive). `is_base` marks a base rule match."""

    kind: str
    start: int
    end: int
    is_base: bool = False
    confidence: float = 1.0


SPANS_TYPE = (
    "array<struct<kind string, start int, end int, is_base boolean, confidence double>>"
)

_FIELD_TYPES = (pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.float64())
_ARROW_TYPE = pa.list_(pa.struct(zip(Span._fields, _FIELD_TYPES, strict=True)))


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then longest first, then by kind."""
    return sorted(spans, key=lambda span: (span.start, -span.end, span.kind))


def spans_to_arrow(spans_per_text: Sequence[Iterable[Span]]) -> pa.ListArray:
    """Build an Arrow array of `SPANS_TYPE` with each text's spans sorted by position."""
    return pa.array([sort_spans(spans) for spans in spans_per_text], _ARROW_TYPE)


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with its kind, such as [EMAIL]. Overlapping spans are merged."""
    parts, last_end = [], 0
    for span in sort_spans(spans):
        if span.start >= last_end:
            parts += [text[last_end : span.start], f"[{span.kind.upper()}]"]
        last_end = max(last_end, span.end)
    return "".join([*parts, text[last_end:]])


def format_spans(spans: Column, kinds: Sequence[str], order: Sequence[str]) -> Column:
    """Format spans as comma-separated kind:start:end entries.

    `order` lists the sort keys, chosen from "start" and "rank" (the kind's position in `kinds`).
    """

    def to_sortable_entry(span: Column) -> Column:
        keys = {
            "rank": array_position(lit(list(kinds)), span["kind"]),
            "start": span["start"],
        }
        text = concat_ws(":", span["kind"], span["start"], span["end"])
        return struct(
            *(keys[key].alias(key) for key in order), span["end"], text.alias("text")
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
