"""Decode controller frames into readings.

Frames may be delivered more than once. Each distinct frame yields one reading or one rejected row.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from panhouse.functions.binary import as_float32, as_int16, read_unsigned_int
from panhouse.functions.plant import (
    LINE_2_OFFSET,
    line_of,
    local_number,
    with_line_offset,
)
from panhouse.schemas import BLOCK, FRAMES, TIME

FRAME_BYTES = 34

# The controller's data block: field, byte offset and type.
FRAME_LAYOUT = (
    ("temperatura", 0, "float32"),
    ("pressao_vacuo", 4, "float32"),
    ("brix", 8, "float32"),
    ("nivel", 12, "float32"),
    ("vazao_vapor", 16, "float32"),
    ("vazao_alimentacao", 20, "float32"),
    ("estado_batelada", 24, "int16"),
    ("pureza", 26, "float32"),
    ("condensado", 30, "float32"),
)
_SIZES = {"float32": 4, "int16": 2}
_DECODERS = {"float32": as_float32, "int16": as_int16}

Numbering = Literal["plant", "local"]
_LINE_2_OFFSETS = {"plant": LINE_2_OFFSET, "local": 0}


def _is_complete_frame() -> Column:
    return length("payload").eqNullSafe(FRAME_BYTES)


def decode_frames(frames: DataFrame, numbering: Numbering = "plant") -> DataFrame:
    """Deduplicate and decode complete frames, preserving even invalid values bit for bit.

    `plant` numbering puts line 2's vessels after line 1's. Curation adds that offset again, so
    block 201 becomes vessel 11. With `local` numbering only curation adds it, giving vessel 6.
    """
    if numbering not in _LINE_2_OFFSETS:
        raise ValueError(
            f"numbering must be one of {list(_LINE_2_OFFSETS)}, not {numbering!r}"
        )
    vessel = with_line_offset(
        local_number(BLOCK), line_of(BLOCK), _LINE_2_OFFSETS[numbering]
    )
    raw_bits = {
        name: read_unsigned_int("payload", offset, _SIZES[dtype])
        for name, offset, dtype in FRAME_LAYOUT
    }
    values = [
        _DECODERS[dtype](col(name)).alias(name) for name, _, dtype in FRAME_LAYOUT
    ]
    return (
        frames.filter(_is_complete_frame())
        .select(*FRAMES.names)
        .distinct()
        .withColumns(raw_bits)
        .select(
            "id",
            TIME,
            BLOCK,
            line_of(BLOCK).alias("fluxo"),
            vessel.alias("cozedor"),
            *values,
        )
    )


def get_failed_reads(frames: DataFrame) -> DataFrame:
    """Return one row per distinct rejected frame, with its payload size and rejection reason."""
    size = length("payload")
    reason = (
        when(size.isNull(), "read_failed")
        .when(size < FRAME_BYTES, "too_short")
        .otherwise("too_long")
    )
    return (
        frames.filter(~_is_complete_frame())
        .select("id", TIME, BLOCK, size.alias("payload_bytes"), reason.alias("reason"))
        .distinct()
    )
