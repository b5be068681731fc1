"""Tests for ingesting controller frames into the raw table."""

import os
import struct
from pathlib import Path
from random import Random

import pytest

from panhouse.operators.curation import curate
from panhouse.operators.frames import decode_frames
from panhouse.plans.ingest import IngestReport, ingest_frames
from panhouse.schemas import FRAMES, VALUE_COLUMNS, MissingColumnsError
from panhouse.sources import layers
from panhouse.sources.tables import Table
from tests.rows import (
    make_frame,
    make_timestamp,
    payload,
    get_file_mtimes,
    table,
    values,
    write_file,
)

# NaN, -inf, +inf, -0.0, the smallest subnormal, 0.1, state -32768, the largest float, 1.
SPECIAL_VALUES_HEX = (
    "7FC00000 FF800000 7F800000 80000000 00000001 3DCCCCCD 8000 7F7FFFFF 3F800000"
)


def test_decoding_is_exact_for_any_bit_pattern(spark):
    rng = Random(0)
    payloads = [
        bytes.fromhex(SPECIAL_VALUES_HEX),
        *(rng.randbytes(34) for _ in range(3000)),
    ]
    frames_df = table(
        spark,
        FRAMES,
        [make_frame(n, payload=content) for n, content in enumerate(payloads)],
    )
    actual = [
        repr(row[1:]) for row in values(decode_frames(frames_df), "id", *VALUE_COLUMNS)
    ]
    assert actual == [repr(struct.unpack(">6fh2f", content)) for content in payloads]


@pytest.mark.parametrize(
    ("numbering", "raw_numbers", "curated_numbers"),
    [("plant", [1, 5, 6, 10], [1, 5, 11, 15]), ("local", [1, 1, 5, 5], [1, 5, 6, 10])],
)
def test_vessel_numbers_follow_numbering_scheme(
    spark, numbering, raw_numbers, curated_numbers
):
    frames_df = table(
        spark,
        FRAMES,
        [make_frame(block, block=block) for block in (101, 105, 201, 205)],
    )
    raw_df = decode_frames(frames_df, numbering)
    assert values(raw_df, "cozedor") == raw_numbers
    assert values(curate(raw_df), "cozedor") == curated_numbers


def test_each_frame_is_ingested_or_quarantined_exactly_once(spark, at):
    def ingest() -> IngestReport:
        return ingest_frames(spark, at.frames, at.raw, at.frame_quarantine)

    invalid_frames = [
        make_frame(2, payload=None),
        make_frame(3, payload=b""),
        make_frame(4, payload=payload() + b"\0"),
    ]
    write_file(
        f"{at.frames}/first.parquet",
        FRAMES,
        [make_frame(5), make_frame(5), *invalid_frames],
    )
    assert ingest() == IngestReport(readings=1, rejects=3)

    mtimes_before = get_file_mtimes(at.raw)
    assert ingest() == IngestReport()
    assert get_file_mtimes(at.raw) == mtimes_before

    write_file(
        f"{at.frames}/later/second.parquet",
        FRAMES,
        [make_frame(5), make_frame(1, make_timestamp(days=-9))],
    )
    assert ingest() == IngestReport(readings=1)
    assert values(Table(spark, at.raw, layers.RAW).read(), "id") == [1, 5]
    quarantine_df = Table(spark, at.frame_quarantine, layers.FRAME_QUARANTINE).read()
    reasons = dict(values(quarantine_df, "id", "reason"))
    assert reasons == {2: "read_failed", 3: "too_short", 4: "too_long"}


def test_accepts_db_column_alias_with_narrower_integer_type(spark, at):
    frames_df = table(spark, FRAMES, [make_frame(1, block=202)])
    drifted_df = frames_df.withColumn("db", frames_df.db_number.cast("int")).drop(
        "db_number"
    )
    drifted_df.write.parquet(at.frames)
    ingest_frames(spark, at.frames, at.raw, at.frame_quarantine)
    assert values(Table(spark, at.raw, layers.RAW).read(), "db_number") == [202]


def test_missing_payload_column_raises(spark, at):
    table(spark, FRAMES, [make_frame(1)]).drop("payload").write.parquet(at.frames)
    with pytest.raises(MissingColumnsError, match="payload"):
        ingest_frames(spark, at.frames, at.raw, at.frame_quarantine)


def test_already_ingested_files_are_not_reread(spark, at):
    def ingest() -> IngestReport:
        return ingest_frames(spark, at.frames, at.raw, at.frame_quarantine)

    ingested_path = Path(
        write_file(f"{at.frames}/stored.parquet", FRAMES, [make_frame(1)])
    )
    os.utime(ingested_path, (1e9, 1e9))
    ingest()
    # Corrupt the file but keep its size and mtime, so any attempt to reread it fails.
    ingested_path.write_bytes(bytes(ingested_path.stat().st_size))
    os.utime(ingested_path, (1e9, 1e9))
    assert ingest() == IngestReport()
    write_file(f"{at.frames}/new.parquet", FRAMES, [make_frame(1), make_frame(2)])
    assert ingest() == IngestReport(readings=1)


def test_new_file_with_older_mtime_is_ingested(spark, at):
    for frame_id, mtime in ((1, 2e9), (2, 1e9)):
        os.utime(
            write_file(
                f"{at.frames}/{frame_id}.parquet", FRAMES, [make_frame(frame_id)]
            ),
            (0, mtime),
        )
        assert (
            ingest_frames(spark, at.frames, at.raw, at.frame_quarantine).readings == 1
        )
