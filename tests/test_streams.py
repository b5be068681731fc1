"""Streaming tests for restarts, micro-batch replay, late data and duplicates."""

import math
from collections.abc import Callable
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from panhouse.schemas import (
    CURATED,
    FRAMES,
    LAB_SAMPLES,
    RAW,
    SENSOR_LIMITS,
    MissingColumnsError,
)
from panhouse.sources import layers
from panhouse.sources.tables import Table
from panhouse.streaming import control_room, plant
from tests.rows import (
    Stop,
    day,
    make_frame,
    make_timestamp,
    make_reading,
    get_file_mtimes,
    table,
    values,
    write_file,
)


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def view(tmp_path) -> str:
    return str(tmp_path / "view")


@pytest.fixture
def deliver(inbox) -> Callable:
    file_counter = count()

    def write_input_file(schema, *rows, folder=inbox):
        write_file(Path(folder, f"{next(file_counter)}.parquet"), schema, rows)

    return write_input_file


@pytest.fixture
def crash_after(monkeypatch) -> Callable:
    """Return a runner that fails a stream after a table write, before the checkpoint commit."""

    def run_until_crash(method_name: str, start_query: Callable) -> None:
        original_write = getattr(Table, method_name)

        def write_and_crash(*args):
            original_write(*args)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(Table, method_name, write_and_crash)
            start_query().awaitTermination()

    return run_until_crash


def test_ingest_deduplicates_replayed_and_redelivered_frames(
    spark, at, inbox, deliver, crash_after
):
    def start_query():
        return plant.start_ingest(spark, inbox, at.raw, at.frame_quarantine)

    deliver(FRAMES, make_frame(5), make_frame(6, payload=None))
    crash_after("append", start_query)
    deliver(
        FRAMES,
        make_frame(5),
        make_frame(6, payload=None),
        make_frame(1, make_timestamp(days=-400)),
    )
    start_query().awaitTermination()
    assert values(Table(spark, at.raw, layers.RAW).read(), "id") == [1, 5]
    assert values(
        Table(spark, at.frame_quarantine, layers.FRAME_QUARANTINE).read(), "id"
    ) == [6]


def test_curation_accepts_out_of_order_ids(spark, at, inbox, deliver, crash_after):
    deliver(RAW, make_reading(9), make_reading(0))
    crash_after("append", lambda: plant.start_curation(spark, inbox, at.curated))
    deliver(RAW, make_reading(3), make_reading(9))
    plant.start_curation(spark, inbox, at.curated).awaitTermination()
    assert values(Table(spark, at.curated, layers.CURATED).read(), "id_raw") == [3, 9]


def test_curation_deduplicates_within_micro_batch(spark, at, inbox, deliver):
    for _ in range(2):
        deliver(RAW, make_reading(1), make_reading(2))
    plant.start_curation(spark, inbox, at.curated).awaitTermination()
    assert values(Table(spark, at.curated, layers.CURATED).read(), "id_raw") == [1, 2]


def test_schema_is_validated_before_stream_starts(spark, at):
    table(spark, RAW, [make_reading(1)]).drop("brix").write.parquet(at.raw)
    with pytest.raises(MissingColumnsError, match="brix"):
        plant.start_curation(spark, at.raw, at.curated)


def test_late_row_does_not_overwrite_newer_status_board_row(
    spark, view, inbox, deliver
):
    first_batch = [
        make_reading(1, make_timestamp("08:00")),
        make_reading(2, make_timestamp("07:30"), 102),
    ]
    second_batch = [
        make_reading(3, make_timestamp("07:00")),
        make_reading(4, make_timestamp("07:29:59"), 201),
    ]
    for rows in (first_batch, second_batch):
        deliver(RAW, *rows)
        control_room.start_board(spark, inbox, view).awaitTermination()
    board = values(
        Table(spark, view, control_room.STATUS_BOARD).read(), "id", "readings", "silent"
    )
    assert board == [(1, 2, False), (2, 1, False), (4, 1, True)]


def test_late_row_updates_moving_means_for_its_windows(spark, view, inbox, deliver):
    for row in (
        make_reading(1, make_timestamp("00:10"), brix=80.0),
        make_reading(2, make_timestamp("00:00"), brix=90.0),
    ):
        deliver(RAW, row)
        control_room.start_moving_means(spark, inbox, view).awaitTermination()
    means = values(
        Table(spark, view, control_room.MOVING_MEANS).read(), "window_end", "brix_mean"
    )
    assert [(end.minute, mean) for end, mean in means] == [
        (10, 90),
        (20, 85),
        (30, 85),
        (40, 80),
    ]


def test_late_row_merges_two_sessions(spark, view, inbox, deliver):
    def ingest_and_read_sessions(*rows):
        deliver(RAW, *rows)
        control_room.start_sessions(spark, inbox, view).awaitTermination()
        return values(
            Table(spark, view, control_room.SESSIONS).read(), "started_at", "readings"
        )

    first_start = make_timestamp("07:00")
    second_start = make_timestamp("08:00")
    assert ingest_and_read_sessions(
        make_reading(1, first_start), make_reading(2, second_start)
    ) == [(first_start, 1), (second_start, 1)]
    assert ingest_and_read_sessions(make_reading(3, make_timestamp("07:30"))) == [
        (first_start, 3)
    ]


def test_session_update_does_not_rewrite_unaffected_partitions(
    spark, view, inbox, deliver
):
    deliver(
        RAW,
        make_reading(1, make_timestamp("00:10")),
        make_reading(2, make_timestamp(days=3)),
    )
    control_room.start_sessions(spark, inbox, view).awaitTermination()
    original_mtimes = get_file_mtimes(Path(view, f"data={day(3)}"))
    deliver(
        RAW,
        make_reading(3, make_timestamp("23:50", days=-1)),
        make_reading(4, make_timestamp(days=9)),
    )
    control_room.start_sessions(spark, inbox, view).awaitTermination()
    sessions = values(
        Table(spark, view, control_room.SESSIONS).read(), "data", "readings"
    )
    assert sessions == [(day(-1), 2), (day(3), 1), (day(9), 1)]
    assert (
        original_mtimes
        and get_file_mtimes(Path(view, f"data={day(3)}")) == original_mtimes
    )


def test_alarms_are_raised_once_and_only_for_limit_violations(
    spark, view, inbox, deliver
):
    limit = {"db_number": 101, "estado_batelada": 3, "sensor": "brix"}
    limits_df = table(
        spark, SENSOR_LIMITS, [limit | {"low_limit": 80.0, "high_limit": 90.0}]
    )
    for brix_by_id in (
        {1: 79.0, 2: 80.0, 3: math.inf},
        {4: 90.0, 5: 91.0, 6: math.nan},
    ):
        deliver(
            RAW,
            *(
                make_reading(reading_id, brix=brix)
                for reading_id, brix in brix_by_id.items()
            ),
        )
        control_room.start_alarms(spark, inbox, limits_df, view).awaitTermination()
    alarms = values(
        Table(spark, view, control_room.ALARMS).read(), "id", "side", "limit_value"
    )
    assert alarms == [(1, "low", 80.0), (5, "high", 90.0)]


def test_lab_comparison_updates_when_readings_arrive_after_sample(
    spark, view, inbox, deliver, tmp_path
):
    def run_comparison():
        control_room.start_lab_comparison(
            spark, inbox, samples_dir, view
        ).awaitTermination()
        comparison_df = Table(spark, view, control_room.LAB_COMPARISON).read()
        return values(comparison_df, "readings", "deviation")

    samples_dir = str(tmp_path / "samples")
    sample = {
        "sample_id": 1,
        "db_number": 101,
        "sampled_at": make_timestamp("07:05"),
        "brix_lab": 80.0,
    }
    deliver(LAB_SAMPLES, sample, folder=samples_dir)
    assert run_comparison() == [(0, None)]
    deliver(
        RAW,
        make_reading(1, make_timestamp("07:00"), brix=81.5),
        make_reading(2, make_timestamp("07:10")),
    )
    assert run_comparison() == [(1, 1.5)]
