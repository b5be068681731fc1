"""Tests for compaction, retention and renumbering, including commits that lose a partition."""

import re
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from panhouse.plans import upkeep
from panhouse.plans.upkeep import (
    CompactedDay,
    RetentionReport,
    archive_raw,
    compact_curated,
    read_with_file_info,
)
from panhouse.schemas import CURATED
from panhouse.session import session_setting
from panhouse.sources import layers
from panhouse.sources.tables import Table
from tests.rows import (
    Stop,
    curated_row,
    day,
    make_timestamp,
    make_reading,
    get_file_mtimes,
    stop,
    table,
    values,
)


@pytest.fixture
def curated(spark, at) -> Table:
    return Table(spark, at.curated, layers.CURATED)


@pytest.fixture
def break_commit(monkeypatch):
    """Return a job runner that makes a write fail after deleting the first date partition."""

    def delete_partition_and_fail(target_table: Table, *_):
        shutil.rmtree(Path(target_table.path, f"data={day(0)}"))
        raise Stop

    def run(method_name, job):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(Table, method_name, delete_partition_and_fail)
            job()

    return run


def append_in_three_batches(target_table: Table, day_offsets: list[int]) -> None:
    rows = [
        curated_row(row_id, data=day(offset))
        for row_id, offset in enumerate(day_offsets)
    ]
    for batch_index in range(3):
        target_table.append(table(target_table.spark, CURATED, rows[batch_index::3]))


def test_compaction_is_idempotent_and_skips_open_partition(spark, curated):
    append_in_three_batches(curated, [0] * 3 + [1] * 30 + [2] + [3] * 3)
    expected_rows = values(curated.read(), *CURATED.names)
    mtimes_before = get_file_mtimes(curated.path)
    small_day, large_day = compact_curated(spark, curated.path, rows_per_file=8)
    assert (
        small_day == CompactedDay(day(0), 3, 3, 1) and 4 <= large_day.files_after <= 8
    )
    rows_per_file_df = (
        read_with_file_info(curated).groupBy("data", "is_closed", "file_no").count()
    )
    assert max(values(rows_per_file_df, "count")) <= 8
    assert values(rows_per_file_df.filter("NOT is_closed"), "data") == [day(3)] * 3
    assert values(curated.read(), *CURATED.names) == expected_rows

    mtimes_after = get_file_mtimes(curated.path)
    assert len(mtimes_before.items() & mtimes_after.items()) == 4
    assert (
        compact_curated(spark, curated.path, 8) == []
        and get_file_mtimes(curated.path) == mtimes_after
    )


def test_compaction_restores_partition_after_failed_commit(
    spark, curated, break_commit
):
    append_in_three_batches(curated, [0, 0, 0, 1])
    break_commit("overwrite_in_files", lambda: compact_curated(spark, curated.path))
    curated.append(table(spark, CURATED, [curated_row(4)]))
    compact_curated(spark, curated.path)
    assert values(read_with_file_info(curated), "id", "file_no") == [
        (n, 1) for n in range(5)
    ]


def test_retention_archives_only_curated_rows_and_recovers_from_failures(
    spark, at, curated, break_commit
):
    raw, archive = (Table(spark, path, layers.RAW) for path in (at.raw, at.raw_archive))
    timestamps_by_id = {
        1: make_timestamp(days=-1),
        2: make_timestamp("11:00"),
        3: make_timestamp("11:30"),
        4: make_timestamp("12:00"),
    }
    rows = [
        make_reading(row_id, ts, data=ts.date())
        for row_id, ts in timestamps_by_id.items()
    ]
    raw.append(table(spark, layers.RAW.schema, rows))
    curated.append(table(spark, CURATED, [curated_row(row_id) for row_id in (1, 2, 4)]))
    with pytest.raises(Stop):
        archive_raw(spark, at, make_timestamp("12:00"), on_stored=stop)
    assert values(raw.read(), "id") == [1, 2, 3, 4]
    break_commit("replace", lambda: archive_raw(spark, at, make_timestamp("12:00")))
    archive_raw(spark, at, make_timestamp("12:00"))
    assert (values(archive.read(), "id"), values(raw.read(), "id")) == ([1, 2], [3, 4])
    mtimes_before = get_file_mtimes(at.raw) | get_file_mtimes(at.raw_archive)
    assert archive_raw(spark, at, make_timestamp("12:00")) == RetentionReport(
        archived=0, held_back=1
    )
    assert get_file_mtimes(at.raw) | get_file_mtimes(at.raw_archive) == mtimes_before


def seed_retention_tables(
    at, curated: Table, curated_ids: range
) -> tuple[Table, Table]:
    spark = curated.spark
    raw, archive = (Table(spark, path, layers.RAW) for path in (at.raw, at.raw_archive))
    rows = [
        make_reading(n, make_timestamp("11:00" if n < 10 else "12:00"), data=day(0))
        for n in range(11)
    ]
    raw.append(table(spark, layers.RAW.schema, rows))
    curated.append(table(spark, CURATED, map(curated_row, curated_ids)))
    return raw, archive


def test_retention_compares_ids_without_shuffling_readings(
    spark, at, curated, monkeypatch, capsys
):
    raw, archive = seed_retention_tables(at, curated, range(1, 11))
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with pytest.raises(Stop):
            archive_raw(spark, at, make_timestamp("12:00"), on_stored=stop)
        assert archive_raw(spark, at, make_timestamp("12:00")) == RetentionReport(
            archived=9, held_back=1
        )
    id_shuffle_inputs = re.findall(
        r"Input (.*)\nArguments: hashpartitioning\(id#", capsys.readouterr().out
    )
    assert id_shuffle_inputs and not any(
        "brix" in columns for columns in id_shuffle_inputs
    )
    assert (values(archive.read(), "id"), values(raw.read(), "id")) == (
        [*range(1, 10)],
        [0, 10],
    )


@pytest.mark.parametrize("ready", [1, 4, 7])
def test_retention_catches_up_with_a_long_backlog(
    spark, at, curated, monkeypatch, ready
):
    monkeypatch.setattr(upkeep, "BROADCAST_CELLS", 2, raising=False)
    raw, archive = seed_retention_tables(at, curated, range(ready))
    assert archive_raw(spark, at, make_timestamp("12:00")) == RetentionReport(
        ready, 10 - ready
    )
    assert values(raw.read(), "id") == [*range(ready, 11)]
    curated.append(table(spark, CURATED, map(curated_row, range(ready, 11))))
    assert archive_raw(spark, at, make_timestamp("12:00")) == RetentionReport(
        10 - ready, 0
    )
    assert (values(archive.read(), "id"), values(raw.read(), "id")) == (
        [*range(10)],
        [10],
    )
