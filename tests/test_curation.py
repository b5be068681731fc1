"""Tests for incremental loads, restarts and gap repair of the curated table."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit

from panhouse.operators import curation
from panhouse.plans.curation import (
    CurationReport,
    import_curated,
    load_curated,
    repair_gaps,
)
from panhouse.schemas import CURATED, RAW, SHIFT_GROUP_KEYS, MissingColumnsError
from panhouse.sources import layers
from panhouse.sources.tables import Table
from tests.rows import (
    DAY,
    Stop,
    curated_row,
    make_reading,
    get_file_mtimes,
    stop,
    table,
    values,
)

IDS = [1, 2, 5, 40, 41, 2**40]


@pytest.fixture
def raw(spark):
    return table(
        spark, RAW, [make_reading(reading_id) for reading_id in (0, *reversed(IDS))]
    )


@pytest.fixture
def target(spark, at) -> Table:
    return Table(spark, at.curated, layers.CURATED)


def test_loads_batches_in_id_order_until_caught_up(spark, raw, target):
    assert load_curated(spark, raw, target.path, 4, max_batches=1) == CurationReport(
        0, 40, 1, 4
    )
    assert load_curated(spark, raw, target.path, 1) == CurationReport(40, 2**40, 2, 2)
    mtimes_before = get_file_mtimes(target.path)
    assert load_curated(spark, raw, target.path) == CurationReport(2**40, 2**40)
    assert get_file_mtimes(target.path) == mtimes_before
    assert values(target.read(), "id_raw") == IDS


@pytest.mark.parametrize("batch_size_after_restart", [2, None])
def test_failure_before_bookmark_commit_adds_no_duplicates(
    spark, raw, target, batch_size_after_restart
):
    with pytest.raises(Stop):
        load_curated(spark, raw, target.path, 3, on_stored=stop)
    report = load_curated(spark, raw, target.path, batch_size_after_restart)
    assert (report.mark_before, report.rows_inserted) == (0, 3)
    assert values(target.read(), "id_raw") == IDS


def test_load_resumes_from_imported_table_with_unique_ids(spark, raw, target):
    import_curated(spark, table(spark, CURATED, [curated_row(5, id=41)]), target.path)
    load_curated(spark, raw, target.path)
    assert values(target.read(), "id_raw") == [5, 40, 41, 2**40]
    assert len(set(values(target.read(), "id"))) == 4


def test_missing_columns_are_reported_sorted_before_any_write(spark, raw, target):
    with pytest.raises(MissingColumnsError, match=r"\['brix', 'nivel'\]"):
        load_curated(spark, raw.drop("nivel", "brix"), target.path)
    assert not get_file_mtimes(target.path)


def test_accepts_extra_columns_and_db_column_alias(spark, raw, target):
    drifted_df = raw.withColumnRenamed("db_number", "db").withColumn(
        "note", lit("extra")
    )
    assert load_curated(spark, drifted_df, target.path).rows_inserted == len(IDS)
    assert target.read().columns == CURATED.names


def test_repair_backfills_only_missing_rows_below_bookmark(spark, raw, target):
    import_curated(
        spark, table(spark, CURATED, [curated_row(5, brix=1.0)]), target.path
    )
    repair = repair_gaps(spark, raw, target.path)
    assert values(repair.stale_groups, *SHIFT_GROUP_KEYS) == [(DAY, "A", 1, 1)]
    assert values(target.read(), "id_raw", "brix") == [(1, 88.25), (2, 88.25), (5, 1.0)]
    assert repair_gaps(spark, raw, target.path).rows_inserted == 0
    assert load_curated(spark, raw, target.path).mark_before == 5


def test_batch_boundaries_are_computed_once(spark, raw, target, monkeypatch):
    spies = [
        Mock(wraps=getattr(curation, name))
        for name in ("with_row_numbers", "nth_lowest")
    ]
    monkeypatch.setattr(curation, "with_row_numbers", spies[0])
    monkeypatch.setattr(curation, "nth_lowest", spies[1])
    reports = []
    load_curated(spark, raw, target.path, 2, on_stored=reports.append)
    assert [report.mark_after for report in reports] == [2, 40, 2**40]
    assert sum(spy.call_count for spy in spies) == 1
