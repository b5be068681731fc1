"""Tests for the gold layer's KPIs, day bookmark and restart recovery."""

import json
import math
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from panhouse.operators.gold import GOLD_COLUMNS, compute_brix_kpis, enrich_with_kpis
from panhouse.operators.lookups import KEY_ROWS, ROWS_PER_SALT
from panhouse.plans.bad_files import BadFilesError
from panhouse.plans.gold import (
    GoldReport,
    get_day_bookmark,
    get_last_loaded_day,
    load_gold,
    reload_gold,
)
from panhouse.schemas import SILVER
from panhouse.sources import layers
from panhouse.sources.bookmarks import CorruptBookmarkError
from panhouse.sources.tables import Table
from tests.rows import Stop, day, make_silver_row, get_file_mtimes, stop, table, values

KPI_COLUMNS = ("brix_media_cozedor", "brix_media_turno", "kpi_producao")


@pytest.fixture
def gold(spark, at) -> Table:
    return Table(spark, at.gold, layers.GOLD)


@pytest.fixture
def three_days(spark):
    return table(spark, SILVER, [make_silver_row(offset) for offset in range(3)])


def test_kpis_are_computed_per_source_file_for_every_vessel(spark, gold):
    rows = [make_silver_row(brix=brix) for brix in (81.0, math.nan, None, 82.0)]
    rows += [
        make_silver_row(turno=None, brix=92.0),
        make_silver_row(cozedor=2, brix=math.inf),
    ]
    rows += [
        make_silver_row(
            source_file=f"resent_{day(0)}.parquet", turno="B", brix=1.0, dia=None
        )
    ]
    assert load_gold(spark, table(spark, SILVER, rows), gold.path).rows == len(rows)
    assert set(values(gold.read(), "cozedor", "turno", *KPI_COLUMNS)) == {
        (1, "A", 85.0, 81.5, 3),
        (1, None, 85.0, None, 3),
        (2, "A", math.inf, math.inf, 1),
        (1, "B", 1.0, 1.0, None),
    }


def test_gold_selects_only_available_columns(three_days):
    silver_df = three_days.drop("turno", "hora")
    columns = enrich_with_kpis(
        silver_df, compute_brix_kpis(silver_df), (*GOLD_COLUMNS, "pressao_vacuo")
    ).columns
    assert "pressao_vacuo" in columns
    assert not {"pressao", "hora", "turno", "brix_media_turno"} & set(columns)


def test_salted_join_preserves_file_kpis(spark):
    readings = [
        make_silver_row(turno=None, brix=float(brix), id_raw=brix) for brix in range(41)
    ]
    silver_df = table(spark, SILVER, readings)
    skewed_kpis_df = compute_brix_kpis(silver_df).withColumn(
        KEY_ROWS, lit(5 * ROWS_PER_SALT)
    )
    assert (
        values(enrich_with_kpis(silver_df, skewed_kpis_df), *KPI_COLUMNS)
        == [(20.0, None, 41)] * 41
    )


@pytest.mark.parametrize(
    ("lookback_days", "handled"), [(0, (day(2),)), (1, (day(1), day(2)))]
)
def test_loads_days_after_bookmark_minus_lookback(
    spark, gold, three_days, lookback_days, handled
):
    get_day_bookmark(gold).save(last_day=day(1))
    assert load_gold(spark, three_days, gold.path, lookback_days).days == handled
    assert json.loads(Path(get_day_bookmark(gold).path).read_text()) == {
        "last_day": "2026-05-03"
    }


def test_bookmark_is_monotonic_and_load_without_new_files_is_noop(
    spark, gold, three_days
):
    get_day_bookmark(gold).save(last_day=day(5))
    assert load_gold(spark, three_days, gold.path, lookback_days=4).days == (day(2),)
    mtimes_before = get_file_mtimes(gold.path)
    assert load_gold(spark, three_days, gold.path) == GoldReport()
    assert get_file_mtimes(gold.path) == mtimes_before and get_last_loaded_day(
        gold
    ) == day(5)


def test_restart_preserves_existing_rows_when_late_file_adds_to_same_day(spark, gold):
    rows = [
        make_silver_row(0),
        make_silver_row(0, source_file=f"late_{day(1)}.parquet"),
    ]
    load_gold(spark, table(spark, SILVER, rows[:1]), gold.path)
    with pytest.raises(Stop):
        load_gold(
            spark,
            table(spark, SILVER, rows),
            gold.path,
            lookback_days=0,
            on_stored=stop,
        )
    assert get_last_loaded_day(gold) == day(0)
    load_gold(spark, table(spark, SILVER, rows), gold.path, lookback_days=0)
    assert values(gold.read(), "dia", "file_date") == [(1, day(0)), (1, day(1))]


def test_reload_overwrites_past_days_without_moving_bookmark(spark, gold, three_days):
    load_gold(spark, three_days, gold.path)
    assert (
        reload_gold(spark, three_days.union(three_days), gold.path, day(0), day(0)).rows
        == 2
    )
    assert values(gold.read(), "dia", "kpi_producao") == [
        (1, 2),
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert get_last_loaded_day(gold) == day(2)


def test_corrupt_bookmark_raises_without_writing(spark, gold, three_days):
    get_day_bookmark(gold).save(last_day="last Tuesday")
    with pytest.raises(CorruptBookmarkError):
        load_gold(spark, three_days, gold.path)
    assert not gold.has_data()


def test_invalid_dates_are_reported_and_undated_files_skipped(spark, gold, caplog):
    silver_df = table(
        spark,
        SILVER,
        [make_silver_row(source_file=name) for name in ("2026-13-45", "none")],
    )
    assert load_gold(spark, silver_df, gold.path) == GoldReport(
        files_with_impossible_dates=1
    )
    assert "2026-13-45" in caplog.text
    with pytest.raises(BadFilesError):
        load_gold(spark, silver_df, gold.path, strict=True)


def test_reads_pandas_parquet_files_with_different_schemas(spark, at, gold):
    for vessel, missing_column in ((1, "turno"), (2, "hora")):
        partition_dir = Path(at.silver, f"cozedor={vessel}")
        partition_dir.mkdir(parents=True)
        rows = pd.DataFrame([make_silver_row(cozedor=vessel)], index=[7])
        rows.drop(columns=["source_file", missing_column]).to_parquet(
            partition_dir / f"pans_{day(0)}.parquet"
        )
    load_gold(spark, at.silver, gold.path)
    assert values(gold.read(), "cozedor", *KPI_COLUMNS) == [
        (1, 88.25, None, 1),
        (2, 88.25, 88.25, 1),
    ]


def test_reads_silver_table_by_path_even_without_dated_files(spark, at, gold):
    silver = Table(spark, at.silver, layers.SILVER)
    silver.append(
        table(spark, SILVER, [make_silver_row(source_file="undated.parquet")])
    )
    assert load_gold(spark, silver.path, gold.path) == GoldReport()
    silver.append(
        table(spark, layers.SILVER.schema, [make_silver_row(file_date=day(0))])
    )
    assert load_gold(spark, silver.path, gold.path) == GoldReport((day(0),), rows=1)
