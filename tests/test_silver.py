"""Tests for loading bronze CSV lines with schema drift into typed silver readings."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from panhouse.operators.lookups import KEY_ROWS, ROWS_PER_SALT
from panhouse.operators.silver import parse_object_headers, parse_lines
from panhouse.plans.bad_files import BadFilesError
from panhouse.plans.bronze import bronze_lines
from panhouse.plans.silver import SilverReport, load_silver
from panhouse.schemas import OBJECT_LINES
from panhouse.sources import layers
from panhouse.sources.tables import Table
from tests.rows import day, make_object_lines, get_file_mtimes, table, values

HEADER = "data;cozedor;brix"


@pytest.fixture
def load(spark, at):
    def load_objects(objects: dict[str, list[str]], **options) -> SilverReport:
        rows = [
            row
            for name in objects
            for row in make_object_lines(f"curated/{name}", *objects[name])
        ]
        bronze_df = bronze_lines(table(spark, OBJECT_LINES, rows))
        return load_silver(spark, bronze_df, at.silver, at.line_quarantine, **options)

    return load_objects


@pytest.fixture
def silver(spark, at) -> Table:
    return Table(spark, at.silver, layers.SILVER)


@pytest.fixture
def quarantine(spark, at) -> Table:
    return Table(spark, at.line_quarantine, layers.LINE_QUARANTINE)


def test_salted_join_applies_header_to_every_line(spark):
    lines = [HEADER, *(f"2026-05-01;1;{brix}" for brix in range(40))]
    lines_df = bronze_lines(
        table(spark, OBJECT_LINES, make_object_lines("curated/a.csv", *lines))
    )
    skewed_headers_df = parse_object_headers(lines_df).withColumn(
        KEY_ROWS, lit(5 * ROWS_PER_SALT)
    )
    assert sorted(values(parse_lines(lines_df, skewed_headers_df), "brix")) == list(
        range(40)
    )


def test_each_file_is_parsed_with_its_own_header(load, silver):
    load(
        {
            "a.csv": [" Data ;COZEDOR;Brix", "2026-05-01;1;80.5"],
            "b.csv": ["brix;extra;cozedor;data;brix", "81;x;2;2026-05-02 07:30:00;0"],
            "c.csv": ["data;data_ref;cozedor", "2026-05-03;;3"],
        }
    )
    assert values(
        silver.read(), "source_file", "cozedor", "brix", "data_ref", "dia"
    ) == [
        ("a.parquet", 1, 80.5, datetime(2026, 5, 1), 1),
        ("b.parquet", 2, 81.0, datetime(2026, 5, 2, 7, 30), 2),
        ("c.parquet", 3, None, None, None),
    ]
    assert not {"id", "data"} & set(silver.read().columns)


def test_invalid_lines_are_quarantined_with_first_failure_reason(
    load, quarantine, caplog
):
    # Synthetic lines, deliberately malformed.
    lines = [
        HEADER,
        "x;x;1;1",
        "2026-02-30;x;1",
        "2026-05-01;1.0;1",
        "",
        "2026-05-01;1;1,5",
    ]
    assert load({"a.csv": lines, "b.csv": ["cozedor", "1"]}) == SilverReport(1, 4, 1)
    assert values(quarantine.read(), "object_key", "line_no", "reason") == [
        ("curated/a.csv", 2, "too_many_fields"),
        ("curated/a.csv", 3, "bad_date"),
        ("curated/a.csv", 4, "bad_vessel"),
        ("curated/b.csv", 2, "no_date_column"),
    ]
    assert "no date column, among them curated/b.csv" in caplog.text


def test_strict_mode_raises_on_missing_date_column(load, silver):
    with pytest.raises(BadFilesError):
        load(
            {"a.csv": [HEADER, "2026-05-01;1;1"], "b.csv": ["cozedor", "1"]},
            strict=True,
        )
    assert not get_file_mtimes(silver.path)


def test_reloading_file_replaces_its_silver_and_quarantined_rows(
    load, silver, quarantine
):
    reloaded_file = f"a_{day(0)}.csv"
    other_file = f"b_{day(0)}.csv"
    load(
        {
            reloaded_file: [HEADER, ";1;1", ";2;1", "bad;1;1"],
            other_file: [HEADER, ";1;5"],
        }
    )
    assert load({reloaded_file: [HEADER, ";3;2"]}) == SilverReport(rows=1)
    assert values(silver.read(), "cozedor", "brix") == [(1, 5.0), (3, 2.0)]
    assert quarantine.read().isEmpty()


def test_date_range_refreshes_only_files_with_matching_filename_date(load, silver):
    filenames = ["undated.csv", f"{day(0)}.csv", f"{day(1)}.csv"]
    load(dict.fromkeys(filenames, [HEADER, ";1;1"]))
    load(dict.fromkeys(filenames, [HEADER, ";1;2"]), start=day(1))
    assert values(silver.read(), "file_date", "brix") == [
        (None, 1.0),
        (day(0), 1.0),
        (day(1), 2.0),
    ]


def test_reloading_undated_file_is_idempotent(load, silver):
    for _ in range(2):
        load({"undated.csv": [HEADER, ";1;1", ";1;1"]})
    assert silver.read().count() == 2


def test_load_silver_accepts_directory_of_csv_files(spark, at, silver):
    Path(at.bronze).mkdir()
    Path(at.bronze, "a 2026-05-01.csv").write_text(
        f"{HEADER}\n2026-05-01;1;80\n", "utf-8-sig"
    )
    Path(at.bronze, "b.csv").write_text("brix;cozedor;data\r\n81;2;2026-05-02\r\n")
    assert load_silver(
        spark, at.bronze, silver.path, at.line_quarantine
    ) == SilverReport(rows=2)
    actual = values(silver.read(), "source_file", "dia", "brix")
    assert actual == [("a_2026-05-01.parquet", 1, 80.0), ("b.parquet", 2, 81.0)]
