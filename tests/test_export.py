"""Tests for the daily CSV export and for ingesting CSV files into the bronze layer."""

import math
from pathlib import Path

import pytest

from panhouse.plans.bronze import BronzeReport, land_objects
from panhouse.plans.export import ExportReport, export_days, read_export
from panhouse.schemas import CURATED, MissingColumnsError
from panhouse.session import session_setting
from panhouse.sources import layers, listings
from panhouse.sources.tables import Table
from tests.rows import curated_row, day, get_file_mtimes, table, values

HEADER = ";".join(CURATED.names)


@pytest.fixture
def bronze(spark, at) -> Table:
    return Table(spark, at.bronze, layers.BRONZE)


def put(store_path: str, objects: dict[str, str]) -> None:
    for key, text in objects.items():
        Path(store_path, key).parent.mkdir(parents=True, exist_ok=True)
        Path(store_path, key).write_bytes(text.encode())


def test_export_sorts_rows_and_uses_minimal_quoting(spark, at):
    rows = [
        curated_row(1, hora="14:00:30.250000", turno='a;"b', brix=None),
        curated_row(2),
    ]
    assert export_days(spark, table(spark, CURATED, rows), at.export) == ExportReport(
        1, 2
    )
    [csv_path] = Path(at.export).rglob("*.csv")
    assert csv_path.read_bytes().decode().split("\r\n") == [
        HEADER,
        "2;2026-05-01;07:00:00;A;1;1;65.5;-0.75;88.25;50.0;12.5;30.0;3;85.5;10.25;2",
        '1;2026-05-01;14:00:30.250000;"a;""b";1;1;65.5;-0.75;;50.0;12.5;30.0;3;85.5;10.25;1',
        "",
    ]


def test_csv_round_trip_preserves_exact_values(spark, at):
    numbers = [math.nan, math.inf, -math.inf, -0.0, 5e-324, 0.1 + 0.2, 1e22, None]
    texts = [" A ", "ç😀", '"', "\\", "two\nlines", "#", "null", "a,b"]
    expected = list(zip(range(8), numbers, texts, strict=True))
    rows = [
        curated_row(row_id, brix=brix, turno=text) for row_id, brix, text in expected
    ]
    export_days(spark, table(spark, CURATED, rows), at.export)
    assert repr(values(read_export(spark, at.export), "id", "brix", "turno")) == repr(
        expected
    )


def test_export_overwrites_only_partitions_in_date_range(spark, at):
    rows = [curated_row(row_id, data=day(row_id % 3)) for row_id in range(6)]
    export_days(spark, table(spark, CURATED, rows[:3]), at.export)
    first_day_mtimes = {
        p: mtime
        for p, mtime in get_file_mtimes(at.export).items()
        if str(day(0)) in str(p)
    }
    assert export_days(
        spark, table(spark, CURATED, rows), at.export, day(1)
    ) == ExportReport(2, 4)
    assert values(read_export(spark, at.export), "id") == [0, 1, 2, 4, 5]
    assert (
        first_day_mtimes
        and first_day_mtimes.items() <= get_file_mtimes(at.export).items()
    )


def test_writes_nothing_for_empty_range_or_missing_column(spark, at):
    curated_df = table(spark, CURATED, [curated_row(1)])
    assert export_days(spark, curated_df, at.export, end=day(-1)) == ExportReport()
    with pytest.raises(MissingColumnsError, match="hora"):
        export_days(spark, curated_df.drop("hora"), at.export)
    assert land_objects(spark, at.export, at.bronze) == BronzeReport()
    assert not get_file_mtimes(at.export) and not get_file_mtimes(at.bronze)


def test_daily_part_files_are_ingested_as_one_ordered_object(spark, at, bronze):
    curated_df = table(
        spark, CURATED, [curated_row(row_id) for row_id in range(300, 0, -1)]
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        export_days(spark, curated_df, at.export)
    assert len(list(Path(at.export).rglob("*.csv"))) > 1
    assert values(read_export(spark, at.export), "row_no", "id") == [
        (n, n) for n in range(1, 301)
    ]

    assert land_objects(spark, at.export, bronze.path) == BronzeReport(
        objects=1, lines=301
    )
    lines = values(bronze.read(), "line_no", "line_text")
    first_fields = [(line_no, text.split(";")[0]) for line_no, text in lines]
    assert first_fields == list(enumerate(["id", *map(str, range(1, 301))], start=1))


def test_ingests_only_csv_files_under_prefix_keyed_by_path(spark, at, bronze):
    included_keys = [
        "curated/a.csv",
        "curated/deep/data=1/a.csv",
        "curated/dia 1+2 (50%).csv",
    ]
    excluded_keys = [
        "curated/b.CSV",
        "curated/c.txt",
        "curated/d.csv.tmp",
        "curated2/a.csv",
        "a.csv",
    ]
    put(at.export, {key: key for key in included_keys + excluded_keys})
    land_objects(spark, at.export, bronze.path)
    assert values(bronze.read(), "object_key", "line_text") == [
        (key, key) for key in included_keys
    ]


def test_lines_are_preserved_across_input_splits(spark, at, bronze):
    lines = [
        "\N{BYTE ORDER MARK}a;b",
        "",
        "  padded\t",
        *(f"{n};é" for n in range(2000)),
        "a;b",
    ]
    put(at.export, {"curated/a.csv": "\r\n".join(lines)})
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        land_objects(spark, at.export, bronze.path)
    assert values(bronze.read(), "line_no", "line_text") == list(
        enumerate(lines, start=1)
    )


def test_reingest_replaces_only_objects_matching_prefix_and_date_range(
    spark, at, bronze
):
    keys = [
        f"curated/a_{day(0)}.csv",
        f"curated/a_{day(1)}.csv",
        f"curated/b_{day(1)}.csv",
    ]
    put(at.export, dict.fromkeys(keys, "old\nold\n"))
    land_objects(spark, at.export, bronze.path)
    put(at.export, dict.fromkeys(keys, "new\n"))
    assert land_objects(spark, at.export, bronze.path, start=day(2)) == BronzeReport()
    assert land_objects(
        spark, at.export, bronze.path, "curated/a", day(1)
    ) == BronzeReport(1, 1)
    counts_df = bronze.read().groupBy("object_key", "line_text").count()
    expected = [(keys[0], "old", 2), (keys[1], "new", 1), (keys[2], "old", 2)]
    assert values(counts_df, *counts_df.columns) == expected


def test_ingests_hidden_files_but_skips_staging_directories(
    spark, at, bronze, monkeypatch
):
    monkeypatch.setattr(listings, "_SPLIT_BYTES", 4)
    monkeypatch.setattr(listings, "_FILES_PER_PAGE", 3)
    included_keys = [
        f"curated/{name}" for name in (".c.csv", "_b é%.csv", "_old/d.csv", "a.csv")
    ]
    staging_keys = ["curated/_temporary/0/e.csv", "curated/.spark-staging-1/f.csv"]
    lines = ["\N{BYTE ORDER MARK}a;b", "", "123", "a longer line", "é"]
    put(at.export, dict.fromkeys(included_keys + staging_keys, "\r\n".join(lines)))
    assert land_objects(spark, at.export, bronze.path) == BronzeReport(
        objects=4, lines=20
    )
    expected = [
        (key, *line) for key in included_keys for line in enumerate(lines, start=1)
    ]
    assert values(bronze.read(), "object_key", "line_no", "line_text") == expected


def test_distributed_listing_matches_hadoop_listing(spark, at, monkeypatch):
    monkeypatch.setattr(listings, "_FILES_PER_PAGE", 3)
    folders = ["", "a é%20+#?/", "a/dt=2026-01-01/", "a/_b=1/c/d/", "a/b/_old/c/"]
    keys = [
        folder + name for folder in folders for name in ("x [1];é+%41.csv", ".y.csv")
    ]
    put(
        at.export,
        dict.fromkeys([*keys, "a/b/_temporary/z.csv", "a/z.txt"], "a") | {"e.csv": ""},
    )
    expected = sorted(listings._list_in_pages(spark, at.export, ".csv").collect())
    monkeypatch.setattr(
        listings, "_walk", lambda *_: pytest.fail("walked outside the tasks")
    )
    assert (
        sorted(listings.list_all_files(spark, at.export, ".csv").collect()) == expected
    )
    assert len(expected) == len(keys) + 1


def test_lists_files_on_hadoop_only_filesystem(spark, at):
    put(at.export, {"a/b.csv": "abc", "a/_c.csv": ""})
    with session_setting(
        spark, "fs.viewfs.mounttable.lake.link./in", Path(at.export).as_uri()
    ):
        listing_df = listings.list_all_files(spark, "viewfs://lake/in", ".csv")
        assert values(listing_df, "size", "is_hidden") == [(0, True), (3, False)]


def test_reingesting_emptied_file_removes_its_lines(spark, at, bronze):
    for text in ("a\nb\n", ""):
        put(at.export, {"curated/a.csv": text})
        report = land_objects(spark, at.export, bronze.path)
    assert report == BronzeReport(objects=1, lines=0)
    assert values(bronze.read(), "line_no") == [0]
