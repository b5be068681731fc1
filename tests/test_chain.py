"""Tests that the pipeline reprocesses only the date partitions that changed."""

from pathlib import Path

import pytest

from panhouse.plans import chain
from panhouse.plans.chain import LAKE_STAGES, ChainOptions, layer_counts, run_chain
from panhouse.plans.repair import repair_plant_tables
from panhouse.schemas import CURATED, FRAMES
from panhouse.sources import layers
from panhouse.sources.tables import Table
from panhouse.streaming.plant import start_curation
from tests.rows import (
    Stop,
    curated_row,
    day,
    make_frame,
    make_timestamp,
    get_file_mtimes,
    table,
    values,
    write_file,
)


def collect_layer_counts(spark, at, prefix="curated/pans/") -> list[tuple]:
    counts_df = layer_counts(spark, at, prefix)
    return values(
        counts_df,
        "data",
        *(name for name in counts_df.columns if name.endswith("_rows")),
    )


@pytest.fixture
def loaded(spark, at):
    frames = [
        make_frame(10 + offset, make_timestamp(days=offset)) for offset in (0, 1, 5)
    ]
    write_file(f"{at.frames}/first.parquet", FRAMES, frames)
    run_chain(spark, at)


@pytest.mark.usefixtures("loaded")
def test_late_reading_reaches_gold_and_rewrites_only_its_partition(spark, at, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    run_chain(spark, at)
    assert get_file_mtimes(tmp_path) == mtimes_before

    write_file(
        f"{at.frames}/late.parquet",
        FRAMES,
        [make_frame(20, make_timestamp("23:59", days=1))],
    )
    reports = run_chain(spark, at)
    assert [list(reports[stage]["days"]) for stage in LAKE_STAGES] == [[day(1)]] * 4
    assert collect_layer_counts(spark, at) == [
        (day(0), *[1] * 7),
        (day(1), *[2] * 7),
        (day(5), *[1] * 7),
    ]
    rewritten_paths = {
        path for path, _ in mtimes_before.items() - get_file_mtimes(tmp_path).items()
    }
    assert all(
        str(day(1)) in str(path) or "_control" in path.parts for path in rewritten_paths
    )
    assert values(layer_counts(spark, at), "last_day") == [day(5)] * 3


@pytest.mark.usefixtures("loaded")
def test_repaired_and_streamed_rows_below_bookmark_propagate_downstream(spark, at):
    write_file(f"{at.frames}/low.parquet", FRAMES, [make_frame(1)])
    run_chain(spark, at, ["ingest"])
    repair_plant_tables(spark, at.raw, at)
    write_file(
        f"{at.frames}/lower.parquet", FRAMES, [make_frame(2, make_timestamp(days=1))]
    )
    run_chain(spark, at, ["ingest"])
    start_curation(spark, at.raw, at.curated).awaitTermination()
    run_chain(spark, at)
    assert collect_layer_counts(spark, at) == [
        (day(0), *[2] * 7),
        (day(1), *[2] * 7),
        (day(5), *[1] * 7),
    ]


def test_stages_run_separately_recover_from_failure_after_write(spark, at, monkeypatch):
    def load_then_fail(*args):
        original_load(*args)
        raise Stop

    original_load = chain._load_lake
    options = ChainOptions(prefix="plant2")
    Table(spark, at.curated, layers.CURATED).append(
        table(spark, CURATED, [curated_row(1)])
    )
    for stage in LAKE_STAGES:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(chain, "_load_lake", load_then_fail)
            run_chain(spark, at, [stage], options)
        assert list(run_chain(spark, at, [stage], options)[stage]["days"]) == [day(0)]
    assert collect_layer_counts(spark, at, "plant2/") == [(day(0), 0, 1, 0, 1, 1, 1, 1)]
    assert [folder.name for folder in Path(at.export).iterdir()] == ["plant2"]


def test_quoted_line_breaks_are_preserved_in_gold(spark, at):
    shifts = ["A", "A\nB", 'C"\r\n\n;D', "E"]
    rows = [curated_row(row_id, turno=shift) for row_id, shift in enumerate(shifts)]
    Table(spark, at.curated, layers.CURATED).append(table(spark, CURATED, rows))
    run_chain(spark, at, LAKE_STAGES)
    assert values(Table(spark, at.gold, layers.GOLD).read(), "turno") == shifts
