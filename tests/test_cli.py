"""Tests for the CLI and the pipeline stages it runs."""

import json
import uuid

import pytest

from panhouse.catalog import QUERIES
from panhouse.cli import main
from panhouse.models.scoring import SCORERS
from panhouse.plans.chain import STAGES, layer_counts
from panhouse.schemas import CURATED, FRAMES, RAW, SHIFT_KPIS
from tests.rows import day, make_frame, make_timestamp, table, values, write_file


@pytest.fixture
def command(spark, capsys):
    def run(*arguments: object):
        main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out or "null")

    return run


def test_resumed_pipeline_loads_each_reading_exactly_once_per_layer(
    spark, command, at, tmp_path
):
    def collect_counts() -> list[tuple]:
        counts_df = layer_counts(spark, at)
        count_columns = [name for name in counts_df.columns if name.endswith("_rows")]
        return values(counts_df, "data", "cozedor", *count_columns)

    frames = [
        make_frame(1),
        make_frame(2, make_timestamp(days=3), 201),
        make_frame(3, payload=None),
    ]
    write_file(f"{at.frames}/first.parquet", FRAMES, frames)
    initial_report = command("run", "curate", "ingest", "--root", tmp_path)
    assert initial_report["ingest"] == {"readings": 2, "rejects": 1}
    assert initial_report["curate"]["rows_inserted"] == 2
    assert list(command("run", "--root", tmp_path)) == list(STAGES)

    write_file(f"{at.frames}/late.parquet", FRAMES, [make_frame(1), make_frame(4)])
    refresh_report = command("run", "--root", tmp_path, "--start", "", "--end", day(0))
    assert refresh_report["gold"]["days"] == [str(day(0))]
    assert collect_counts() == [(day(0), 1, *[2] * 7), (day(3), 11, *[1] * 7)]


def test_stream_cycle_and_repair_commands_share_tables(command, at, tmp_path):
    write_file(f"{at.frames}/first.parquet", FRAMES, [make_frame(2), make_frame(3)])
    command("stream", "ingest", "--root", tmp_path)
    run_record = command("cycle", "--root", tmp_path, "--batch-size", 1)
    assert (run_record["run_no"], run_record["mark_after"], run_record["kpi_rows"]) == (
        1,
        2,
        1,
    )

    write_file(f"{at.frames}/late.parquet", FRAMES, [make_frame(1)])
    command("stream", "ingest", "--root", tmp_path)
    assert command("repair", "--root", tmp_path) == {
        "rows_inserted": 1,
        "groups_refreshed": 1,
    }


def test_maintenance_commands_report_results(command, at, tmp_path):
    for batch_no in (1, 2):
        frames = [
            make_frame(10 * batch_no, block=201),
            make_frame(10 * batch_no + 1, make_timestamp(days=1)),
        ]
        write_file(f"{at.frames}/{batch_no}.parquet", FRAMES, frames)
        command("run", "ingest", "curate", "--root", tmp_path)
    (compaction_report,) = command("compact", "--root", tmp_path)
    assert compaction_report == {
        "day": str(day(0)),
        "rows": 2,
        "files_before": 2,
        "files_after": 1,
    }
    archive_report = command("archive", "--root", tmp_path, "--before", day(1))
    assert archive_report == {"archived": 2, "held_back": 0}
    assert command("renumber", "--root", tmp_path)["readings"] == 2


@pytest.mark.parametrize("name", SCORERS)
def test_score_command_uses_model_saved_by_query_command(
    spark, command, odd_dir, tmp_path, name
):
    data_args = ["--data-dir", odd_dir]
    model_path = tmp_path / "model"
    command(
        "query", name, *data_args, "--store", model_path, "--output", tmp_path / "first"
    )
    command(
        "score", name, *data_args, "--model", model_path, "--output", tmp_path / "later"
    )
    assert not spark.read.parquet(str(tmp_path / "later")).isEmpty()


def test_query_writes_result_to_output_directory(spark, command, odd_dir, tmp_path):
    command(
        "query", "load_backlog", "--data-dir", odd_dir, "--output", tmp_path / "backlog"
    )
    assert spark.read.parquet(str(tmp_path / "backlog")).count() == 1


def test_unknown_stage_raises_before_any_stage_runs(command, tmp_path):
    with pytest.raises(ValueError, match="platinum"):
        command("run", "ingest", "platinum", "--root", tmp_path)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()
