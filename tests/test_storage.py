"""Tests for table storage, bookmarks and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, count, lit, raise_error, when

from panhouse.schemas import CURATED, MissingColumnsError
from panhouse.session import session_setting
from panhouse.sources import layers
from panhouse.sources.bookmarks import Bookmark, CorruptBookmarkError
from panhouse.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_checkpoint_dir,
)
from panhouse.sources.tables import Table
from tests.rows import curated_row, day, get_file_mtimes, table, values, write_file


@pytest.fixture
def stored(spark, at) -> Table:
    curated_table = Table(spark, at.curated, layers.CURATED)
    curated_table.append(
        table(spark, CURATED, [curated_row(n, data=day(n // 2)) for n in range(4)])
    )
    return curated_table


def test_upsert_preserves_unmatched_rows_and_other_partitions(spark, stored):
    original_mtimes = get_file_mtimes(f"{stored.path}/data={day(1)}")
    updates_df = table(spark, CURATED, [curated_row(1, brix=1.0)])
    assert (
        stored.upsert(updates_df, updates_df.select("id"), col("data") == day(0)) == 1
    )
    assert values(stored.read(), "id", "brix") == [
        (0, 88.25),
        (1, 1.0),
        (2, 88.25),
        (3, 88.25),
    ]
    assert get_file_mtimes(f"{stored.path}/data={day(1)}") == original_mtimes


def test_replace_can_empty_partition(spark, stored):
    replacement_df = table(spark, CURATED, [curated_row(2, data=day(5))])
    assert stored.replace(replacement_df, spark.range(2, 4), lit(True)) == 1
    assert values(stored.read(), "id", "data") == [
        (0, day(0)),
        (1, day(0)),
        (2, day(5)),
    ]


def test_failed_write_leaves_table_unchanged(spark, stored):
    df = table(spark, CURATED, [curated_row(n) for n in range(10, 30)]).repartition(4)
    failing_col = when(col("id") == 17, raise_error("made-up failure")).otherwise(1.0)
    for write in (stored.append, stored.overwrite_partitions):
        with pytest.raises(SparkRuntimeException):
            write(df.withColumn("brix", failing_col))
    assert values(stored.read(), "id") == [0, 1, 2, 3]


def test_retried_tasks_write_and_count_rows_exactly_once(spark, stored):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = table(spark, CURATED, [curated_row(n) for n in range(4, 40)])
    flaky_df = df.mapInArrow(fail_on_first_attempt, CURATED)
    materialized_df, metrics = materialize_with_metrics(flaky_df, rows=count("*"))
    assert materialized_df.count() == metrics.rows == stored.append(flaky_df) == 36
    assert values(stored.read(), "id") == list(range(40))


def test_append_rejects_unpartitioned_directory(spark, at):
    write_file(f"{at.curated}/foreign.parquet", CURATED, [curated_row(1)])
    with pytest.raises(ValueError, match="not partitioned by data"):
        Table(spark, at.curated, layers.CURATED).append(
            table(spark, CURATED, [curated_row(2)])
        )


def test_table_check_raises_on_missing_columns(spark, at):
    table(spark, CURATED, [curated_row(1)]).drop("turno").write.parquet(at.curated)
    with pytest.raises(MissingColumnsError, match="turno"):
        Table(spark, at.curated, layers.CURATED).check()


def test_bookmark_save_overwrites_previous_value(spark, tmp_path):
    bookmark = Bookmark(spark, str(tmp_path / "mark.json"), {"last_id": int})
    assert bookmark.load() is None
    for last_id in (1, 2**40):
        bookmark.save(last_id=last_id)
        assert bookmark.load() == {"last_id": last_id}


# Synthetic bookmarks, deliberately corrupted.
@pytest.mark.parametrize(
    "text", ["", "{", "[]", "{}", '{"last_id": null}', '{"last_id": "x"}']
)
def test_loading_corrupt_bookmark_raises(spark, tmp_path, text):
    bookmark = Bookmark(spark, str(tmp_path / "mark.json"), {"last_id": int})
    bookmark.save(last_id=1)
    Path(bookmark.path).write_text(text)
    with pytest.raises(CorruptBookmarkError):
        bookmark.load()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_file = create_scratch_file()
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    conf = {"spark.checkpoint.dir": "hdfs:///shared"}
    assert (
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf=conf))
        == "hdfs:///shared"
    )


def test_session_setting_is_restored_after_error(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_setting(spark, key, 3):
        raise KeyError
    assert spark.conf.get(key) == original_value
