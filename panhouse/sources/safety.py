"""Backup and recovery for jobs that rewrite date partitions of a table that cannot be recomputed.

Spark overwrites a partition by deleting its directory and renaming the new one into place, so a
crash in between loses it. The backup is stored in the table directory, where the next run finds it.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panhouse.sources import files
from panhouse.sources.bookmarks import Bookmark
from panhouse.sources.tables import Table

log = logging.getLogger(__name__)


def _get_rewrite_bookmark(table: Table) -> Bookmark:
    return Bookmark(table.spark, table.control_file("rewrite.json"), {"copy": str})


@contextmanager
def safety_copy(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Back up `rows` and yield the backup, deleting it only if the block succeeds."""
    backup_name = f"copy-{uuid.uuid4().hex}"
    backup_path = table.control_file(backup_name)
    rows.write.parquet(backup_path)
    _get_rewrite_bookmark(table).save(copy=backup_name)
    yield table.spark.read.schema(rows.schema).parquet(backup_path)
    _get_rewrite_bookmark(table).save(copy="")
    file_system, hadoop_path = files.resolve_hadoop_path(table.spark, backup_path)
    file_system.delete(hadoop_path, True)


def restore_lost_rows(table: Table) -> int:
    """Restore rows whose `id` is missing after an interrupted rewrite, and return their count."""
    state = _get_rewrite_bookmark(table).load()
    if not state or not state["copy"]:
        return 0
    backup_path = table.control_file(state["copy"])
    restored_count = table.append_unseen(
        table.spark.read.parquet(backup_path), "id", lit(True)
    )
    _get_rewrite_bookmark(table).save(copy="")
    log.warning(
        "restored %d rows from %s, which is no longer needed",
        restored_count,
        backup_path,
    )
    return restored_count
