"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Writing an intermediate result serves three ends. It is computed once however often it is read, it
survives the loss of any executor, and Spark learns its true size: a join broadcasts it only if it
is below `spark.sql.autoBroadcastJoinThreshold`, and otherwise shuffles with skew handling.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from panhouse.functions.columns import alias_columns
from panhouse.sources import files

_RUN_FOLDER = f"panhouse-{uuid.uuid4().hex}"
_scope_paths: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panhouse-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    run_dir = files.join(get_checkpoint_dir(spark), _RUN_FOLDER)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    if not file_system.exists(hadoop_path):
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)
    return files.join(run_dir, f"{prefix}-{uuid.uuid4().hex[:12]}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a new scratch table and return that table."""
    path = make_scratch_path(rows.sparkSession, "step")
    scratch_paths = _scope_paths.get()
    if scratch_paths is not None:
        scratch_paths.append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Like `materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *alias_columns(aggregates)))
    return materialized_df, Row(**observation.get)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Required for long-running jobs."""
    scratch_paths: list[str] = []
    token = _scope_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for path in scratch_paths:
            file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
