"""Partitioned Parquet tables with write operations for idempotent jobs.

Each table has one writer at a time. A write becomes visible when its Spark job commits, so a lost
executor or a failed job leaves the table unchanged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, count, isnotnull, lit, unix_millis
from pyspark.sql.types import StructType

from panhouse.schemas import (
    resolve_source_schema,
    conform_to_schema,
    require_columns,
    cast_to_schema,
)
from panhouse.session import session_setting
from panhouse.sources import files

# The path of a Parquet table, or a DataFrame the caller has read from any other source.
Source = str | DataFrame

PARTITIONED_WRITE_OPTIONS = {
    # Overwrite only the partitions that receive rows.
    "partitionOverwriteMode": "dynamic",
    # Task output stays hidden until the whole job commits.
    "mapreduce.fileoutputcommitter.algorithm.version": "1",
    # Skip the _SUCCESS marker so that an empty write creates no files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_MAX_TASK_SIZE_MB = 256
_IS_NEW = "_is_new"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_source(
    spark: SparkSession, source: Source, schema: StructType, table_name: str
) -> DataFrame:
    """Read a job input and validate its columns. A directory without data reads as empty."""
    if isinstance(source, DataFrame):
        return conform_to_schema(source, schema, table_name)
    if files.find_first_data_entry(spark, source) is None and files.exists(
        spark, source
    ):
        return create_empty_df(spark, schema)
    return conform_to_schema(spark.read.parquet(source), schema, table_name)


def read_landing_files(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    table_name: str,
    since_ms: int | None = None,
) -> DataFrame:
    """Recursively read files landed by upstream systems, using their declared schema.

    Files modified before `since_ms`, in epoch milliseconds, are not opened.
    """
    if (
        isinstance(source, DataFrame)
        or files.find_first_data_entry(spark, source) is None
    ):
        return read_source(spark, source, schema, table_name)
    inferred_df = spark.read.parquet(source, recursiveFileLookup=True)
    reader = spark.read.schema(resolve_source_schema(schema, inferred_df, table_name))
    df = reader.parquet(source, recursiveFileLookup=True)
    if since_ms is not None:
        df = df.filter(unix_millis("_metadata.file_modification_time") >= since_ms)
    return df.toDF(*schema.names)


@contextmanager
def _tune_write_task_size(spark: SparkSession) -> Iterator[None]:
    """Size write tasks so large clusters write large files and small ones stay fully utilized.

    The cost of opening a file dominates for small files, so even tiny writes use several tasks.
    """
    task_size_mb = min(spark.sparkContext.defaultParallelism, _MAX_TASK_SIZE_MB)
    with (
        # Rebalancing requires adaptive query execution, which stateful streaming disables.
        session_setting(spark, "spark.sql.adaptive.enabled", "true"),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{task_size_mb}m"
        ),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
        ),
    ):
        yield


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. Files are sorted by `sort_by`, whose first column is never null."""

    name: str
    schema: StructType
    partition_by: Sequence[str]
    sort_by: Sequence[str]

    def has_folder(self, dir_name: str) -> bool:
        """Return whether `dir_name` matches the table's top-level partition column."""
        return dir_name.partition("=")[0] in self.partition_by[:1]


@dataclass(frozen=True)
class Table:
    """A Parquet table at a path. It reads as empty until its first rows are written."""

    spark: SparkSession
    path: str
    layout: TableLayout

    def has_data(self) -> bool:
        """Return whether the table path contains any data."""
        return files.find_first_data_entry(self.spark, self.path) is not None

    def read(self) -> DataFrame:
        """Read the table, including extra columns. Fails if a required column is missing."""
        schema = self.layout.schema
        if not self.has_data():
            return create_empty_df(self.spark, schema)
        stored_df = self.spark.read.parquet(self.path)
        require_columns(stored_df, schema.names, self.layout.name)
        extra_cols = [
            stored_df[f"`{name}`"]
            for name in stored_df.columns
            if name not in schema.names
        ]
        df = cast_to_schema(stored_df, schema).select(*schema.names, *extra_cols)
        return df.filter(isnotnull(self.layout.sort_by[0]))

    def check(self) -> None:
        """Fail fast if the stored table is missing a required column."""
        self.read()

    def control_file(self, name: str) -> str:
        """Return the path of a control file inside the table directory, hidden from readers."""
        return files.join(self.path, "_control", name)

    def append(self, rows: DataFrame) -> int:
        """Append the rows and return the number written."""
        return self._write(self._as_new(rows), "append")

    def append_unseen(self, rows: DataFrame, key_col: str, scope: Column) -> int:
        """Append only the rows whose key is not already in the table.

        `scope` is a predicate that must match any existing copy of the rows, such as their key
        range. It lets the scan skip the rest of the history. If there are few incoming keys, they
        can be broadcast so that the scanned rows are not shuffled.
        """
        if self.has_data():
            existing_keys_df = self.read().filter(scope).select(key_col)
            if not existing_keys_df.isEmpty():
                duplicate_keys_df = existing_keys_df.join(
                    rows.select(key_col), key_col, "semi"
                )
                rows = rows.join(duplicate_keys_df, key_col, "anti").select(
                    *rows.columns
                )
        return self.append(rows)

    def overwrite_partitions(self, rows: DataFrame) -> int:
        """Overwrite only the partitions present in `rows`."""
        return self._write(self._as_new(rows), "overwrite")

    def overwrite_in_files(
        self, rows: DataFrame, bucket: Column, max_rows_per_file: int
    ) -> None:
        """Overwrite partitions with one file per `bucket`, split at `max_rows_per_file` rows."""
        partition_cols = self.layout.partition_by
        repartitioned_df = rows.repartition(*partition_cols, bucket)
        writer = repartitioned_df.sortWithinPartitions(
            *partition_cols, *self.layout.sort_by
        ).write.mode("overwrite")
        writer.options(**PARTITIONED_WRITE_OPTIONS, maxRecordsPerFile=max_rows_per_file)
        writer.partitionBy(*partition_cols).parquet(self.path)

    def upsert(self, rows: DataFrame, keys_df: DataFrame, scope: Column) -> int:
        """Upsert `rows`, replacing existing rows that match `keys_df`. Every key must be in `rows`.

        `scope` is a predicate on partition columns that covers all of the rows. Only those
        partitions are read and rewritten, and their unmatched rows are preserved.
        """
        if not self.has_data():
            return self.append(rows)
        return self._write(
            self._merged(self.read().filter(scope), rows, keys_df), "overwrite"
        )

    def replace(self, rows: DataFrame, keys_df: DataFrame | None, scope: Column) -> int:
        """Like `upsert`, for keys whose rows may have moved to other partitions or been deleted.

        If `keys_df` is None, the rows replace everything in `scope`. Spark overwrites only
        partitions that receive a row, so a partition that would become empty gets a single
        placeholder row of nulls, which `read` filters out.
        """
        if not self.has_data() or (stored_df := self.read().filter(scope)).isEmpty():
            return self.append(rows)
        merged_df = (
            self._as_new(rows)
            if keys_df is None
            else self._merged(stored_df, rows, keys_df)
        )
        partition_cols = self.layout.partition_by
        emptied_partitions_df = (
            stored_df.select(*partition_cols, lit(False).alias("filled"))
            .union(merged_df.select(*partition_cols, lit(True)))
            .groupBy(*partition_cols)
            .agg(bool_or("filled").alias("filled"))
            .filter("NOT filled")
            .drop("filled")
        )
        return self._write(
            merged_df.unionByName(emptied_partitions_df, allowMissingColumns=True),
            "overwrite",
        )

    def _as_new(self, rows: DataFrame) -> DataFrame:
        return cast_to_schema(rows, self.layout.schema).withColumn(_IS_NEW, lit(True))

    def _merged(
        self, stored_df: DataFrame, rows: DataFrame, keys_df: DataFrame
    ) -> DataFrame:
        unmatched_df = stored_df.join(keys_df, keys_df.columns, "anti")
        return self._as_new(rows).unionByName(unmatched_df, allowMissingColumns=True)

    def _write(self, rows: DataFrame, mode: str) -> int:
        """Write the rows, rebalanced so large partitions use many tasks and small ones one file."""
        partition_cols = self.layout.partition_by
        entry = files.find_first_data_entry(self.spark, self.path)
        if entry and partition_cols and not self.layout.has_folder(entry):
            raise ValueError(
                f"{self.path} holds data that is not partitioned by {partition_cols[0]}"
            )
        observation = Observation()
        with _tune_write_task_size(rows.sparkSession):
            sorted_df = (
                rows.hint("rebalance", *partition_cols)
                .observe(observation, count(_IS_NEW).alias("rows"))
                .drop(_IS_NEW)
                .sortWithinPartitions(*partition_cols, *self.layout.sort_by)
            )
            writer = sorted_df.write.mode(mode).options(**PARTITIONED_WRITE_OPTIONS)
            writer.partitionBy(*partition_cols).parquet(self.path)
        return observation.get["rows"]
