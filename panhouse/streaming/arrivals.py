"""Read incoming files as a stream and update a table incrementally.

A query's checkpoint is stored inside its table's directory, so the two stay in sync. Restarting a
query with the same paths resumes it from the checkpoint.

No query sets a watermark, because readings can arrive days late and must still be included.
Streaming aggregations therefore keep one state row per result row: their state grows with the date
range and the number of vessels, not with the number of readings.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, collect_set, regexp_extract
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from panhouse.functions.clock import is_in_days
from panhouse.functions.names import ISO_DATE
from panhouse.schemas import resolve_source_schema
from panhouse.session import session_setting
from panhouse.sources import files
from panhouse.sources.scratch import materialize, scratch_scope
from panhouse.sources.tables import TableLayout, Table

BatchWriter = Callable[[DataFrame], object]


@dataclass(frozen=True)
class Cadence:
    """Runtime options for a streaming query.

    `every` is a trigger interval such as "1 minute"; without it the query processes the available
    files and stops. `max_files` limits the size of a micro-batch. `state_partitions` is fixed at
    the first start; a few suffice, as readings are pre-aggregated before reaching the state store.
    """

    every: str | None = None
    max_files: int | None = None
    state_partitions: int = 8


AVAILABLE_NOW = Cadence()


def _read_folder(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    source_dir: str,
    schema: StructType,
    table_name: str,
) -> DataFrame:
    """Read files recursively. For a date-partitioned table, `data` is parsed from the file path."""
    read_schema = schema
    entry = files.find_first_data_entry(spark, source_dir)
    if entry is not None:
        inferred_df = spark.read.parquet(
            source_dir, recursiveFileLookup=not entry.startswith("data=")
        )
        read_schema = resolve_source_schema(schema, inferred_df, table_name)
    df = reader.schema(read_schema).parquet(source_dir, recursiveFileLookup=True)
    if "data" in schema.names:
        partition_date = regexp_extract(
            "_metadata.file_path", f"/data=({ISO_DATE})/[^/]*$", 1
        )
        df = df.withColumn("data", coalesce("data", partition_date.try_cast("date")))
    # Drop all-null rows, which are only placeholders for emptied date partitions.
    return df.toDF(*schema.names).dropna(
        "all", subset=[n for n in schema.names if n != "data"]
    )


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_name: str,
    options: Cadence,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, validating existing files first."""
    reader = spark.readStream
    if options.max_files:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    return _read_folder(spark, reader, source_dir, schema, table_name)


def read_file_snapshot(
    spark: SparkSession, source_dir: str, layout: TableLayout
) -> DataFrame:
    """Read all rows currently in a directory. Partitioned tables support partition pruning."""
    entry = files.find_first_data_entry(spark, source_dir)
    if entry is None or layout.has_folder(entry):
        return Table(spark, source_dir, layout).read()
    return _read_folder(spark, spark.read, source_dir, layout.schema, layout.name)


def create_stream_writer(
    stream_df: DataFrame, table: Table, options: Cadence
) -> DataStreamWriter:
    """Create a stream writer with the table's checkpoint location and the configured trigger."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.trigger(**trigger)
    return writer.option("checkpointLocation", table.control_file("checkpoint"))


def start_foreach_batch(
    stream_df: DataFrame, table: Table, options: Cadence, write_batch: BatchWriter
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `write_batch`, which must be idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df)

    return (
        create_stream_writer(stream_df, table, options)
        .foreachBatch(process_batch)
        .start()
    )


def _start_aggregate_query(
    agg_df: DataFrame,
    output_mode: str,
    table: Table,
    options: Cadence,
    write_batch: BatchWriter,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(materialize(batch_df))

    writer = (
        create_stream_writer(agg_df, table, options)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
    )
    with session_setting(
        table.spark, "spark.sql.shuffle.partitions", options.state_partitions
    ):
        return writer.start()


def start_foreach_update(
    agg_df: DataFrame, table: Table, options: Cadence, write_batch: BatchWriter
) -> StreamingQuery:
    """Materialize the aggregate rows updated in each micro-batch and pass them to `write_batch`."""
    return _start_aggregate_query(agg_df, "update", table, options, write_batch)


def upsert_by_key(table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
    """Upsert rows by `key_cols`, rewriting only the affected date partitions."""
    if days := df.agg(collect_set("data")).first()[0]:
        table.upsert(df, df.select(*key_cols), is_in_days("data", days))


def upsert_changes(
    agg_df: DataFrame, key_cols: Sequence[str], table: Table, options: Cadence
) -> StreamingQuery:
    """Start a query that upserts the aggregate rows updated in each micro-batch."""
    return start_foreach_update(
        agg_df, table, options, lambda df: upsert_by_key(table, df, key_cols)
    )


def publish_aggregate_view(
    agg_df: DataFrame,
    build_view: Callable[[DataFrame], DataFrame],
    table: Table,
    options: Cadence,
) -> StreamingQuery:
    """Start a query that writes a view built from the complete aggregate after each micro-batch."""
    return _start_aggregate_query(
        agg_df,
        "complete",
        table,
        options,
        lambda df: table.overwrite_partitions(build_view(df)),
    )
