"""Reports on the edge collectors' JSON logs: event counts, connection outages and lost readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from panhouse.functions.clock import date_of, interval, parse_timestamp, seconds_between
from panhouse.functions.columns import alias_columns
from panhouse.functions.names import ISO_DATE
from panhouse.operators.sequences import (
    select_with_neighbours,
    last_value_fold,
    with_running_aggregates,
    total,
)
from panhouse.schemas import BLOCK
from panhouse.session import session_setting
from panhouse.sources.dataset import read_table
from panhouse.sources.scratch import materialize, make_scratch_path

# Log messages emitted by the collectors.
CONNECTING = "connecting"
CONNECTED = "connected"
LOOP_FAILED = "loop failed"
ROW_STORED = "row stored"
STORE_FAILED = "store failed"
_READ_FAILED_PATTERN = r"\Aread failed DB(\d{1,18})\z"
_TIMESTAMP_PATTERN = rf"{ISO_DATE}T\d{{2}}:\d{{2}}:\d{{2}}(?:\.\d+)?"
_LOG_ENTRY_SCHEMA = """timestamp variant, level variant, message variant,
    extra struct<db: variant, exception: variant>"""


def _get_typed_field(name: str, data_type: str) -> Column:
    """Return a field of the parsed log entry, or null if its JSON type is not `data_type`."""
    field = col(f"entry.{name}")
    return when(schema_of_variant(field) == data_type, field.cast(data_type))


def parse_logs(logs: DataFrame) -> DataFrame:
    """Parse, deduplicate and materialize the log lines, returning one row per log id.

    Extracts `logged_at`, `level`, `message`, `db_number` and `exception`. A line is valid if it is
    a single complete JSON object with a string level and message and a valid timestamp. Invalid
    lines have nulls in those columns and keep their original text in `invalid_text`.
    """
    line = col("line_text")
    # The JSON parser ignores trailing content, so append a sentinel to verify that there is none.
    sentinel = octet_length(line)
    wrapped_line = concat(lit("["), line, lit(","), sentinel.cast("string"), lit("]"))
    unpacked = {
        "entry": try_variant_get("parsed", "$[0]", _LOG_ENTRY_SCHEMA),
        "is_whole": try_variant_get("parsed", "$[1]", "int").eqNullSafe(sentinel),
    }
    fields = {
        "logged_at": _get_typed_field("timestamp", "STRING"),
        "level": _get_typed_field("level", "STRING"),
        "message": _get_typed_field("message", "STRING"),
        BLOCK: _get_typed_field("extra.db", "BIGINT"),
        "exception": _get_typed_field("extra.exception", "STRING"),
    }
    is_valid = col("is_whole") & least(
        *map(isnotnull, ("logged_at", "level", "message"))
    )
    output_columns = {name: when(col("valid"), col(name)) for name in fields}
    output_columns["invalid_text"] = when(~col("valid"), line)
    # JSON allows duplicate keys; the last value is used.
    with session_setting(
        logs.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        return materialize(
            logs.withColumn("parsed", try_parse_json(wrapped_line))
            .withColumns(unpacked)
            .withColumns(fields)
            .withColumn(
                "logged_at", parse_timestamp(col("logged_at"), _TIMESTAMP_PATTERN)
            )
            .withColumn("valid", is_valid)
            .select("log_id", "collector", "valid", *alias_columns(output_columns))
            .distinct()
        )


def prefilter_by_messages(logs: DataFrame, *messages: str) -> DataFrame:
    """Keep lines that may match `messages`, literally or escaped, to avoid parsing the rest."""
    return logs.filter(greatest(*map(col("line_text").contains, (*messages, "\\u"))))


def count_events(events: DataFrame) -> DataFrame:
    """Count lines per collector, day, level, event and block, labelling invalid ones `unparsed`."""
    failed_block = regexp_extract("message", _READ_FAILED_PATTERN, 1)
    is_failed_read = failed_block != ""
    event = when(is_failed_read, "read failed").otherwise(col("message"))
    block = when(is_failed_read, failed_block.cast("long")).otherwise(col(BLOCK))
    return events.groupBy(
        "collector",
        date_of("logged_at").alias("data"),
        col("level").alias("log_level"),
        coalesce(event, lit("unparsed")).alias("event"),
        block.alias(BLOCK),
    ).agg(count("*").alias("line_count"))


def quarantine_invalid_lines(events: DataFrame, path: str) -> None:
    """Write the lines that could not be parsed to a new directory."""
    invalid = events.filter(~col("valid")).withColumnRenamed(
        "invalid_text", "line_text"
    )
    invalid.select("log_id", "collector", "line_text").write.parquet(path)


def find_outages(events: DataFrame) -> DataFrame:
    """Find each collector's outages, from a loop failure to the next successful connection, if any.

    Events are sessionized into episodes by the running count of earlier connections, so each
    episode contains at most one outage.
    """
    is_attempt, is_connected, is_failure = (
        col("message") == m for m in (CONNECTING, CONNECTED, LOOP_FAILED)
    )
    connection_events = events.filter(is_attempt | is_connected | is_failure)
    counters = {
        "episode": total(is_connected.cast("int")),
        "tried": total(is_attempt.cast("int")),
    }
    failure_id = when(is_failure, col("log_id"))
    attempts_at_end = F.max(col("tried") + is_attempt.cast("int"))
    episodes = (
        with_running_aggregates(
            connection_events, ["collector"], ["log_id"], before=counters
        )
        .groupBy("collector", "episode")
        .agg(
            F.min(failure_id).alias("first_log_id"),
            min_by("logged_at", failure_id).alias("started_at"),
            F.max(when(is_connected, col("logged_at"))).alias("ended_at"),
            count_if(is_failure).alias("failures"),
            (attempts_at_end - min_by("tried", failure_id)).alias("attempts"),
        )
    )
    return episodes.filter(col("failures") > 0).select(
        "first_log_id",
        "collector",
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_s"),
        "failures",
        "attempts",
    )


def find_lost_readings(
    events: DataFrame, max_delay: timedelta = timedelta(seconds=10)
) -> DataFrame:
    """Find failed inserts and flag those that the next log line incorrectly reports as stored."""
    event_struct = struct(
        (col("message") == ROW_STORED).alias("stored"), "logged_at", BLOCK
    )
    is_failure = col("message") == STORE_FAILED
    failure_context = select_with_neighbours(
        events.filter("valid"), ["collector"], ["log_id"], is_failure
    )
    with_next_event = with_running_aggregates(
        failure_context,
        ["collector"],
        ["log_id"],
        after={"next": last_value_fold(event_struct)},
    )
    failed_at = col("logged_at")
    is_within_delay = col("next.logged_at").between(
        failed_at, failed_at + interval(max_delay)
    )
    logged_as_stored = (col("next.stored") & is_within_delay).eqNullSafe(True)
    return with_next_event.filter(is_failure).select(
        "log_id",
        "collector",
        failed_at.alias("failed_at"),
        col("exception").alias("error_text"),
        logged_as_stored.alias("logged_as_stored"),
        when(logged_as_stored, col("next")[BLOCK]).alias(BLOCK),
    )


def log_event_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count stored readings and failures per collector, day and block; quarantine invalid lines."""
    events = parse_logs(read_table(spark, data_dir, "collector_logs"))
    quarantine_invalid_lines(
        events, store or make_scratch_path(spark, "log-quarantine")
    )
    return count_events(events)


def log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collector's connection outages with their duration and reconnect attempts.

    Returns one row per outage. Use this to distinguish a network fault from a vessel shutdown.
    """
    logs = read_table(spark, data_dir, "collector_logs")
    connection_logs = prefilter_by_messages(logs, CONNECTING, CONNECTED, LOOP_FAILED)
    return find_outages(parse_logs(connection_logs))


def log_lost_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings lost to failed inserts, which collectors still log as stored.

    Returns one row per failed insert. These explain why the logs report more rows than the raw
    table contains.
    """
    logs = read_table(spark, data_dir, "collector_logs")
    return find_lost_readings(parse_logs(logs))
