"""Streaming views of raw readings: status board, moving means, alarms, sessions, lab comparison."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from panhouse.functions.clock import (
    date_of,
    floor_time,
    in_date_range,
    is_within,
    is_in_days,
)
from panhouse.functions.columns import alias_columns
from panhouse.functions.measures import finite_mean, is_finite
from panhouse.functions.plant import MAX_SILENCE, line_of
from panhouse.operators.limits import limit_alarms
from panhouse.operators.timeline import reporting_spans
from panhouse.schemas import (
    BLOCK,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LAB_SAMPLES,
    LONG,
    RAW,
    READING_ORDER,
    SENSOR_LIMITS,
    STATE,
    TEXT,
    TIME,
    TIMESTAMP,
    build_schema,
)
from panhouse.sources.scratch import materialize_with_metrics
from panhouse.sources.tables import TableLayout, Source, Table, read_source
from panhouse.streaming.arrivals import (
    AVAILABLE_NOW,
    Cadence,
    start_foreach_update,
    read_file_stream,
    publish_aggregate_view,
    upsert_by_key,
    upsert_changes,
    create_stream_writer,
)

LAB_INTERVAL = timedelta(minutes=10)

_STATUS_BOARD_COLUMNS = (STATE, "temperatura", "pressao_vacuo", "brix", "nivel")
_MOVING_MEAN_MEASURES = ("temperatura", "brix", "vazao_vapor")

STATUS_BOARD = TableLayout(
    "board",
    build_schema(
        **{
            name: RAW[name].dataType
            for name in (BLOCK, "id", TIME, *_STATUS_BOARD_COLUMNS)
        },
        readings=LONG,
        silent=BOOLEAN,
        fluxo=INT,
    ),
    partition_by=["fluxo"],
    sort_by=[BLOCK],
)
MOVING_MEANS = TableLayout(
    "moving mean",
    build_schema(
        db_number=LONG,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        readings=LONG,
        **{f"{measure}_mean": DOUBLE for measure in _MOVING_MEAN_MEASURES},
        data=DATE,
    ),
    partition_by=["data"],
    sort_by=[BLOCK, "window_start"],
)
ALARMS = TableLayout(
    "alarm",
    build_schema(
        id=LONG,
        sensor=TEXT,
        db_number=LONG,
        timestamp_utc=TIMESTAMP,
        side=TEXT,
        observed=DOUBLE,
        limit_value=DOUBLE,
        data=DATE,
    ),
    partition_by=["data"],
    sort_by=["id"],
)
SESSIONS = TableLayout(
    "session",
    build_schema(
        db_number=LONG,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        readings=LONG,
        data=DATE,
    ),
    partition_by=["data"],
    sort_by=[BLOCK, "started_at"],
)
_SPANS = TableLayout(
    "reporting span",
    build_schema(
        db_number=LONG,
        period=LONG,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        readings=LONG,
        data=DATE,
    ),
    partition_by=["data"],
    sort_by=[BLOCK, "period"],
)
LAB_COMPARISON = TableLayout(
    "lab comparison",
    build_schema(
        db_number=LONG,
        interval_start=TIMESTAMP,
        samples=LONG,
        lab_mean=DOUBLE,
        readings=LONG,
        online_mean=DOUBLE,
        deviation=DOUBLE,
        data=DATE,
    ),
    partition_by=["data"],
    sort_by=[BLOCK, "interval_start"],
)


def _build_status_board(newest: DataFrame) -> DataFrame:
    max_event_time = newest.select(F.max(TIME)).scalar()
    is_silent = ~is_within(TIME, max_event_time, MAX_SILENCE)
    return newest.withColumns({"silent": is_silent, "fluxo": line_of(BLOCK)})


def start_board(
    spark: SparkSession,
    raw_folder: str,
    board_path: str,
    cadence: Cadence = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish each vessel's latest reading and flag vessels that have stopped reporting."""
    latest_readings = (
        read_file_stream(spark, raw_folder, RAW, "raw", cadence)
        .groupBy(BLOCK)
        .agg(
            F.max(struct(*READING_ORDER, *_STATUS_BOARD_COLUMNS)).alias("reading"),
            count("*").alias("readings"),
        )
        .select(BLOCK, "reading.*", "readings")
    )
    return publish_aggregate_view(
        latest_readings,
        _build_status_board,
        Table(spark, board_path, STATUS_BOARD),
        cadence,
    )


def start_moving_means(
    spark: SparkSession,
    raw_folder: str,
    means_path: str,
    cadence: Cadence = AVAILABLE_NOW,
    length: str = "30 minutes",
    step: str = "10 minutes",
) -> StreamingQuery:
    """Upsert each vessel's mean temperature, brix and steam flow over sliding windows."""
    mean_exprs = {
        f"{measure}_mean": finite_mean(measure) for measure in _MOVING_MEAN_MEASURES
    }
    windowed_means = (
        read_file_stream(spark, raw_folder, RAW, "raw", cadence)
        .groupBy(BLOCK, window(TIME, length, step))
        .agg(count("*").alias("readings"), *alias_columns(mean_exprs))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .withColumn("data", date_of("window_start"))
        .drop("window")
    )
    table = Table(spark, means_path, MOVING_MEANS)
    return upsert_changes(windowed_means, MOVING_MEANS.sort_by, table, cadence)


def start_alarms(
    spark: SparkSession,
    raw_folder: str,
    limits: Source,
    alarms_path: str,
    cadence: Cadence = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append an alarm for each out-of-range value. The file sink ensures exactly-once writes."""
    alarms = limit_alarms(
        read_file_stream(spark, raw_folder, RAW, "raw", cadence),
        read_source(spark, limits, SENSOR_LIMITS, "sensor limit"),
    ).withColumn("data", date_of(TIME))
    writer = create_stream_writer(alarms, Table(spark, alarms_path, ALARMS), cadence)
    return writer.format("parquet").partitionBy(*ALARMS.partition_by).start(alarms_path)


def _sessionize_spans(spans: DataFrame) -> DataFrame:
    vessel_window = Window.partitionBy(BLOCK).orderBy("first_at")
    is_after_gap = ~is_within(
        lag("last_at").over(vessel_window), "first_at", MAX_SILENCE
    )
    return (
        spans.withColumn("after_silence", is_after_gap)
        .withColumn("session", count_if("after_silence").over(vessel_window))
        .groupBy(BLOCK, "session")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
        )
        .withColumn("data", date_of("started_at"))
        .drop("session")
    )


def _update_affected_sessions(
    sessions: Table, spans: Table, changed_spans: DataFrame
) -> None:
    """Recompute the sessions that overlap or adjoin changed spans and write only the changes."""

    def get_time_bounds(df: DataFrame) -> DataFrame:
        return df.groupBy(BLOCK).agg(
            *alias_columns({"low": F.min("first_at"), "high": F.max("last_at")})
        )

    is_affected = is_within("ended_at", "low", MAX_SILENCE)
    is_affected &= is_within("high", "started_at", MAX_SILENCE)
    old_sessions = (
        sessions.read()
        .join(get_time_bounds(changed_spans), BLOCK)
        .filter(is_affected)[SESSIONS.schema.names]
    )
    affected_intervals = changed_spans[BLOCK, "first_at", "last_at"].union(
        old_sessions[BLOCK, "started_at", "ended_at"]
    )
    time_bounds, metrics = materialize_with_metrics(
        get_time_bounds(affected_intervals),
        start=F.min(date_of("low")),
        end=F.max(date_of("high")),
    )
    if metrics.start is None:
        return
    candidate_spans = (
        spans.read()
        .filter(in_date_range("data", metrics.start, metrics.end))
        .join(time_bounds, BLOCK)
    )
    new_sessions = _sessionize_spans(
        candidate_spans.filter(col("first_at").between(col("low"), col("high")))
    )
    signed_sessions = new_sessions.withColumn("vote", lit(1)).unionByName(
        old_sessions.withColumn("vote", lit(-1))
    )
    differences, metrics = materialize_with_metrics(
        signed_sessions.groupBy(*SESSIONS.schema.names)
        .agg(F.sum("vote").alias("vote"))
        .filter("vote != 0"),
        days=collect_set("data"),
    )
    if metrics.days:
        added_sessions = differences.filter("vote > 0").drop("vote")
        sessions.replace(
            added_sessions,
            differences[SESSIONS.sort_by],
            is_in_days("data", metrics.days),
        )


def start_sessions(
    spark: SparkSession,
    raw_folder: str,
    sessions_path: str,
    cadence: Cadence = AVAILABLE_NOW,
) -> StreamingQuery:
    """Incrementally sessionize each vessel's readings; a late row may merge two sessions.

    A session window would send all of a vessel's readings to one task. Instead, the state holds
    one row per vessel and half hour. Sessions are built from those and partitioned by start date.
    """
    sessions = Table(spark, sessions_path, SESSIONS)

    def process_batch(changed_spans: DataFrame) -> None:
        spans = Table(
            changed_spans.sparkSession, sessions.control_file("spans"), _SPANS
        )
        upsert_by_key(
            spans, changed_spans.withColumn("data", date_of("first_at")), _SPANS.sort_by
        )
        _update_affected_sessions(
            Table(changed_spans.sparkSession, sessions_path, SESSIONS),
            spans,
            changed_spans,
        )

    span_stream = reporting_spans(
        read_file_stream(spark, raw_folder, RAW, "raw", cadence)
    )
    return start_foreach_update(span_stream, sessions, cadence, process_batch)


def start_lab_comparison(
    spark: SparkSession,
    raw_folder: str,
    samples_folder: str,
    comparison_path: str,
    cadence: Cadence = AVAILABLE_NOW,
) -> StreamingQuery:
    """Compare online and laboratory brix per vessel and interval, regardless of arrival order.

    Both streams feed one aggregation; a stream-stream join would keep every reading in state.
    """
    online_readings = (
        read_file_stream(spark, raw_folder, RAW, "raw", cadence)
        .filter(is_finite("brix"))
        .select(BLOCK, TIME, "brix")
    )
    lab_samples = (
        read_file_stream(spark, samples_folder, LAB_SAMPLES, "lab sample", cadence)
        .filter(isnotnull(BLOCK) & isnotnull("sampled_at") & is_finite("brix_lab"))
        .select(BLOCK, col("sampled_at").alias(TIME), "brix_lab")
    )
    comparison = (
        online_readings.unionByName(lab_samples, allowMissingColumns=True)
        .groupBy(BLOCK, floor_time(TIME, LAB_INTERVAL).alias("interval_start"))
        .agg(
            count("brix_lab").alias("samples"),
            avg("brix_lab").alias("lab_mean"),
            count("brix").alias("readings"),
            avg("brix").alias("online_mean"),
        )
        .filter(col("samples") > 0)
        .withColumn("deviation", col("online_mean") - col("lab_mean"))
        .withColumn("data", date_of("interval_start"))
    )
    table = Table(spark, comparison_path, LAB_COMPARISON)
    return upsert_changes(comparison, LAB_COMPARISON.sort_by, table, cadence)
