"""Tests for reports and their side outputs, using small inputs with hand-computed results."""

import json
import math
from datetime import time, timedelta

import pytest

from panhouse.analytics import (
    alarms,
    batches,
    energy,
    kpis,
    laboratory,
    loads,
    logs,
    polling,
    quality,
    resampling,
    signals,
    vacuum,
)
from panhouse.schemas import (
    COLLECTOR_LOGS,
    CURATED,
    LAB_SAMPLES,
    POLL_BLOCKS,
    RAW,
    SENSOR_LIMITS,
    SILVER,
)
from tests.comparison import assert_same_rows
from tests.rows import (
    curated_row,
    day,
    make_timestamp,
    make_reading,
    make_silver_row,
    table,
    values,
)

HALF_HOURS = [make_timestamp(time_str) for time_str in ("07:00", "07:30", "08:00")]


def test_night_shift_is_assigned_to_its_start_date(spark):
    raw_df = table(
        spark,
        RAW,
        [
            make_reading(1, make_timestamp(time_str))
            for time_str in ("04:59", "05:00", "17:00")
        ],
    )
    shift_starts = {"night": time(19), "day": time(7)}
    result_df = kpis.compute_production_day_kpis(
        raw_df, shift_starts, utc_offset=timedelta(hours=2)
    )
    expected = [(day(-1), "night"), (day(0), "day"), (day(0), "night")]
    assert values(result_df, "production_day", "turno") == expected


def test_steam_consumption_caps_hold_at_30_minutes_and_ignores_retries(spark):
    times = ("07:00", "07:00", "07:15", "10:00")
    rows = [
        make_reading(n, make_timestamp(time_str), vazao_vapor=8.0)
        for n, time_str in enumerate(times)
    ]
    result_df = energy.compute_shift_consumption(table(spark, RAW, rows))
    assert values(result_df, "held_hours", "steam_t") == [(0.75, 6.0)]


def test_efficiency_is_product_of_utilisation_steam_economy_and_quality(spark):
    idle = {"estado_batelada": 0, "vazao_vapor": 0.0, "vazao_alimentacao": 0.0}
    efficient = {"vazao_vapor": 10.0, "vazao_alimentacao": 40.0, "pureza": 90.0}
    inefficient = {"vazao_vapor": 20.0, "vazao_alimentacao": 20.0, "pureza": 90.0}
    pans = {101: [efficient] * 3, 102: [inefficient, idle, idle], 103: [idle] * 3}
    rows = [
        make_reading(block * 10 + step, HALF_HOURS[step], block, **conditions)
        for block, series in pans.items()
        for step, conditions in enumerate(series)
    ]
    sample = {
        "sample_id": 1,
        "db_number": 102,
        "sampled_at": make_timestamp(),
        "pureza_lab": 60.0,
    }
    result_df = energy.compute_efficiency(
        table(spark, RAW, rows),
        table(
            spark,
            POLL_BLOCKS,
            [{"db_number": block, "grade": "first"} for block in pans],
        ),
        table(spark, LAB_SAMPLES, [sample]),
    )
    assert_same_rows(
        values(
            result_df,
            "db_number",
            "utilisation",
            "steam_economy",
            "quality",
            "efficiency",
        ),
        [
            (101, 1.0, 1.0, 1.0, 1.0),
            (102, 0.5, 0.4, 0.8, 0.16),
            (103, 0.0, None, None, 0.0),
        ],
    )


def test_probe_drift_ignores_misplaced_decimal_outlier(spark):
    raw_df = table(
        spark,
        RAW,
        [make_reading(n, make_timestamp(days=n), brix=80 + 0.5 * n) for n in range(4)],
    )
    samples = [
        {
            "sample_id": n,
            "db_number": 101,
            "sampled_at": make_timestamp(days=n),
            "brix_lab": brix,
        }
        for n, brix in enumerate([80.0, 800.0, 80.0, 80.0])
    ]
    errors_df = laboratory.compute_instrument_errors(
        table(spark, LAB_SAMPLES, samples), raw_df
    )
    columns = ("samples", "drift_per_day", "latest_error", "needs_calibration")
    assert_same_rows(
        values(laboratory.estimate_probe_drift(errors_df), *columns),
        [(3, 0.5, 1.5, True)],
    )


def test_deduplication_keeps_latest_retry_including_nulls(spark):
    rows = [make_reading(1), make_reading(2, brix=None)]
    rows += [
        make_reading(n, block=102, brix=math.nan, nivel=zero)
        for n, zero in ((3, 0.0), (4, -0.0))
    ]
    deduplicated_df = polling.deduplicate_retries(table(spark, RAW, rows))
    actual = values(deduplicated_df, "id", "brix", "copies", "conflicting")
    assert_same_rows(actual, [(2, None, 2, True), (4, math.nan, 2, False)])


def test_smoothing_decays_over_time_and_ignores_retries(spark):
    series = [("07:00", 80.0), ("07:10", 90.0), ("07:10", 10.0), ("07:15", -999.0)]
    rows = [
        make_reading(n, make_timestamp(time_str), brix=brix)
        for n, (time_str, brix) in enumerate(series)
    ]
    actual = values(
        signals.smooth_exponentially(table(spark, RAW, rows), "brix"), "id", "smoothed"
    )
    assert_same_rows(actual, [(0, 80.0), (1, 90 - 10 / math.e), (2, 90 - 10 / math.e)])


def test_reconciliation_writes_missed_and_changed_ids(spark, tmp_path):
    raw_df = table(
        spark, RAW, [make_reading(reading_id) for reading_id in (2, 3, 4, 5)]
    )
    curated_df = table(
        spark, CURATED, [curated_row(1), curated_row(2), curated_row(4, brix=None)]
    )
    path = str(tmp_path / "differences")
    statuses = dict(
        values(loads.reconcile(raw_df, curated_df, path), "first_id", "status")
    )
    assert statuses == {
        1: "purged",
        2: "equal",
        3: "missed",
        4: "changed",
        5: "pending",
    }
    assert values(spark.read.parquet(path), "id_raw", "status") == [
        (3, "missed"),
        (4, "changed"),
    ]


def test_only_well_formed_json_objects_are_valid_log_lines(spark, tmp_path):
    entry = {
        "timestamp": "2026-05-01T07:00:00",
        "level": "info",
        "message": "connected",
    }
    line = json.dumps(entry)
    # Synthetic lines, deliberately malformed.
    invalid_lines = [
        None,
        line[:-1],
        f"{line} tail",
        f"{line},1",
        json.dumps(entry | {"level": 1}),
    ]
    rows = [
        {"log_id": n, "collector": "a", "line_text": t}
        for n, t in enumerate([*invalid_lines, line])
    ]
    events_df = logs.parse_logs(table(spark, COLLECTOR_LOGS, rows * 2))
    counts = values(logs.count_events(events_df), "event", "line_count")
    assert counts == [("connected", 1), ("unparsed", len(invalid_lines))]
    path = str(tmp_path / "quarantine")
    logs.quarantine_invalid_lines(events_df, path)
    assert values(spark.read.parquet(path), "log_id", "line_text") == list(
        enumerate(invalid_lines)
    )


def parse_log_lines(spark, *lines: str):
    rows = [
        {"log_id": n, "collector": "a", "line_text": line}
        for n, line in enumerate(lines)
    ]
    return logs.parse_logs(table(spark, COLLECTOR_LOGS, rows))


def test_log_line_with_duplicate_json_key_is_valid(spark):
    line = '{"timestamp":"2026-05-01T07:00:00","level":"info","message":"m",'
    line += '"extra":{"db":1,"db":2}}'
    assert values(parse_log_lines(spark, line), "valid", "db_number") == [(True, 2)]


def test_outage_spans_first_failure_to_reconnection(spark):
    messages = ["connecting", "loop failed"] * 2 + ["connected", "loop failed"]
    lines = [
        json.dumps(
            {"timestamp": f"2026-05-01T07:00:{n}0", "level": "info", "message": message}
        )
        for n, message in enumerate(messages)
    ]
    outages_df = logs.find_outages(parse_log_lines(spark, *lines))
    columns = ("first_log_id", "duration_s", "failures", "attempts")
    assert values(outages_df, *columns) == [(1, 30.0, 2, 1), (5, None, 1, 0)]


def test_probes_with_constant_bias_or_sudden_drift_need_calibration(spark):
    online_brix = {
        101: [92, 92, 92],
        102: [80, 80, 92],
        103: [80, 80, 80],
        104: [-999] * 3,
    }
    sample_keys = [
        (block * 10 + n, block, n) for block in online_brix for n in range(3)
    ]
    readings = [
        make_reading(
            i, make_timestamp(days=n), block, brix=float(online_brix[block][n])
        )
        for i, block, n in sample_keys
    ]
    samples = [
        {"sample_id": i, "db_number": block, "sampled_at": make_timestamp(days=n)}
        | {"brix_lab": 8.0 if i == 1032 else 80.0}
        for i, block, n in sample_keys
    ]
    input_dfs = table(spark, LAB_SAMPLES, samples), table(spark, RAW, readings)
    drift_df = laboratory.estimate_probe_drift(
        laboratory.compute_instrument_errors(*input_dfs)
    )
    assert_same_rows(
        values(drift_df, "db_number", "set_aside", "latest_error", "needs_calibration"),
        [
            (101, 0, 12.0, True),
            (102, 0, 10.0, True),
            (103, 1, 0.0, False),
            (104, 3, None, None),
        ],
    )


@pytest.fixture
def one_batch(spark):
    series = [
        ("07:00", 1, 10.0),
        ("07:30", 2, 20.0),
        ("07:45", 2, 900.0),
        ("08:00", 3, 4.0),
    ]
    series += [("08:15", 6, 0.0), ("08:25", 7, 8.0)]
    rows = [
        make_reading(
            n, make_timestamp(time_str), estado_batelada=state, vazao_vapor=steam
        )
        for n, (time_str, state, steam) in enumerate(series)
    ]
    return table(spark, RAW, rows)


@pytest.fixture
def one_pan(spark):
    return table(
        spark, POLL_BLOCKS, [{"db_number": 101, "grade": "first", "volume_m3": 44.0}]
    )


def test_batch_consumption_integrates_flow_over_time_excluding_spikes(
    one_batch, one_pan
):
    result_df = energy.compute_batch_consumption(one_batch, one_pan)
    assert_same_rows(
        values(result_df, "steam_t", "feed_m3", "steam_per_m3"), [(11.0, 42.5, 0.25)]
    )


def test_duration_percentiles_include_only_phases_followed_by_next_state(
    one_batch, one_pan
):
    result_df = batches.compute_duration_percentiles(
        batches.find_phases(one_batch), one_pan
    )
    assert values(result_df, "estado_batelada", "minutes_p50") == [
        (1, 30.0),
        (2, 30.0),
        (6, 10.0),
    ]


def test_quality_record_includes_latest_lab_result_and_limit_violations(
    spark, one_batch
):
    limit = {
        "db_number": 101,
        "estado_batelada": 2,
        "sensor": "vazao_vapor",
        "high_limit": 30.0,
    }
    lab_results = [("07:00", 70.0, 80.0), ("08:15", 91.0, None), ("08:15", None, 90.0)]
    lab_results += [("08:16", 1.0, 1.0)]
    samples = [
        dict(
            zip(
                LAB_SAMPLES.names,
                (n, 101, make_timestamp(time_str), brix, purity),
                strict=True,
            )
        )
        for n, (time_str, brix, purity) in enumerate(lab_results)
    ]
    (record,) = quality.build_quality_records(
        one_batch,
        table(spark, LAB_SAMPLES, samples),
        table(spark, SENSOR_LIMITS, [limit]),
    ).collect()
    assert record[4:] == (True, 3, 91.0, 85.0, 2, 1, "vazao_vapor", "deviating")


def test_adjacent_alarm_flood_intervals_are_merged(spark):
    alarming_blocks = {
        "07:00": (101, 102, 103),
        "07:19": (102, 103, 104),
        "07:20": (101, 102),
    }
    rows = [
        make_reading(block, make_timestamp(time_str), block)
        for time_str in alarming_blocks
        for block in alarming_blocks[time_str]
    ]
    limit = {"estado_batelada": 3, "sensor": "brix", "high_limit": 80.0}
    limits_df = table(
        spark, SENSOR_LIMITS, [limit | {"db_number": n} for n in range(101, 105)]
    )
    floods_df = alarms.find_alarm_floods(table(spark, RAW, rows), limits_df)
    assert floods_df.collect() == [
        (1, "brix", make_timestamp("07:00"), make_timestamp("07:20"), 3, 4, 6)
    ]


def test_last_valid_value_is_forward_filled_for_30_minutes(spark):
    rows = [
        make_reading(1, make_timestamp("07:00"), brix=80.0),
        make_reading(2, make_timestamp("07:06"), brix=math.nan),
    ]
    grid = values(
        resampling.forward_fill_to_grid(table(spark, RAW, rows)), "grid_time", "brix"
    )
    expected = [*((minute, 80.0) for minute in range(0, 31, 5)), (35, None)]
    assert [(grid_time.minute, brix) for grid_time, brix in grid] == expected


def test_time_weighted_mean_splits_intervals_at_hour_boundary(spark):
    series = [("07:40", 60.0), ("07:45", 80.0), ("08:10", 99.0)]
    rows = [
        make_reading(n, make_timestamp(time_str), brix=brix)
        for n, (time_str, brix) in enumerate(series)
    ]
    result_df = resampling.compute_time_weighted_means(table(spark, RAW, rows)).where(
        "sensor = 'brix'"
    )
    assert_same_rows(
        values(result_df, "covered_s", "weighted_mean"), [(600.0, 80.0), (1200.0, 75.0)]
    )


def test_weekly_history_deduplicates_readings_across_layers(spark):
    silver_rows = [make_silver_row(-1, id_raw=1, brix=60.0)] * 2 + [
        make_silver_row(id_raw=2, brix=0.0)
    ]
    raw_rows = [make_reading(2, brix=0.0), make_reading(3, brix=80.0)]
    history_df = kpis.build_weekly_history(
        table(spark, SILVER, silver_rows),
        table(spark, CURATED, [curated_row(2, brix=70.0)]),
        table(spark, RAW, raw_rows),
    )
    assert history_df.collect() == [(day(-4), 1, 1, 1, 1, 2, 70.0)]


def test_cusum_resets_after_alarm(spark):
    levels = [-0.81, -0.81, -0.81, -0.69, -0.69, -0.69]
    rows = [
        make_reading(n, make_timestamp(f"0{n}:00"), pressao_vacuo=level)
        for n, level in enumerate(levels)
    ]
    result_df = vacuum.compute_drift_cusum(
        vacuum.compute_hourly_vacuum(table(spark, RAW, rows))
    )
    _, cusums, alarm_flags = zip(
        *values(result_df, "hour_start", "cusum", "alarm"), strict=True
    )
    assert cusums == pytest.approx([0, 0, 0, 0.055, 0.11, 0.055])
    assert alarm_flags == (False, False, False, False, True, False)


@pytest.mark.parametrize("rows_per_task", [1_000, 3])
def test_rolling_statistics_handle_slice_boundaries_and_duplicate_timestamps(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(signals, "ROWS_PER_SLICE", rows_per_task)
    series = [
        ("07:40", 10.0),
        *(("08:10", brix) for brix in (20.0, None, 60.0)),
        ("08:11", 40.0),
    ]
    rows = [
        make_reading(n, make_timestamp(time_str), brix=brix)
        for n, (time_str, brix) in enumerate(series)
    ]
    result_df = signals.compute_rolling_statistics(table(spark, RAW, rows), "brix")
    expected = [(0, 1, 10.0), (1, 3, 30.0), (2, 3, 30.0), (3, 3, 30.0), (4, 3, 40.0)]
    assert values(result_df, "id", "brix_count", "brix_mean") == expected


@pytest.mark.parametrize("rows_per_stretch", [1_000, 3])
def test_rolling_statistics_scale_partitions_with_row_count(
    spark, monkeypatch, rows_per_stretch
):
    monkeypatch.setattr(signals, "ROWS_PER_SLICE", rows_per_stretch)
    monkeypatch.setattr(signals, "READINGS_PER_TASK", 25, raising=False)
    rows = [make_reading(n, make_timestamp(days=n // 5)) for n in range(1_000)]
    result_df = signals.compute_rolling_statistics(table(spark, RAW, rows), "brix")
    result_pdf = result_df.selectExpr(
        "brix_count", "spark_partition_id() AS task"
    ).toPandas()
    assert list(result_pdf.brix_count) == [5] * 1_000
    assert result_pdf.task.value_counts().max() <= 75
