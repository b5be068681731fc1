"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

from panhouse.analytics import (
    alarms,
    baselines,
    batches,
    energy,
    exports,
    kpis,
    laboratory,
    loads,
    logs,
    polling,
    quality,
    resampling,
    sensors,
    signals,
    sketches,
    vacuum,
)
from panhouse.models import (
    anomalies,
    batch_time,
    calibration,
    regimes,
    soft_sensor,
    states,
    steam_baseline,
    steam_forecast,
)
from panhouse.plans import (
    audit,
    bronze,
    chain,
    curation,
    drills,
    export,
    gold,
    ingest,
    renumbering,
    repair,
    shift_kpis,
    silver,
    upkeep,
)

_QUERIES = (
    ingest.frame_ingest,
    ingest.frame_rejects,
    curation.curate_incremental,
    curation.curate_next_batch,
    curation.curate_gap_repair,
    shift_kpis.shift_kpis_rebuild,
    repair.repaired_shift_kpis,
    drills.curate_restart,
    drills.shift_kpi_restart,
    audit.load_audit,
    export.daily_csv_export,
    export.export_manifest,
    bronze.bronze_landing,
    silver.silver_normalize,
    silver.silver_rejects,
    gold.silver_pending_files,
    gold.lake_gold_incremental,
    chain.plant_chain_frames_to_kpis,
    chain.lake_chain_curated_to_gold,
    chain.end_to_end_run,
    renumbering.vessel_renumbering,
    upkeep.raw_retention,
    loads.vessel_numbering_audit,
    loads.load_backlog,
    loads.impacted_groups,
    loads.layer_reconciliation,
    exports.export_object_inventory,
    exports.header_contract_check,
    kpis.production_day_kpis,
    kpis.kpi_rollup,
    kpis.shift_comparison,
    kpis.daily_kpi_trend,
    kpis.season_history,
    energy.steam_consumption,
    energy.batch_steam_usage,
    energy.steam_intensity_ranking,
    energy.line_steam_peaks,
    energy.pan_efficiency,
    polling.late_arrivals,
    polling.deduplicate_readings,
    polling.poll_gaps,
    polling.poll_coverage,
    sensors.sensor_profile,
    sensors.stuck_sensors,
    sensors.sensor_correlations,
    baselines.robust_outliers,
    baselines.clipped_baselines,
    logs.log_event_counts,
    logs.log_outages,
    logs.log_lost_readings,
    resampling.resample_grid,
    resampling.time_weighted_means,
    resampling.trend_downsample,
    signals.interpolate_brix,
    signals.rolling_brix,
    signals.smoothed_brix,
    alarms.limit_excursions,
    alarms.alarm_floods,
    vacuum.vacuum_control_chart,
    vacuum.vacuum_drift_cusum,
    vacuum.vacuum_change_points,
    laboratory.lab_asof_match,
    laboratory.brix_probe_drift,
    batches.state_runs,
    batches.phase_durations,
    batches.state_transitions,
    batches.batch_cycles,
    batches.batch_reference_profile,
    batches.batch_shape_distance,
    quality.batch_quality_record,
    sketches.approx_sensor_quantiles,
    sketches.approx_reporting_seconds,
    sketches.approx_frequent_values,
    sketches.stratified_reading_sample,
    calibration.robust_brix_calibration,
    soft_sensor.brix_soft_sensor,
    states.state_classifier,
    steam_forecast.steam_demand_forecast,
    batch_time.batch_time_remaining,
    steam_baseline.steam_baseline_model,
    regimes.operating_regimes,
    anomalies.multivariate_anomalies,
)

QUERIES = {query.__name__: query for query in _QUERIES}
