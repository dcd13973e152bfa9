"""Job registry. Each job takes `(spark, data_dir)` and returns a DataFrame."""

from tidemark.analytics import models, people, readings, repairs, spend, usage, vehicles
from tidemark.audits import landing, runs, stored
from tidemark.jobs import (
    backlog,
    changes,
    convert,
    delta,
    drills,
    fetch,
    handover,
    load,
    repair,
    scheduled,
    upsert,
)
from tidemark.plans import run_records, settings, windows
from tidemark.streaming import refresh as streaming_refresh
from tidemark.streaming import spend as streaming_spend
from tidemark.streaming import views

_JOBS = (
    scheduled.refresh_all_resources,
    scheduled.refresh_run_records,
    scheduled.po_lines_incremental_refresh,
    scheduled.vehicles_incremental_refresh,
    scheduled.contacts_incremental_refresh,
    scheduled.odometer_snapshot_refresh,
    scheduled.engine_hours_snapshot_refresh,
    scheduled.po_lines_bootstrap,
    scheduled.vehicles_full_refresh,
    scheduled.csv_incremental_refresh,
    load.one_shot_load,
    load.contacts_dedup_in_order,
    drills.refresh_restart_after_stop,
    drills.refresh_twice,
    repair.rebootstrap_after_filter_change,
    repair.recover_stuck_feeds,
    repair.replace_window_sorted,
    delta.record_id_delta,
    convert.parquet_republish,
    convert.csv_export,
    convert.csv_to_parquet_migration,
    handover.account_table_handover,
    changes.refresh_change_feed,
    changes.lookback_misses,
    changes.snapshot_diff,
    upsert.vehicles_current_upsert,
    backlog.refresh_backlog_replay,
    fetch.request_plan,
    settings.config_checks,
    windows.refresh_plan,
    windows.gap_report,
    windows.filter_change_guard,
    run_records.prior_run,
    stored.csv_state_check,
    stored.scope_coverage,
    stored.orphan_report,
    stored.stored_field_profile,
    landing.page_envelope_scan,
    landing.pull_completeness,
    landing.bad_value_quarantine,
    landing.wire_schema_drift,
    landing.text_cleanup_report,
    landing.dedup_report,
    runs.run_log_checks,
    runs.state_reconciliation,
    runs.run_history_changes,
    vehicles.vehicle_status_history,
    vehicles.po_lines_with_vehicle,
    vehicles.po_lines_vehicle_as_of,
    vehicles.vehicle_identity_groups,
    spend.po_rollup,
    spend.maintenance_spend_subtotals,
    spend.top_vendors,
    spend.approx_cost_quantiles,
    spend.approx_vendor_reach,
    readings.latest_readings,
    readings.vehicle_cost_per_mile,
    usage.vehicle_monthly_usage,
    readings.odometer_anomalies,
    readings.repair_odometer_estimate,
    people.vehicle_driver_contacts,
    people.supervisor_chains,
    repairs.repeat_repairs,
    repairs.duplicate_invoices,
    repairs.line_price_outliers,
    models.resale_value_model,
    models.repair_system_classifier,
    models.vehicle_usage_clusters,
    streaming_refresh.stream_refresh,
    streaming_refresh.stream_snapshot_refresh,
    views.stream_contacts_dedup,
    views.stream_latest_odometer,
    views.stream_fetch_health,
    streaming_spend.stream_daily_spend,
)
JOBS = {job.__name__: job for job in _JOBS}
