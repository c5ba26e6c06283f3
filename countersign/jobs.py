"""Registry of the estate jobs exposed by the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from countersign.plans.estimates import keys, quantiles
from countersign.plans.history import projects, tables, upkeep
from countersign.plans.keys import contents, mending, mismatches, repairs
from countersign.plans.models import failures, volumes
from countersign.plans.runs import checkpoints, scheduled, summary
from countersign.plans.scope import cutoffs, other_scopes, replica_filters
from countersign.plans.separate import stacking
from countersign.plans.setup import audit_values, catalog, settings
from countersign.plans.timeline import days, divergence, steps
from countersign.streaming import alerts, feeds, lateness, verdicts

_JOBS = (
    scheduled.reconcile_all_projects,
    scheduled.reconcile_database_to_checkpoint,
    scheduled.reconcile_lake_to_checkpoint,
    scheduled.reconcile_mixed_targets,
    scheduled.reconcile_date_window,
    scheduled.reconcile_successive_runs,
    scheduled.write_count_snapshot,
    scheduled.recheck_failed_tables,
    checkpoints.advance_checkpoints,
    checkpoints.advance_until_mismatch,
    checkpoints.checkpoint_backlog,
    summary.run_summary_rollup,
    settings.load_table_lists,
    settings.resolve_manifest,
    settings.validate_project_setup,
    catalog.unlisted_tables,
    catalog.compare_lake_zones,
    audit_values.audit_column_fitness,
    audit_values.quarantine_bad_audit_values,
    cutoffs.compare_cutoff_rules,
    cutoffs.lake_cutoff_false_alarms,
    other_scopes.reconcile_full_load,
    other_scopes.reconcile_by_audit_expression,
    other_scopes.reconcile_by_origin,
    replica_filters.target_filter_funnel,
    replica_filters.export_counted_target_rows,
    steps.reconcile_catch_up,
    steps.verdicts_by_settle_delay,
    days.backfill_daily_windows,
    days.mismatch_periods,
    divergence.first_divergence,
    divergence.bisect_mismatch_windows,
    divergence.replica_freshness,
    mismatches.row_key_mismatches,
    mismatches.explain_count_difference,
    contents.reconcile_checksums,
    contents.detect_clock_shifts,
    repairs.export_resend_rows,
    repairs.export_surplus_rows,
    mending.repair_replicas,
    stacking.stack_separate_tables,
    upkeep.regrade_audit_history,
    upkeep.restore_control_from_audit,
    tables.latest_table_status,
    tables.failure_episodes,
    tables.shrinking_source_counts,
    projects.monthly_pass_rates,
    projects.checkpoint_history_faults,
    projects.incomplete_runs,
    keys.approx_distinct_keys,
    keys.sampled_loss_estimate,
    quantiles.approx_replication_lag,
    quantiles.plan_balanced_windows,
    volumes.forecast_daily_volume,
    volumes.flag_unusual_volumes,
    failures.predict_check_failure,
    verdicts.stream_checkpoint_verdicts,
    verdicts.stream_interval_verdicts,
    verdicts.stream_closed_intervals,
    lateness.stream_late_target_rows,
    lateness.stream_overdue_rows,
    feeds.stream_redelivery_counts,
    feeds.stream_load_stalls,
    alerts.stream_failure_alerts,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _JOBS}
