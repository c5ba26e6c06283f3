"""Dataset-wide runs that reconcile multiple projects with a single scan of each side."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import STEP_MINS, resolve_start_time
from countersign.functions.expressions import is_in
from countersign.functions.scopes import DateWindow
from countersign.functions.verdicts import RESULT_COLUMNS
from countersign.operators.counts import StackedCounter
from countersign.operators.history import latest_checks
from countersign.operators.manifest import TABLE_KEY, Manifest
from countersign.operators.resolve import (
    DATABASE_TARGETS,
    LAKE_TARGET,
    normalize_project_settings,
    resolve_tables,
)
from countersign.plans.runs.run import Run, reconcile_to_checkpoint, reconcile_window
from countersign.sources.estate import Dataset
from countersign.sources.schemas import AUDIT_SCHEMA
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.state import FileStateStore, build_dataset_state_store


def build_estate_run(
    dataset: Dataset, run_time: datetime | None, work_dir: str | None
) -> Run:
    """Build a run that counts the dataset's stacked rows and stores its state in ``work_dir``."""
    return Run(
        StackedCounter(dataset),
        build_dataset_state_store(dataset, work_dir),
        resolve_start_time(run_time, work_dir),
    )


def reconcile_all_projects(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled reconciliation for every project with a checkpoint and return the audit records.

    Counts, audit records and checkpoints are written in that order. An unreadable table gets an ERROR
    record and blocks its project's checkpoint from advancing; the other tables are still checked.
    """
    return _reconcile(Dataset(spark, data_dir), run_time, work_dir, "true").select(
        AUDIT_SCHEMA.names
    )


def reconcile_database_to_checkpoint(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Reconcile the projects with a single database target and advance their checkpoints.

    Returns one result per configured table, including the project's stored checkpoint after the run.
    """
    project_filter = is_in("target_type", DATABASE_TARGETS)
    return _reconcile(
        Dataset(spark, data_dir), run_time, work_dir, project_filter
    ).select(
        *TABLE_KEY,
        "target_table",
        "checkpoint_value",
        *RESULT_COLUMNS,
        "next_checkpoint",
    )


def reconcile_lake_to_checkpoint(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Reconcile each data lake project against its own raw zone and advance its checkpoint.

    There is no fallback to the other zone. Table name prefixes, suffixes and replica filters do not apply.
    """
    project_filter = f"target_type = '{LAKE_TARGET}'"
    return _reconcile(
        Dataset(spark, data_dir), run_time, work_dir, project_filter
    ).select(
        *TABLE_KEY,
        "target_schema",
        "target_table",
        "checkpoint_value",
        *RESULT_COLUMNS,
        "next_checkpoint",
    )


def reconcile_mixed_targets(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Reconcile the projects with multiple target systems and advance their checkpoints.

    Each table's route determines its target name, filters and cutoff rule. The default route is the lake.
    """
    target_columns = ("route", "target_schema", "target_table")
    project_filter = "contains(target_type, ',')"
    return _reconcile(
        Dataset(spark, data_dir), run_time, work_dir, project_filter
    ).select(
        *TABLE_KEY,
        *target_columns,
        "checkpoint_value",
        *RESULT_COLUMNS,
        "next_checkpoint",
    )


def reconcile_date_window(
    spark: SparkSession,
    data_dir: str,
    lower: str = "2024-02-01",
    upper: str = "2024-03-01",
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Reconcile every configured table from midnight on ``lower`` to midnight on ``upper``, inclusive.

    Intended for investigating a past period, so checkpoints are not advanced. Audit records use the
    window start as their checkpoint, and tables without an audit column are counted in full.
    """
    window = DateWindow.parse(lower, upper)
    dataset = Dataset(spark, data_dir)
    state_store = FileStateStore(spark, work_dir or new_scratch_dir(spark, "state"))
    run = Run(
        StackedCounter(dataset), state_store, resolve_start_time(run_time, work_dir)
    )
    results = reconcile_window(dataset.settings(), run, window)
    return results.select(*TABLE_KEY, "checkpoint_value", *RESULT_COLUMNS)


def reconcile_successive_runs(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = (),
    work_dir: str | None = None,
) -> DataFrame:
    """Execute scheduled runs in sequence, each starting from the checkpoints stored by the previous one.

    Each is a full run with its own audit records. If only the results are needed, ``reconcile_catch_up``
    computes them in one scan. A trial without ``run_times`` defaults to three runs, one step apart.
    """
    run_times = run_times or [
        resolve_start_time(None, work_dir) + timedelta(minutes=n * STEP_MINS)
        for n in range(3)
    ]
    dataset = Dataset(spark, data_dir)
    settings = dataset.settings()
    state_store = build_dataset_state_store(dataset, work_dir)
    results = [
        reconcile_to_checkpoint(
            settings, Run(StackedCounter(dataset), state_store, run_time)
        ).selectExpr(
            f"{run_no} AS run_no", *TABLE_KEY, "checkpoint_value", *RESULT_COLUMNS
        )
        for run_no, run_time in enumerate(run_times, start=1)
    ]
    return reduce(DataFrame.unionByName, results)


def write_count_snapshot(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Write each side's count at the checkpoint for auditing, along with the relation and filter used.

    This is the first step of a run. It is idempotent for a given ``run_time``.
    """
    dataset = Dataset(spark, data_dir)
    settings = dataset.settings()
    run = build_estate_run(dataset, run_time, work_dir)
    manifest = Manifest.pin(
        resolve_tables(run.checkpointed_projects(settings), settings)
    )
    return run.count(manifest).drop("run_kind", "error", "checkpoint_value")


def recheck_failed_tables(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Recount tables whose latest check failed, at that check's checkpoint, to see which have recovered.

    Falls back to the project's checkpoint if the check recorded none. Checkpoints are not advanced.
    """
    dataset = Dataset(spark, data_dir)
    settings = dataset.settings()
    run = replace(build_estate_run(dataset, run_time, work_dir), kind="recheck")
    failures = (
        latest_checks(dataset.table("recon_audit"))
        .filter("failed")
        .selectExpr(
            *TABLE_KEY,
            "job_started_at AS failed_at",
            "checkpoint_value AS failed_value",
        )
    )
    manifest = Manifest.pin(
        resolve_tables(normalize_project_settings(settings.recon_projects), settings)
        .join(failures, TABLE_KEY)
        .join(
            run.state.control.read().select("task_name", "last_upd_value"),
            "task_name",
            "left",
        )
        .selectExpr("*", "coalesce(failed_value, last_upd_value) AS checkpoint_value")
        .filter("checkpoint_value IS NOT NULL")
    )
    return (
        run.check(manifest)
        .join(manifest.tables.select(*TABLE_KEY, "failed_at"), TABLE_KEY)
        .selectExpr(
            *TABLE_KEY,
            "failed_at",
            "checkpoint_value",
            "source_count",
            "target_count",
            "diff_count",
            """CASE
                WHEN diff_count IS NULL THEN 'ERROR'
                WHEN diff_count = 0 THEN 'HEALED'
                ELSE 'STILL_FAILED'
            END AS outcome""",
        )
    )


def _reconcile(
    dataset: Dataset,
    run_time: datetime | None,
    work_dir: str | None,
    project_filter: str,
) -> DataFrame:
    run = build_estate_run(dataset, run_time, work_dir)
    return reconcile_to_checkpoint(dataset.settings(), run, project_filter)
