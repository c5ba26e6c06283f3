"""Tests for run state persistence, write ordering, failure recovery and idempotency."""

import shutil
from datetime import datetime
from pathlib import Path

import pytest

from countersign.defaults import RUN_TIME
from countersign.errors import SetupError
from countersign.functions.scopes import DateWindow
from countersign.operators.counts import StackedCounter
from countersign.plans.history.tables import latest_table_status
from countersign.plans.runs import scheduled
from countersign.sources.estate import Dataset
from countersign.sources.schemas import AUDIT_SCHEMA
from countersign.stores.append_once import ParquetLog
from countersign.stores.state import build_dataset_state_store
from countersign.streaming.alerts import stream_failure_alerts
from tests.comparing import to_multiset, list_stored_files
from tests.estates import CHECKPOINT, DAY, HOUR, make_audit_record

STEP = 4 * HOUR


@pytest.fixture
def shop(estate):
    """Create one project whose orders replica is missing a row and whose items replica is complete."""
    estate.project({"orders": "updated_at", "items": None})
    estate.source("orders", CHECKPOINT - DAY, CHECKPOINT, CHECKPOINT + HOUR, None)
    estate.replica("orders", CHECKPOINT - DAY)
    estate.both("items", None, None)
    return estate


def read_checkpoints(spark, estate, work_dir) -> dict[str, datetime]:
    control_df = build_dataset_state_store(
        Dataset(spark, estate.folder), work_dir
    ).control.read()
    return {row.task_name: row.last_upd_value for row in control_df.collect()}


def test_mismatch_is_recorded_and_checkpoint_still_advances(spark, shop, work_dir):
    audit_df = scheduled.reconcile_all_projects(spark, shop.folder, RUN_TIME, work_dir)
    assert audit_df.schema == AUDIT_SCHEMA
    assert set(
        to_multiset(
            audit_df.select(
                "recon_id", "diff_count", "recon_status", "checkpoint_value"
            )
        )
    ) == {
        ("RECON_shop_orders_20240401060000", 1, "FAILED", CHECKPOINT),
        ("RECON_shop_items_20240401060000", 0, "PASSED", CHECKPOINT),
    }
    snapshot_df = spark.read.parquet(f"{work_dir}/count_snapshots.parquet")
    assert set(
        to_multiset(snapshot_df.select("relation", "predicate", "row_count"))
    ) == {
        ("live.orders", "updated_at <= 2024-03-20 12:00:00", 2),
        ("copy.orders", "updated_at <= 2024-03-20 12:00:00", 1),
        ("live.items", "all rows", 2),
        ("copy.items", "all rows", 2),
    }
    assert read_checkpoints(spark, shop, work_dir) == {"shop": CHECKPOINT + STEP}


def test_checkpoints_advance_only_for_selected_projects_without_errors(
    spark, shop, work_dir, caplog
):
    shop.project(
        {"orders": "no_such_column", "items": None}, name="broken", db_type="POSTGRES"
    )
    shop.project({}, name="no_tables", frequency_mins=30)
    shop.project({"orders": None}, name="in_lake", target_type="HIVE")
    shop.project({"orders": None}, name="new", checkpoint=None)
    results_df = scheduled.reconcile_database_to_checkpoint(
        spark, shop.folder, RUN_TIME, work_dir
    )
    broken_df = results_df.filter("task_name = 'broken'").select(
        "table_name", "job_status"
    )
    assert set(to_multiset(broken_df)) == {("orders", "ERROR"), ("items", "SUCCESS")}
    assert "project broken: UNKNOWN_DB_TYPE" in caplog.text
    assert "project new: NO_CHECKPOINT" in caplog.text
    assert read_checkpoints(spark, shop, work_dir) == {
        "shop": CHECKPOINT + STEP,
        "broken": CHECKPOINT,
        "no_tables": CHECKPOINT + HOUR / 2,
        "in_lake": CHECKPOINT,
        "new": None,
    }


def test_run_resumes_after_partial_audit_write_without_recounting(
    spark, shop, work_dir, monkeypatch
):
    original_append = ParquetLog.append

    def fail_after_partial_write(table, df):
        if table.schema != AUDIT_SCHEMA:
            return original_append(table, df)
        original_append(table, df.filter("source_table = 'items'"))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetLog, "append", fail_after_partial_write)
        scheduled.reconcile_all_projects(spark, shop.folder, RUN_TIME, work_dir)
    assert read_checkpoints(spark, shop, work_dir) == {"shop": CHECKPOINT}

    monkeypatch.setattr(
        StackedCounter, "count", lambda *_: pytest.fail("counted again")
    )
    audit_df = scheduled.reconcile_all_projects(spark, shop.folder, RUN_TIME, work_dir)
    assert to_multiset(audit_df.select("source_table", "diff_count")) == {
        ("orders", 1): 1,
        ("items", 0): 1,
    }
    assert read_checkpoints(spark, shop, work_dir) == {"shop": CHECKPOINT + STEP}


def test_resubmitting_completed_run_after_later_runs_is_noop(spark, shop, work_dir):
    runs_df = scheduled.reconcile_successive_runs(
        spark, shop.folder, [RUN_TIME, RUN_TIME + STEP], work_dir
    )
    orders_df = runs_df.filter("table_name = 'orders'").select(
        "run_no", "checkpoint_value", "source_count"
    )
    assert set(to_multiset(orders_df)) == {
        (1, CHECKPOINT, 2),
        (2, CHECKPOINT + STEP, 3),
    }
    files_before = list_stored_files(work_dir)
    scheduled.reconcile_all_projects(spark, shop.folder, RUN_TIME, work_dir)
    assert list_stored_files(work_dir) == files_before
    assert Dataset(spark, work_dir).table("recon_audit").count() == 4


def test_state_can_be_stored_in_dataset_with_single_file_audit_log(
    spark, shop, tmp_path
):
    shop.add(
        "recon_audit",
        [make_audit_record(RUN_TIME - days * DAY, 1, 0) for days in (1, 2)],
    )
    folder = str(
        shutil.copytree(
            shop.folder,
            tmp_path / "copy",
            ignore=shutil.ignore_patterns("recon_audit*"),
        )
    )
    shutil.copy(
        max(Path(shop.folder, "recon_audit.parquet").iterdir()),
        f"{folder}/recon_audit.parquet",
    )
    scheduled.reconcile_all_projects(spark, folder, RUN_TIME, folder)
    assert Dataset(spark, folder).table("recon_audit").count() == 4
    assert to_multiset(stream_failure_alerts(spark, folder)) == {
        ("shop", "orders", RUN_TIME, "RAISED", 3): 1
    }


def test_run_never_reuses_counts_from_different_run_with_same_run_time(
    spark, shop, work_dir
):
    shop.add("recon_audit", [make_audit_record(RUN_TIME - DAY, 1, 0)])
    common_kwargs = {"run_time": RUN_TIME, "work_dir": work_dir}
    scheduled.reconcile_date_window(spark, shop.folder, **common_kwargs)
    files_before = list_stored_files(work_dir)
    for job, options in [
        (scheduled.reconcile_all_projects, {}),
        (scheduled.write_count_snapshot, {}),
        (scheduled.recheck_failed_tables, {}),
        (scheduled.reconcile_date_window, {"upper": "2024-03-21"}),
    ]:
        with pytest.raises(SetupError, match="window 2024-02-01 to 2024-03-01"):
            job(spark, shop.folder, **common_kwargs, **options)
        with pytest.raises(SetupError, match="needs a run_time"):
            job(spark, shop.folder, work_dir=work_dir)
    assert (
        scheduled.reconcile_date_window(spark, shop.folder, **common_kwargs).count()
        == 2
    )
    assert list_stored_files(work_dir) == files_before


def test_recheck_appends_audit_records_without_advancing_checkpoints(
    spark, shop, work_dir
):
    shop.add(
        "recon_audit",
        [make_audit_record(RUN_TIME - DAY, 1, 0, checkpoint_value=CHECKPOINT - HOUR)],
    )
    outcomes_df = scheduled.recheck_failed_tables(
        spark, shop.folder, RUN_TIME, work_dir
    )
    assert set(to_multiset(outcomes_df.select("table_name", "outcome"))) == {
        ("orders", "HEALED")
    }
    assert Dataset(spark, work_dir).table("recon_audit").count() == 1
    assert not Path(work_dir, "control").exists()
