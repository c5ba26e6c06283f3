"""Tests for streaming jobs, covering restarts and late-arriving files."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from countersign import session
from countersign.defaults import RUN_TIME
from countersign.plain_sql import load_statements
from countersign.sources.estate import Dataset, StreamingDataset
from countersign.stores.versioned import UpsertTable
from countersign.streaming import alerts, feeds, lateness, verdicts
from tests.comparing import assert_matches_sql, to_multiset
from tests.estates import CHECKPOINT, DAY, HOUR, MICROSECOND, make_audit_record


@pytest.fixture
def shop(estate):
    estate.project({"orders": "updated_at"})
    return estate


def test_batch_that_fails_after_write_is_not_double_counted(
    spark, shop, work_dir, monkeypatch
):
    def run_stream():
        intervals_df = verdicts.stream_interval_verdicts(spark, shop.folder, work_dir)
        return to_multiset(
            intervals_df.select("interval_end", "source_count", "target_count")
        )

    original_upsert = UpsertTable.upsert

    def write_and_fail(table, changes):
        original_upsert(table, changes)
        raise OSError("stopped before the batch was committed")

    shop.source("orders", CHECKPOINT, CHECKPOINT + MICROSECOND)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", write_and_fail)
        run_stream()
    shop.replica("orders", CHECKPOINT)
    assert run_stream() == {(CHECKPOINT, 1, 1): 1, (CHECKPOINT + 4 * HOUR, 1, 0): 1}


def test_status_table_keeps_initial_config_across_restarts(spark, estate, work_dir):
    def run_stream():
        status_df = verdicts.stream_checkpoint_verdicts(spark, estate.folder, work_dir)
        return to_multiset(
            status_df.select("table_name", "source_count", "recon_status")
        )

    estate.project({"orders": "updated_at", "idle": None})
    estate.source("orders", CHECKPOINT, CHECKPOINT + HOUR)
    assert run_stream() == {("orders", 1, "FAILED"): 1, ("idle", 0, "PASSED"): 1}
    estate.project({"orders": None}, name="added_later")
    estate.replica("orders", CHECKPOINT)
    assert run_stream() == {("orders", 1, "PASSED"): 1, ("idle", 0, "PASSED"): 1}


def test_stream_without_configured_tables_returns_empty_result(spark, estate):
    estate.both("orders", CHECKPOINT)
    assert verdicts.stream_checkpoint_verdicts(spark, estate.folder).isEmpty()


def test_lagging_side_keeps_intervals_open_and_closed_intervals_are_final(
    spark, shop, work_dir
):
    def collect_counts(closed_df):
        return to_multiset(
            closed_df.select("interval_end", "source_count", "target_count")
        )

    monitor_args = (
        Dataset(spark, shop.folder),
        StreamingDataset(spark, shop.folder),
        work_dir,
    )
    shop.source("orders", CHECKPOINT, CHECKPOINT + DAY, datetime(9000, 1, 1))
    shop.replica("orders", CHECKPOINT, datetime(9000, 1, 1))
    monitor = verdicts.build_closed_interval_monitor(*monitor_args)
    (query,) = monitor.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert monitor.result().isEmpty()
        shop.replica("orders", CHECKPOINT - HOUR, CHECKPOINT + DAY)
        query.processAllAvailable()
        assert collect_counts(monitor.result()) == {(CHECKPOINT, 1, 2): 1}
        assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    finally:
        query.stop()
    shop.both("orders", CHECKPOINT, CHECKPOINT + 2 * DAY)
    restarted_monitor = verdicts.build_closed_interval_monitor(*monitor_args)
    assert collect_counts(restarted_monitor.catch_up()) == {
        (CHECKPOINT, 1, 2): 1,
        (CHECKPOINT + DAY, 1, 1): 1,
    }


def test_intervals_close_when_source_and_target_loads_alternate_across_restarts(
    spark, shop, work_dir
):
    def run_stream(stream_dir):
        closed_df = verdicts.stream_closed_intervals(
            spark, shop.folder, work_dir=stream_dir
        )
        return to_multiset(
            closed_df.select("interval_end", "source_count", "target_count")
        )

    first_interval = {(CHECKPOINT, 1, 1): 1}
    second_interval = {(CHECKPOINT + DAY, 1, 2): 1}
    shop.source("orders", CHECKPOINT, CHECKPOINT + DAY)
    assert run_stream(work_dir) == {}
    shop.replica("orders", CHECKPOINT, CHECKPOINT + DAY)
    assert run_stream(work_dir) == first_interval
    shop.source("orders", CHECKPOINT + 2 * DAY)
    assert run_stream(work_dir) == first_interval
    shop.replica("orders", CHECKPOINT + DAY, CHECKPOINT + 3 * DAY)
    assert run_stream(work_dir) == run_stream(None) == first_interval | second_interval


def test_late_rows_are_written_to_side_output_once(spark, shop, work_dir):
    shop.replica(
        "orders", CHECKPOINT, loaded_at=CHECKPOINT + HOUR, payload="just in time"
    )
    shop.replica(
        "orders", CHECKPOINT, loaded_at=CHECKPOINT + HOUR + MICROSECOND, payload="late"
    )
    lateness.stream_late_target_rows(spark, shop.folder, work_dir)
    shop.replica(
        "orders", CHECKPOINT - HOUR, loaded_at=CHECKPOINT + DAY, payload="later"
    )
    intervals_df = lateness.stream_late_target_rows(spark, shop.folder, work_dir)
    assert to_multiset(intervals_df) == {
        ("shop", "orders", CHECKPOINT, 2, 1, CHECKPOINT + DAY): 1
    }
    assert to_multiset(
        spark.read.parquet(f"{work_dir}/late_rows").select("payload")
    ) == {("late",): 1, ("later",): 1}


def test_target_rows_match_source_changes_in_any_arrival_order(spark, shop, work_dir):
    def run_stream():
        overdue_df = lateness.stream_overdue_rows(spark, shop.folder, work_dir=work_dir)
        return to_multiset(overdue_df.select("row_id", "delivery"))

    shop.source("orders", CHECKPOINT, CHECKPOINT)
    shop.replica("orders", CHECKPOINT, row_id=3)
    assert run_stream() == {(1, "NEVER"): 1, (2, "NEVER"): 1}
    shop.source("orders", CHECKPOINT, row_id=3)
    shop.replica("orders", CHECKPOINT, row_id=1, loaded_at=CHECKPOINT + DAY)
    shop.replica(
        "orders", CHECKPOINT, row_id=2, loaded_at=CHECKPOINT + DAY + MICROSECOND
    )
    assert run_stream() == {(2, "LATE"): 1}


def test_duplicates_are_detected_across_restarts(spark, estate, work_dir):
    estate.replica("orders", CHECKPOINT, None)
    feeds.stream_redelivery_counts(spark, estate.folder, work_dir)
    estate.replica(
        "orders", CHECKPOINT + HOUR, None, loaded_at=RUN_TIME, payload="other"
    )
    counts_df = feeds.stream_redelivery_counts(spark, estate.folder, work_dir)
    assert to_multiset(counts_df) == {("DATABASE", "copy", "orders", 4, 3, 1): 1}
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_file_clears_stall_and_future_dated_loads_are_deferred(
    spark, estate, work_dir
):
    def run_stream(now):
        stalls_df = feeds.stream_load_stalls(spark, estate.folder, now, work_dir)
        return to_multiset(stalls_df.select("silent_from", "burst_rows", "resumed_at"))

    for days in (0, 2, 2.25):
        estate.replica("orders", None, loaded_at=CHECKPOINT + days * DAY)
    assert run_stream(CHECKPOINT + 2 * DAY) == {
        (CHECKPOINT, 1, CHECKPOINT + 2 * DAY): 1
    }
    estate.replica("orders", None, loaded_at=CHECKPOINT + DAY)
    assert run_stream(RUN_TIME) == {(CHECKPOINT + 2.25 * DAY, 4, None): 1}


def test_monitors_default_to_current_time(spark, shop, work_dir):
    far_future = datetime(9000, 1, 1)
    stream = StreamingDataset(spark, shop.folder)
    shop.source("orders", CHECKPOINT, far_future)
    shop.replica("orders", None)
    shop.replica("orders", None, loaded_at=far_future)
    stalls = feeds.build_load_stall_monitor(stream, f"{work_dir}/stalls").catch_up()
    assert to_multiset(stalls.select("silent_from", "resumed_at")) == {
        (CHECKPOINT, None): 1
    }
    overdue = lateness.build_overdue_row_monitor(
        Dataset(spark, shop.folder), stream, f"{work_dir}/overdue"
    ).catch_up()
    assert to_multiset(overdue.select("audit_time")) == {(CHECKPOINT,): 1}


def test_late_audit_record_corrects_alerts(spark, estate, work_dir):
    def run_stream():
        alerts_df = alerts.stream_failure_alerts(spark, estate.folder, work_dir)
        return to_multiset(
            alerts_df.selectExpr(
                "table_name", "day(job_started_at)", "alert", "failed_checks"
            )
        )

    for table in ("orders", "items"):
        records = (
            make_audit_record(datetime(2024, 1, day), 1, int(day == 6), table=table)
            for day in range(1, 7)
        )
        estate.add("recon_audit", records)
    items_alerts = {("items", 3, "RAISED", 3): 1, ("items", 6, "CLEARED", 5): 1}
    assert run_stream() == items_alerts | {
        ("orders", 3, "RAISED", 3): 1,
        ("orders", 6, "CLEARED", 5): 1,
    }
    estate.add("recon_audit", [make_audit_record(datetime(2024, 1, 2), 1, 1)])
    assert run_stream() == items_alerts | {
        ("orders", 5, "RAISED", 3): 1,
        ("orders", 6, "CLEARED", 3): 1,
    }


def test_failure_streak_spans_months_without_rereading_older_partitions(
    spark, estate, work_dir
):
    records = [
        make_audit_record(datetime(2024, month, 1), 1, int(month < 3))
        for month in range(1, 6)
    ]
    estate.add("recon_audit", records[:4])
    assert alerts.stream_failure_alerts(spark, estate.folder, work_dir).isEmpty()
    # Corrupt the January partition so that any batch reading it would fail.
    [january_file] = Path(work_dir).glob("checks/*/month=2024-01-01/*.parquet")
    january_file.write_bytes(b"not parquet")
    estate.add("recon_audit", records[4:])
    alerts_df = alerts.stream_failure_alerts(spark, estate.folder, work_dir)
    assert to_multiset(alerts_df) == {
        ("shop", "orders", datetime(2024, 5, 1), "RAISED", 3): 1
    }


def test_state_partitions_scale_with_audit_log_size_and_stream_resumes(
    spark, estate, work_dir, monkeypatch
):
    def run_stream():
        alerts_df = alerts.stream_failure_alerts(spark, estate.folder, work_dir)
        return to_multiset(alerts_df.select("job_started_at", "alert", "failed_checks"))

    monkeypatch.setattr(session, "SORTED_ROWS_PER_TASK", 20)
    original_conf = spark.conf.getAll
    records = [
        make_audit_record(CHECKPOINT + n * HOUR, 1, int(not 116 <= n < 120))
        for n in range(121)
    ]
    estate.add("recon_audit", records[:120])
    raised_alert = {(CHECKPOINT + 118 * HOUR, "RAISED", 3): 1}
    assert run_stream() == raised_alert
    partitions_df = (
        spark.read.format("state-metadata")
        .load(f"{work_dir}/progress")
        .select("numPartitions")
    )
    assert to_multiset(partitions_df) == {(6,): 1}
    assert spark.conf.getAll == original_conf
    estate.add("recon_audit", records[120:])
    assert run_stream() == raised_alert | {(CHECKPOINT + 120 * HOUR, "CLEARED", 4): 1}


def test_alert_stream_handles_missing_audit_log(spark, tmp_path, work_dir):
    assert alerts.stream_failure_alerts(spark, str(tmp_path), work_dir).isEmpty()


@pytest.mark.parametrize(
    "job, monitor",
    [
        ("stream_checkpoint_verdicts", verdicts.checkpoint_verdict_monitor),
        (
            "stream_overdue_rows",
            lambda *args: lateness.build_overdue_row_monitor(*args, RUN_TIME),
        ),
        (
            "stream_failure_alerts",
            lambda _, *args: alerts.build_failure_alert_monitor(*args),
        ),
    ],
)
def test_one_file_per_batch_matches_reference_sql(
    spark, awkward_estate, work_dir, job, monitor
):
    stream = StreamingDataset(spark, awkward_estate, files_per_batch=1)
    result_df = monitor(Dataset(spark, awkward_estate), stream, work_dir).catch_up()
    assert_matches_sql(result_df, load_statements()[job], awkward_estate)
