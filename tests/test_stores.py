"""Tests for atomic, idempotent writes and the jobs that rely on them."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from countersign.errors import SchemaMismatchError, SetupError
from countersign.operators.manifest import load_manifest
from countersign.plans.history import upkeep
from countersign.plans.keys.repairs import export_resend_rows
from countersign.plans.scope.replica_filters import export_counted_target_rows
from countersign.plans.setup.audit_values import quarantine_bad_audit_values
from countersign.plans.timeline.days import backfill_daily_windows
from countersign.plans.timeline.ledger import DailyLedger
from countersign.sources.estate import Dataset
from countersign.sources.local import create_local_df
from countersign.sources.schemas import AUDIT_SCHEMA, BIGINT, TEXT, schema
from countersign.stores.append_once import ParquetLog
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable, VersionedTable, read_published
from tests.comparing import to_multiset, list_stored_files
from tests.estates import CHECKPOINT, DAY, make_audit_record

KEY_VALUE_SCHEMA = schema(key=TEXT, value=BIGINT)


def make_key_value_df(spark, **values: int):
    return create_local_df(
        spark, KEY_VALUE_SCHEMA, ({"key": k, "value": v} for k, v in values.items())
    )


def test_read_ignores_failed_and_uncommitted_writes(spark, work_dir):
    table = VersionedTable(spark, work_dir, KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    table.publish(make_key_value_df(spark, a=1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(4).selectExpr(
                "'b' AS key", "IF(id < 3, id, raise_error('no')) AS value"
            )
        )
    Path(table.publish(make_key_value_df(spark, c=3)).path, "_SUCCESS").unlink()
    assert to_multiset(table.read()) == {("a", 1): 1}
    table.publish(make_key_value_df(spark, d=4))
    assert to_multiset(table.read()) == {("d", 4): 1}


def test_publish_rejects_path_traversal_in_label(spark, work_dir):
    with pytest.raises(SetupError):
        VersionedTable(spark, work_dir, KEY_VALUE_SCHEMA).publish(
            make_key_value_df(spark), "../elsewhere"
        )


def test_upsert_keeps_latest_rows_and_compacts_versions(spark, work_dir):
    table = UpsertTable(spark, work_dir, KEY_VALUE_SCHEMA, ["key"], fold_every=2)
    expected = {}
    for changes in ({"a": 1, "b": 1}, {"b": 2}, {"c": 3}, {"a": 4}, {"a": 4}):
        table.upsert(make_key_value_df(spark, **changes))
        expected |= changes
        assert to_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_append_ignores_uncommitted_files_from_killed_job(spark, work_dir):
    log = ParquetLog(spark, work_dir, KEY_VALUE_SCHEMA, ["key"])
    # Simulate the files left by a job killed after task commit but before job commit.
    make_key_value_df(spark, a=1).write.parquet(
        f"{work_dir}/_temporary/0/task_202404010600_0001_m_000000"
    )
    log.append(make_key_value_df(spark, a=1, b=2))
    assert to_multiset(log.read()) == {("a", 1): 1, ("b", 2): 1}


def test_scratch_dir_requires_and_uses_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    scratch_dir = new_scratch_dir(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    )
    assert scratch_dir.startswith("hdfs:///shared/")
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        new_scratch_dir(make_cluster_session({}), "x")


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_audit_append_deduplicates_by_id_and_never_overwrites(
    spark, work_dir, set_conf, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)

    def append_batch(delivery_no: int, *records: dict):
        stored_df = upkeep.append_audit_batch(
            create_local_df(spark, AUDIT_SCHEMA, records), delivery_no, work_dir
        )
        return to_multiset(
            stored_df.select("delivery_no", "source_count", "target_count")
        )

    first = [
        make_audit_record(CHECKPOINT, *counts) for counts in ((9, None), (1, 2), (3, 2))
    ]
    assert append_batch(1, *first) == {(1, 3, 2): 1}
    second = [
        make_audit_record(CHECKPOINT, 7, 7),
        make_audit_record(CHECKPOINT + DAY, None, None),
    ]
    assert (
        append_batch(2, *second)
        == append_batch(3, *first, *second)
        == {(1, 3, 2): 1, (2, None, None): 1}
    )


@pytest.mark.parametrize(
    "columns",
    [
        ["* EXCEPT (remark)"],
        ["*", "1 AS extra"],
        ["* EXCEPT (file_count)", "0 AS file_count"],
    ],
)
def test_audit_append_rejects_schema_mismatch(spark, work_dir, columns):
    with pytest.raises(SchemaMismatchError):
        upkeep.append_audit_batch(
            create_local_df(spark, AUDIT_SCHEMA).selectExpr(*columns), 1, work_dir
        )
    assert not Path(work_dir).exists()


def test_regrade_stores_recomputed_statuses_and_quarantines_foreign_records(
    spark, estate, work_dir
):
    foreign = make_audit_record(CHECKPOINT, 1, 1, recon_id="LOAD_1")
    estate.add(
        "recon_audit",
        [
            make_audit_record(CHECKPOINT, 5, 3),
            make_audit_record(CHECKPOINT, 5, 2),
            foreign,
        ],
    )
    upkeep.regrade_audit_history(spark, estate.folder, work_dir)
    regraded_df = read_published(spark, f"{work_dir}/regraded_audit")
    assert regraded_df.schema == AUDIT_SCHEMA
    assert to_multiset(regraded_df.select("diff_count", "recon_status", "remark")) == {
        (2, "FAILED", None): 1
    }
    quarantined_df = read_published(spark, f"{work_dir}/foreign_audit_records")
    assert to_multiset(quarantined_df) == to_multiset(
        create_local_df(spark, AUDIT_SCHEMA, [foreign])
    )


def test_regrade_handles_nulls_duplicates_and_empty_log(
    spark, estate, work_dir, result
):
    assert result("regrade_audit_history") == set()
    earlier = CHECKPOINT - DAY
    later = CHECKPOINT + DAY
    records = [
        make_audit_record(earlier, None, 1, remark="no source"),
        *[make_audit_record(CHECKPOINT, 2, 2)] * 2,
        make_audit_record(
            later, 9, None, job_started_at=CHECKPOINT, remark="no target"
        ),
        make_audit_record(later, 4, 3),
        *(
            make_audit_record(later, count, count, job_started_at=None)
            for count in (5, 6)
        ),
        *[make_audit_record(later, 1, 1, recon_id=None)] * 2,
        make_audit_record(later, 1, 1, source_table=None),
    ]
    estate.add("recon_audit", records)
    assert result("regrade_audit_history", work_dir=work_dir) == {
        ("orders", earlier, 1, None, 1, None, "ERROR", "FAILED"),
        ("orders", CHECKPOINT, 3, 2, 2, 0, "SUCCESS", "PASSED"),
        ("orders", later, 1, 4, 3, 1, "SUCCESS", "FAILED"),
        ("orders", None, 1, 6, 6, 0, "SUCCESS", "PASSED"),
    }
    regraded_df = read_published(spark, f"{work_dir}/regraded_audit").select(
        "source_table", "source_count", "remark"
    )
    expected = [(None, "no source"), (2, None), (4, None), (6, None)]
    assert to_multiset(regraded_df) == {("orders", *record): 1 for record in expected}
    assert read_published(spark, f"{work_dir}/foreign_audit_records").count() == 3


def test_control_restore_preserves_other_columns_and_is_idempotent(
    spark, estate, work_dir
):
    control_record = {
        "task_name": "shop",
        "recon_datetime": CHECKPOINT,
        "source_db_type": "old",
    }
    estate.add("recon_projects", [{"task_name": "shop", "db_type": "MYSQL"}])
    estate.add("recon_control", [control_record])
    estate.add(
        "recon_audit",
        [make_audit_record(CHECKPOINT, 2, 1, checkpoint_value=CHECKPOINT - DAY)],
    )
    assert (
        upkeep.restore_control_from_audit(spark, estate.folder, work_dir).first().action
        == "UPDATED"
    )
    control_df = read_published(spark, f"{work_dir}/control")
    files_before = list_stored_files(work_dir)
    assert to_multiset(control_df) == {
        ("shop", CHECKPOINT - DAY, CHECKPOINT, "old", None): 1
    }
    assert (
        upkeep.restore_control_from_audit(spark, estate.folder, work_dir).first().action
        == "KEPT"
    )
    assert list_stored_files(work_dir) == files_before


def test_backfill_overwrites_only_requested_dates(spark, estate, work_dir):
    estate.project({"orders": "updated_at"})
    estate.source("orders", datetime(2024, 3, 2))
    backfill_daily_windows(spark, estate.folder, "2024-03-01", "2024-03-03", work_dir)
    estate.replica("orders", datetime(2024, 3, 2))
    daily_df = backfill_daily_windows(
        spark, estate.folder, "2024-03-02", "2024-03-02", work_dir
    )
    assert to_multiset(daily_df.selectExpr("day(window_date)", "diff_count")) == {
        (1, 1): 1,
        (2, 0): 1,
        (3, 0): 1,
    }


@pytest.mark.parametrize(
    "job, name, before, after",
    [
        (export_resend_rows, "resend_rows", 2, 1),
        (export_counted_target_rows, "counted_target_rows", 1, 3),
    ],
)
def test_export_is_partitioned_by_project_and_replaced_on_rerun(
    spark, estate, work_dir, job, name, before, after
):
    estate.project({"orders": "updated_at"})
    estate.source("orders", CHECKPOINT, CHECKPOINT, CHECKPOINT)
    estate.replica("orders", CHECKPOINT)
    assert job(spark, estate.folder, work_dir).count() == before
    estate.replica("orders", CHECKPOINT, CHECKPOINT)
    job(spark, estate.folder, work_dir)
    export_df = read_published(spark, f"{work_dir}/{name}")
    assert export_df.count() == after
    assert {Path(file).parent.name for file in export_df.inputFiles()} == {
        "project=shop"
    }


def test_quarantine_stores_full_rows(spark, estate, work_dir):
    estate.project({"orders": "updated_at"})
    estate.replica(
        "orders", CHECKPOINT, None, created_at=CHECKPOINT, dsn="N", payload="{}"
    )
    quarantine_bad_audit_values(spark, estate.folder, work_dir=work_dir)
    stored_df = read_published(spark, f"{work_dir}/bad_audit_values")
    assert to_multiset(
        stored_df.select(
            "reason", "row_id", "stored_schema", "created_at", "dsn", "payload"
        )
    ) == {("MISSING", 2, "copy", "2024-03-20 12:00:00", "N", "{}"): 1}


def test_ledger_merges_each_load_once(spark, estate, work_dir):
    estate.project({"orders": "updated_at"})
    estate.source("orders", CHECKPOINT, CHECKPOINT, None)
    estate.replica("orders", CHECKPOINT, payload="first")
    estate.replica("orders", CHECKPOINT, CHECKPOINT + DAY, payload="second")
    dataset = Dataset(spark, estate.folder)
    manifest = load_manifest(dataset)

    def merge_load(load_id: str) -> bool:
        ledger = DailyLedger(manifest, work_dir)
        return ledger.add_replica_load(
            load_id, lambda side: dataset.rows(side).filter(f"payload = '{load_id}'")
        )

    assert DailyLedger(manifest, work_dir).add_source_load("first", dataset.rows)
    assert [merge_load(load_id) for load_id in ("first", "second", "first")] == [
        True,
        True,
        False,
    ]
    assert to_multiset(
        DailyLedger(manifest, work_dir).read().drop("task_name", "table_name")
    ) == {
        (date(2024, 3, 20), 2, 2, 0, 2, "PASSED"): 1,
        (date(2024, 3, 21), 0, 1, -1, 1, "FAILED"): 1,
    }
