"""Tests for repairing a replica shared by two origins."""

from collections import Counter

import pytest

from countersign.defaults import RUN_TIME
from countersign.plans.keys import mending
from countersign.plans.keys.repairs import export_resend_rows, export_surplus_rows
from countersign.sources.schemas import Side
from tests.comparing import to_multiset
from tests.estates import CHECKPOINT, DAY, HOUR, MICROSECOND

OLD = CHECKPOINT - 2 * DAY
BEFORE = CHECKPOINT - DAY
AFTER = CHECKPOINT + DAY
# Key 1 is correct, 2 duplicated, 3 stale, 4 missing, 5 updated after the checkpoint, and 6 orphaned.
OWN_ROWS = [(1, BEFORE), (2, BEFORE), (2, BEFORE), (3, OLD), (5, OLD), (6, OLD)]
REPLICA_ROWS = Counter(
    [*(("N", *row) for row in OWN_ROWS), *(("S", key, OLD) for key in (3, 6))]
)


@pytest.fixture
def shared(estate):
    estate.project(
        {"orders": "updated_at"},
        enable_dsn="Y",
        dsn_condition="N",
        delete_column_name="op",
    )
    estate.project({"orders": "updated_at"}, name="unfiltered")
    estate.source("orders", BEFORE, BEFORE, BEFORE, BEFORE, AFTER)
    for origin, key, audit_time in REPLICA_ROWS.elements():
        estate.replica("orders", audit_time, row_id=key, dsn=origin, delete_marker="U")
    estate.replica("orders", OLD, row_id=4, dsn="N", delete_marker="D")
    return estate


def test_applying_both_exports_preserves_source_keys_and_other_origins(spark, shared):
    replica = REPLICA_ROWS.copy()
    for row in export_surplus_rows(spark, shared.folder).collect():
        replica[row.dsn, row.row_id, row.audit_time] -= row.surplus_rows
    for row in (
        export_resend_rows(spark, shared.folder).filter("task_name = 'shop'").collect()
    ):
        replica["N", row.row_id, row.audit_time] += 1
    repaired_rows = [("N", key, BEFORE) for key in (1, 2, 3, 4)]
    assert replica == Counter(
        [*repaired_rows, ("N", 5, OLD), ("S", 3, OLD), ("S", 6, OLD)]
    )


def test_repair_is_atomic_and_idempotent(spark, shared, work_dir, monkeypatch):
    shared.project({"orders": "updated_at"}, name="in_lake", target_type="HIVE")
    shared.lake("orders", BEFORE, f"{BEFORE}.000", "soon")
    edited_row_key = {
        "side": "LAKE",
        "schema_name": "lake_RAW",
        "table_name": "orders",
        "row_id": 1,
    }
    shared.add(
        "replica_edits", [{"edit_id": 1, "payload": "changed", **edited_row_key}]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(mending, "_report", lambda *_: 1 / 0)
        mending.repair_replicas(spark, shared.folder, work_dir=work_dir)
    assert mending.get_repaired_replicas(spark, work_dir) is None

    first_report = {
        ("shop", 5, 5, 4, 4, 6, 4, "PASSED"),
        ("in_lake", 3, 2, 3, 4, 2, 4, "PASSED"),
    }
    second_report = {
        (project, 0, 0, 0, 4, 4, 4, "PASSED") for project in ("shop", "in_lake")
    }
    for expected in (first_report, second_report):
        assert (
            set(
                to_multiset(
                    mending.repair_replicas(
                        spark, shared.folder, work_dir=work_dir
                    ).drop("table_name")
                )
            )
            == expected
        )
        repaired_df = mending.get_repaired_replicas(spark, work_dir).rows(Side.DATABASE)
        unchanged_rows = [("N", 1, "U"), ("N", 4, "D"), ("S", 3, "U"), ("S", 6, "U")]
        assert to_multiset(
            repaired_df.select("dsn", "row_id", "delete_marker", "loaded_at")
        ) == Counter(
            [
                *((*row, CHECKPOINT) for row in unchanged_rows),
                *(("N", key, "I", RUN_TIME) for key in (2, 3, 4, 5)),
            ]
        )


def test_matching_rows_counted_on_one_side_only_are_reported_but_not_repaired(
    estate, result
):
    estate.project({"exact": "updated_at"}, target_type="HIVE")
    estate.project(
        {"by_day": "updated_at"}, name="daily", db_type="TERADATA", target_type="HIVE"
    )
    for table, boundary_time in {
        "exact": CHECKPOINT + MICROSECOND,
        "by_day": CHECKPOINT + HOUR,
    }.items():
        estate.source(table, BEFORE, boundary_time, boundary_time)
        estate.lake(table, BEFORE, boundary_time)
    assert result("repair_replicas") == {
        ("exact", 0, 0, 0, 1, 2, 2, "FAILED"),
        ("by_day", 1, 0, 1, 3, 1, 1, "FAILED"),
    }


def test_repair_handles_nulls_duplicates_and_empty_tables(estate, result):
    estate.project(
        dict.fromkeys(["empty", "no_key", "no_time", "repeated"], "updated_at")
    )
    estate.source("no_key", BEFORE, BEFORE, row_id=None)
    estate.replica("no_key", BEFORE, row_id=None)
    estate.source("no_time", None, None, BEFORE)
    estate.replica("no_time", BEFORE, AFTER, None)
    estate.source("repeated", BEFORE, BEFORE, AFTER, row_id=1)
    estate.replica("repeated", BEFORE)
    assert result("repair_replicas") == {
        ("empty", 0, 0, 0, 0, 0, 0, "PASSED"),
        ("no_key", 1, 1, 2, 2, 1, 1, "FAILED"),
        ("no_time", 2, 2, 2, 1, 1, 1, "PASSED"),
        ("repeated", 1, 1, 3, 2, 1, 2, "PASSED"),
    }
