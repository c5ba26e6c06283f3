"""Job tests on small datasets with handwritten expected rows."""

from datetime import date, datetime, timedelta

import pytest
from tests.estates import CHECKPOINT, DAY, HOUR, make_audit_record

SECOND, STEP = timedelta(seconds=1), 4 * HOUR
BEFORE, JUST_AFTER, SAME_DAY, NEXT_DAY = (
    CHECKPOINT + offset for offset in (-DAY, SECOND / 2, HOUR, DAY)
)
TIMES = (BEFORE, CHECKPOINT, JUST_AFTER, SAME_DAY, NEXT_DAY, None)
# Synthetic strings that are not valid timestamps in the expected format.
MALFORMED_TIMESTAMPS = ("", "2024-03-01", "2024-02-30 10:00:00", "2024-03-01T10:00:00")


def test_lake_reconciliation_reads_configured_zone_at_second_precision(estate, result):
    ignored_settings = {
        "tbl_nm_prefix": "x_",
        "enable_dsn": "Y",
        "delete_column_name": "op",
    }
    estate.project({"orders": "updated_at"}, target_type="hive", **ignored_settings)
    estate.project(
        {"orders": "updated_at", "items": None},
        "second",
        target_type="HIVE",
        db_name_att="N",
    )
    estate.catalog("LAKE", "lake_RAW_ATT", "orders")
    estate.source("orders", *TIMES)
    estate.lake("orders", *TIMES, *MALFORMED_TIMESTAMPS)
    estate.lake("orders", BEFORE, BEFORE, zone="lake_RAW_ATT")
    assert result("reconcile_lake_to_checkpoint") == {
        (
            "orders",
            "lake_RAW",
            "orders",
            CHECKPOINT,
            2,
            3,
            -1,
            "SUCCESS",
            "FAILED",
            CHECKPOINT + STEP,
        ),
        (
            "orders",
            "lake_RAW_ATT",
            "orders",
            CHECKPOINT,
            2,
            2,
            0,
            "SUCCESS",
            "PASSED",
            CHECKPOINT,
        ),
        (
            "items",
            "lake_RAW_ATT",
            "items",
            CHECKPOINT,
            0,
            None,
            None,
            "ERROR",
            "FAILED",
            CHECKPOINT,
        ),
    }
    assert result("compare_lake_zones") == {
        ("lake", "orders", 10, 2, "DIFFERENT"),
        ("lake", "items", 0, None, "ONLY_FIRST"),
    }
    assert result("unlisted_tables") == {
        ("DATABASE", "copy", "orders", 0, None),
        ("DATABASE", "copy", "items", 0, None),
        ("LAKE", "lake_RAW", "items", 0, None),
    }


def test_teradata_counts_whole_days_in_database_but_not_in_lake(estate, result):
    tables = dict.fromkeys(["orders", "items"], "updated_at")
    estate.project(
        tables, db_type="TERADATA", target_type="AZURE_SQLDB,HIVE", tbl_nm_suffix="_r"
    )
    route = {
        "task_name": "shop",
        "line_no": 1,
        "table_name": "orders",
        "target_system": "azure_sqldb",
    }
    estate.add("route_map", [route])
    estate.catalog("DATABASE", "copy", "orders_r")
    for table in tables:
        estate.source(table, *TIMES)
    estate.replica("orders_r", *TIMES)
    estate.lake("items", *TIMES)
    assert result("reconcile_mixed_targets") == {
        (
            "orders",
            "SQLSERVER",
            "copy",
            "orders_r",
            CHECKPOINT,
            4,
            4,
            0,
            "SUCCESS",
            "PASSED",
            CHECKPOINT + STEP,
        ),
        (
            "items",
            "HIVE",
            "lake_RAW",
            "items",
            CHECKPOINT,
            4,
            3,
            1,
            "SUCCESS",
            "FAILED",
            CHECKPOINT + STEP,
        ),
    }
    assert result("lake_cutoff_false_alarms") == {("items", 4, 3, 4, "FALSE_ALARM")}
    route_metrics = [
        ("SQLSERVER", 1, 0, 1, 0, 0, 0, 1.0),
        ("HIVE", 1, 0, 0, 1, 1, 0, 0.0),
    ]
    assert result("run_summary_rollup") == {
        *(
            (level, *metrics)
            for level in ("PROJECT_ROUTE", "ROUTE")
            for metrics in route_metrics
        ),
        *((level, "", 2, 0, 1, 1, 1, 0, 0.5) for level in ("PROJECT", "TOTAL")),
    }


def test_history_reports_with_source_purge_and_stalled_checkpoints(estate, result):
    starts = [
        datetime(2024, *month_day)
        for month_day in ((1, 10), (1, 20), (2, 10), (2, 20), (4, 10))
    ]
    checkpoints = [BEFORE, BEFORE, None, CHECKPOINT, BEFORE]
    counts = [(9, 9), (7, 7), (None, 7), (4, 7), (1, 1)]
    for start, checkpoint, count_pair in zip(starts, checkpoints, counts, strict=True):
        estate.add(
            "recon_audit",
            [make_audit_record(start, *count_pair, checkpoint_value=checkpoint)] * 2,
        )
    estate.add(
        "recon_audit",
        (make_audit_record(start, 1, 0, table="items") for start in starts[2:4]),
    )
    assert result("monthly_pass_rates") == {
        (date(2024, 1, 1), 2, 2, 2, 0, 1.0, None, None),
        (date(2024, 2, 1), 2, 4, 0, 1, 0.0, 1.0, "items"),
        (date(2024, 4, 1), 1, 1, 1, 0, 1.0, None, None),
    }
    assert result("checkpoint_history_faults") == {
        (starts[1], BEFORE, BEFORE, "HELD"),
        (starts[2], None, BEFORE, "MISSING"),
        (starts[4], BEFORE, CHECKPOINT, "REWOUND"),
    }
    assert result("shrinking_source_counts") == {
        ("orders", starts[1], starts[0], 2, 2, True),
        ("orders", starts[3], starts[1], 3, 0, False),
    }
