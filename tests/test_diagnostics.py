"""Tests for the diagnostic jobs, using cases small enough to verify by hand."""

from datetime import date, datetime

import pytest

from countersign.errors import SetupError
from tests.estates import CHECKPOINT, DAY, HOUR, make_audit_record

BEFORE, AFTER = CHECKPOINT - DAY, CHECKPOINT + DAY


def test_explains_count_difference_by_cause_and_exports_repair_rows(estate, result):
    estate.project({"orders": "updated_at"}, delete_column_name="op")
    estate.source("orders", BEFORE, BEFORE, BEFORE, BEFORE, AFTER)
    replica_rows = [
        (1, AFTER, "U"),
        (2, BEFORE, "D"),
        (4, BEFORE, "I"),
        (4, BEFORE, "I"),
        (5, BEFORE, "I"),
    ]
    for row_id, timestamp, marker in [*replica_rows, (6, BEFORE, "I")]:
        estate.replica("orders", timestamp, row_id=row_id, delete_marker=marker)

    assert result("explain_count_difference") == {("orders", 0, 1, 1, 1, 1, 1, 1, True)}
    assert {row[1:3] for row in result("export_resend_rows")} == {
        (1, "UPDATE"),
        (2, "INSERT"),
        (3, "INSERT"),
    }
    assert {row[4:] for row in result("export_surplus_rows")} == {
        (4, BEFORE, "DUPLICATE", 1, 1),
        (6, BEFORE, "ORPHAN", 1, 0),
    }


def test_checksums_detect_mismatches_despite_equal_counts(estate, result):
    estate.project(
        dict.fromkeys(["same", "other_keys", "blanked", "short"], "updated_at")
    )
    estate.both("same", BEFORE, BEFORE, payload="x")
    estate.source("other_keys", BEFORE, BEFORE, row_id=1)
    estate.replica("other_keys", BEFORE, BEFORE, row_id=2)
    estate.source("blanked", BEFORE)
    estate.replica("blanked", BEFORE, payload="")
    estate.source("short", BEFORE)
    assert result("reconcile_checksums") == {
        ("same", 2, 2, "SAME"),
        ("other_keys", 2, 2, "KEYS_DIFFER"),
        ("blanked", 1, 1, "CONTENT_DIFFERS"),
        ("short", 1, 0, "COUNT_DIFFERS"),
    }


def test_checksums_cover_all_business_columns_and_replica_edits(estate, result):
    changes = {
        "updated": {"updated_at": AFTER},
        "numbered": {"changed_ymd": 20240101},
        "moved": {"created_at": None, "updated_at": BEFORE},
        "edited": {},
    }
    estate.project(dict.fromkeys(changes) | {"updated": "created_at"})
    for table, change in changes.items():
        estate.source(table, None, created_at=BEFORE)
        estate.replica(table, None, **{"created_at": BEFORE} | change)
    edit = {
        "edit_id": 1,
        "side": "DATABASE",
        "schema_name": "copy",
        "table_name": "edited",
        "row_id": 1,
    }
    estate.add("replica_edits", [edit | {"payload": ""}])
    assert result("reconcile_checksums") == {
        (table, 1, 1, "CONTENT_DIFFERS") for table in changes
    }


def test_distinguishes_clock_shift_from_stale_rows(estate, result):
    estate.project(dict.fromkeys(["shifted", "stale"], "updated_at"))
    estate.source("shifted", BEFORE, CHECKPOINT, AFTER, AFTER)
    estate.replica("shifted", BEFORE + HOUR, CHECKPOINT + HOUR, AFTER)
    estate.source("stale", AFTER, AFTER, AFTER)
    estate.replica("stale", BEFORE, CHECKPOINT, AFTER)
    assert result("detect_clock_shifts") == {("shifted", 3600.0, 2, 3)}


def test_finds_first_divergence_and_mismatch_time_ranges(estate, result):
    estate.project({"orders": "updated_at"})
    estate.both("orders", datetime(2024, 1, 1), datetime(2024, 1, 9))
    estate.source("orders", datetime(2024, 1, 2, 1), datetime(2024, 3, 20, 4))
    estate.replica("orders", datetime(2024, 1, 4))

    assert result("first_divergence") == {
        ("orders", datetime(2024, 1, 2, 1), datetime(2024, 1, 9), 1, 1)
    }
    assert result("mismatch_periods") == {
        ("orders", date(2024, 1, 2), date(2024, 1, 4), 2, 1, 1),
        ("orders", date(2024, 3, 20), date(2024, 3, 20), 1, 1, 0),
    }
    # The two count differences in January cancel out, so bisection does not detect them.
    window = datetime(2024, 3, 20, 3), datetime(2024, 3, 20, 6)
    assert result("bisect_mismatch_windows") == {("orders", *window, 1, 0, 1)}


def test_failure_episode_spans_days_and_errors_and_skipped_table_is_reported(
    estate, result
):
    days = [datetime(2024, 1, day) for day in range(1, 7)]
    counts = [(1, 1), (4, 1), (None, 1), (1, 2), (1, 1), (1, 0)]
    estate.add(
        "recon_audit",
        (make_audit_record(day, *pair) for day, pair in zip(days, counts, strict=True)),
    )
    estate.add(
        "recon_audit",
        (make_audit_record(day, 1, 1, table="items") for day in (days[1], days[3])),
    )
    assert result("failure_episodes") == {
        ("orders", days[1], days[3], 3, 3, days[4], 3 * 1440),
        ("orders", days[5], days[5], 1, 1, None, None),
    }
    assert result("incomplete_runs") == {(days[2], "items", 2, 1)}


@pytest.mark.parametrize(
    "job, options",
    [
        ("reconcile_catch_up", {"steps": 0}),
        ("plan_balanced_windows", {"windows": 1}),
        ("sampled_loss_estimate", {"one_in": 0}),
        ("reconcile_date_window", {"lower": "2024-03-02"}),
        ("reconcile_all_projects", {"run_time": datetime(2024, 4, 1, microsecond=1)}),
    ],
)
def test_rejects_invalid_arguments(result, job, options):
    with pytest.raises(SetupError):
        result(job, **options)
