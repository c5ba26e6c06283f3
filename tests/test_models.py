"""Tests for the models on holdout data and time series with injected anomalies."""

import math
from datetime import date, datetime

import pytest

from countersign.plans.models.failures import predict_check_failure
from countersign.plans.models.volumes import flag_unusual_volumes, forecast_daily_volume
from tests.comparing import to_multiset, query_shared_ctes
from tests.estates import DAY, make_audit_record

START_DATE = datetime(2024, 1, 1)
SAMPLE_FIXTURES = ["sample_estate", "large_sample_estate"]


def make_weekly_timestamps(num_days: int, **overrides: int) -> list[datetime]:
    """Generate about 40 timestamps per weekday and 4 per weekend day; ``day_9=0`` leaves the tenth day empty."""
    default_counts = ((40 + day % 3 if day % 7 < 5 else 4) for day in range(num_days))
    counts = (
        overrides.get(f"day_{day}", count) for day, count in enumerate(default_counts)
    )
    return [
        START_DATE + day * DAY for day, count in enumerate(counts) for _ in range(count)
    ]


@pytest.mark.parametrize("data", [*SAMPLE_FIXTURES, "awkward_estate"])
def test_forecasts_outperform_mean_baseline_on_holdout_days(spark, request, data):
    folder = request.getfixturevalue(data)
    volume_sql = "SELECT task_name, audit_time::DATE d, count(*) n FROM timed_rows WHERE is_source GROUP BY ALL"
    volumes = {
        (row["task_name"], row["d"]): row["n"]
        for row in query_shared_ctes(volume_sql, folder)
    }
    projects = {
        row["task_name"]
        for row in query_shared_ctes("SELECT task_name FROM listed WHERE timed", folder)
    }
    means = {
        p: sum(volumes.get((p, START_DATE.date() + n * DAY), 0) for n in range(60)) / 60
        for p in projects
    }
    expected_keys = [
        (project, date(2024, 3, day)) for project in projects for day in range(1, 15)
    ]

    rows = forecast_daily_volume(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, volumes.get(key, 0)) for key in expected_keys
    )
    assert all(0 <= row.forecast_rows < math.inf for row in rows)
    if data in SAMPLE_FIXTURES:
        absolute_error = sum(abs(row.actual_rows - row.forecast_rows) for row in rows)
        assert absolute_error <= 0.9 * sum(
            abs(row.actual_rows - means[row.task_name]) for row in rows
        )


def test_forecasts_ignore_bulk_updates_and_days_outside_training_period(spark, estate):
    def collect_forecasts():
        rows = forecast_daily_volume(spark, estate.folder).collect()
        return {row.forecast_date: row.forecast_rows for row in rows}

    estate.project({"orders": "updated_at"})
    estate.source("orders", *make_weekly_timestamps(60, day_29=5000))
    forecasts = collect_forecasts()
    assert forecasts == pytest.approx(
        {day: 41 if day.weekday() < 5 else 4 for day in forecasts}, rel=0.1
    )
    estate.source("orders", *[START_DATE - DAY, START_DATE + 60 * DAY, None] * 500)
    assert collect_forecasts() == forecasts


def test_flags_injected_anomalies_but_not_low_weekend_volumes(spark, estate):
    estate.project(dict.fromkeys(["orders", "steady", "sparse", "empty"], "updated_at"))
    estate.both(
        "orders",
        *make_weekly_timestamps(91, day_9=400, day_16=0, day_23=6, day_26=0, day_33=41),
        None,
    )
    estate.replica("orders", START_DATE + 23 * DAY)
    estate.both("steady", *make_weekly_timestamps(91), *[datetime(2099, 1, 1)] * 900)
    estate.source("sparse", START_DATE, START_DATE, START_DATE + 50 * DAY)
    anomalies_df = flag_unusual_volumes(spark, estate.folder)
    assert to_multiset(
        anomalies_df.selectExpr(
            "table_name", "dayofyear(audit_date) - 1", "anomaly", "counts_agree"
        )
    ) == {
        ("orders", 9, "BULK_UPDATE", True): 1,
        ("orders", 16, "DEAD_DAY", True): 1,
        ("orders", 23, "PURGE", False): 1,
        ("orders", 33, "BULK_UPDATE", True): 1,
    }


@pytest.mark.parametrize("data", [*SAMPLE_FIXTURES, "awkward_estate"])
def test_failure_probabilities_outperform_base_rate_on_holdout_checks(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    checks = query_shared_ctes(
        "SELECT task_name, table_name, job_started_at, failed FROM past_checks", folder
    )
    train_labels = [
        check["failed"] for check in checks if check["job_started_at"] < START_DATE
    ]
    holdout_rows = [
        tuple(check.values())
        for check in checks
        if check["job_started_at"] >= START_DATE
    ]

    rows = predict_check_failure(spark, folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(holdout_rows)
    assert all(0 <= row.failure_chance <= 1 for row in rows)
    if data in SAMPLE_FIXTURES:
        base_rate = sum(train_labels) / len(train_labels)
        squared_error = sum((row.failed - row.failure_chance) ** 2 for row in rows)
        assert squared_error <= 0.9 * sum((row.failed - base_rate) ** 2 for row in rows)


def test_failure_probability_has_no_leakage_from_current_or_future_checks(
    spark, estate
):
    def collect_probabilities():
        rows = (
            predict_check_failure(spark, estate.folder)
            .orderBy("job_started_at")
            .collect()
        )
        return [row.failure_chance for row in rows]

    estate.add(
        "recon_audit",
        (
            make_audit_record(START_DATE + n * DAY, 1, int(n % 10 < 7))
            for n in range(-40, 5)
        ),
    )
    before = collect_probabilities()
    estate.add("recon_audit", [make_audit_record(START_DATE + 2 * DAY, 1, 9)])
    after = collect_probabilities()
    assert after[:3] == before[:3] and after[3] > before[3]
