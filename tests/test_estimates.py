"""Tests for approximate metrics against exact values computed in plain Python."""

import math
from bisect import bisect_right
from collections import defaultdict

import pytest

from countersign.plans.estimates.keys import approx_distinct_keys, sampled_loss_estimate
from countersign.plans.estimates.quantiles import (
    approx_replication_lag,
    plan_balanced_windows,
)
from tests.comparing import to_multiset, query_shared_ctes


@pytest.fixture(scope="module", params=["large_sample_estate", "awkward_estate"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def tables(folder):
    """Return the keys and sorted audit times of each listed table's source and live target rows."""
    rows = query_shared_ctes(
        """SELECT task_name, table_name,
                  list(row_id) FILTER (is_source) AS source_keys,
                  list(row_id) FILTER (is_live) AS target_keys,
                  list_sort(list(audit_time) FILTER (is_source AND audit_time IS NOT NULL)) AS source_times,
                  list_sort(list(audit_time) FILTER (is_live AND audit_time IS NOT NULL)) AS target_times
           FROM listed LEFT JOIN listed_rows USING (task_name, table_name) GROUP BY ALL""",
        folder,
    )
    return {
        (row["task_name"], row["table_name"]): {k: v or [] for k, v in row.items()}
        for row in rows
    }


def is_within_rank_tolerance(
    value, sorted_values: list, quantile: float, tolerance: float
) -> bool:
    min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
    max_rank = min(
        len(sorted_values), math.ceil((quantile + tolerance) * len(sorted_values))
    )
    return sorted_values[min_rank - 1] <= value <= sorted_values[max_rank - 1]


def test_approx_distinct_keys_are_within_five_percent(spark, folder, tables):
    rows = approx_distinct_keys(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(tables)
    for row in rows:
        source = tables[row[:2]]["source_keys"]
        target = tables[row[:2]]["target_keys"]
        assert (row.source_count, row.target_count) == (len(source), len(target))
        for estimate, keys in zip(
            row[-3:], (source, target, source + target), strict=True
        ):
            assert abs(estimate - len(set(keys))) <= (
                max(2, 0.05 * len(set(keys))) if keys else 0
            )


def test_sample_covers_ten_percent_of_source_and_missing_keys(spark, folder, tables):
    rows = sampled_loss_estimate(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(tables)
    for row in rows:
        keys = set(tables[row[:2]]["source_keys"])
        missing_keys = keys - set(tables[row[:2]]["target_keys"])
        for sampled, total in (
            (row.sampled_keys, len(keys)),
            (row.sampled_missing, len(missing_keys)),
        ):
            assert sampled <= total and abs(
                sampled - total / 10
            ) <= 3 + 1.5 * math.sqrt(total)
        assert row.estimated_missing == 10 * row.sampled_missing


def test_estimates_ignore_duplicates_and_row_order(spark, estate):
    def compute_estimates():
        distinct_df = approx_distinct_keys(spark, estate.folder).drop("source_count")
        return to_multiset(distinct_df), to_multiset(
            sampled_loss_estimate(spark, estate.folder)
        )

    estate.project({"orders": None})
    rows = [
        {"row_id": key, "schema_name": "live", "table_name": "orders"}
        for key in range(90_000)
    ]
    estate.add("source_rows", rows)
    before = compute_estimates()
    estate.add("source_rows", rows[::-1])
    estate.add("source_rows", rows[::3])
    assert compute_estimates() == before


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_rows = query_shared_ctes(
        """SELECT task_name, route, list_sort(list(date_diff('us', updated_time, loaded_at) / 1e6)) AS lags
           FROM listed_rows WHERE is_live AND updated_time <= loaded_at GROUP BY ALL""",
        folder,
    )
    lags = {(row["task_name"], row["route"]): row["lags"] for row in exact_rows}
    rows = approx_replication_lag(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags)
    for row in rows:
        sorted_lags = lags[row[:2]]
        assert (row.lag_rows, row.max_seconds) == (len(sorted_lags), sorted_lags[-1])
        assert row.p50_seconds <= row.p95_seconds <= row.p99_seconds
        for percentile in (50, 95, 99):
            assert is_within_rank_tolerance(
                row[f"p{percentile}_seconds"], sorted_lags, percentile / 100, 0.005
            )


def test_windows_are_balanced_with_exact_counts(spark, folder, tables):
    windows_by_table = defaultdict(list)
    for row in plan_balanced_windows(spark, folder).orderBy("window_no").collect():
        windows_by_table[row[:2]].append(row)
    assert set(windows_by_table) == {
        key for key, table in tables.items() if table["source_times"]
    }
    for key, windows in windows_by_table.items():
        assert [window.window_no for window in windows] == list(range(1, 9))
        *bounds, last_bound = (window.upper_bound for window in windows)
        assert [window.lower_bound for window in windows] == [
            None,
            *sorted(bounds),
        ] and last_bound is None
        for window_no, bound in enumerate(bounds, start=1):
            assert bound in tables[key]["source_times"]
            assert is_within_rank_tolerance(
                bound, tables[key]["source_times"], window_no / 8, 0.01
            )
        for side in ("source", "target"):
            times = tables[key][f"{side}_times"]
            ranks = [0, *(bisect_right(times, bound) for bound in bounds), len(times)]
            assert [w[f"{side}_count"] for w in windows] == [
                ranks[i + 1] - ranks[i] for i in range(8)
            ]
