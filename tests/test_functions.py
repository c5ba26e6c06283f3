"""Tests for SQL expression builders against hand-computed values and plain Python equivalents."""

from datetime import date, datetime, time, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countersign.errors import SetupError
from countersign.functions import record_ids, scopes, times
from countersign.functions.expressions import (
    normalize_keyword,
    literal,
    is_in,
    trim_to_null,
)
from countersign.functions.scopes import CutoffPrecision, DateWindow
from countersign.functions.verdicts import DIFF_COUNT, JOB_STATUS, RECON_STATUS
from countersign.operators.checkpoints import INTERVAL_NO, checkpoint_after
from countersign.sources.local import create_local_df
from countersign.sources.schemas import BIGINT, INT, TEXT, TIME, schema
from tests.awkward import EDGE_CASE_TEXTS

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
timestamps = st.datetimes(datetime(100, 1, 1), datetime(9000, 1, 1))
offsets = st.one_of(
    st.timedeltas(-limit, limit) for limit in (timedelta(seconds=2), timedelta(days=2))
)


def batches(*columns: st.SearchStrategy) -> st.SearchStrategy:
    """Generate a batch of rows per example, because each example runs a Spark query."""
    return st.lists(st.tuples(*columns), min_size=50, max_size=50)


def evaluate(spark, columns: dict, rows: list[tuple], *expressions: str) -> list:
    """Evaluate the expressions on each row, returning scalars for one expression and tuples for several."""
    df = create_local_df(
        spark, schema(**columns), (dict(zip(columns, row, strict=True)) for row in rows)
    )
    return [
        row[0] if len(row) == 1 else tuple(row)
        for row in df.selectExpr(*expressions).collect()
    ]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "größe\n木",
        7,
        0.125,
        date(1, 1, 1),
        datetime.max,
    ],
)
def test_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").toArrow()[0].to_pylist() == [value]


def test_trimming_settings_removes_only_surrounding_whitespace(spark):
    rows = [(" \tHive\r\n",), ("a b",), ("\N{NO-BREAK SPACE}ß",), (" \r",), (None,)]
    assert evaluate(
        spark,
        {"s": TEXT},
        rows,
        trim_to_null("s"),
        normalize_keyword(trim_to_null("s")),
        is_in("s", []),
    ) == [
        ("Hive", "HIVE", False),
        ("a b", "A B", False),
        ("\N{NO-BREAK SPACE}ß", "\N{NO-BREAK SPACE}ß", False),
        (None, None, False),
        (None, None, False),
    ]


def test_parse_timestamp_accepts_only_well_formed_strings(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-01 10:00:00.5",
        "0001-01-03 00:00:00.000001",
    ]
    parsed = evaluate(
        spark,
        {"s": TEXT},
        [(s,) for s in (*valid, *EDGE_CASE_TEXTS)],
        times.parse_timestamp("s"),
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid),
        *[None] * len(EDGE_CASE_TEXTS),
    ]


def test_day_number_parsing_and_first_checkpoint(spark):
    cases = {
        20240229: (datetime(2024, 2, 29), "2024-02-29"),
        20230229: (None, "2023-03-01"),
        20240300: (None, "2024-03-01"),
        20240015: (None, "2024-01-01"),
        20241232: (None, "2025-01-01"),
        20241301: (None, "2025-01-01"),
        240115: (None, "0024-01-15"),
        -5: (None, "0001-01-01"),
        99999999: (None, None),
        None: (None, None),
    }
    expressions = (
        times.parse_day_number("n"),
        f"string(date({scopes.first_checkpoint_for_day_number('n')}))",
    )
    assert evaluate(spark, {"n": INT}, [(n,) for n in cases], *expressions) == list(
        cases.values()
    )


@pytest.mark.parametrize("rule", CutoffPrecision)
@few_examples
@given(pairs=batches(timestamps, offsets))
def test_cutoff_predicates_are_equivalent(spark, rule, pairs):
    def truncate(timestamp: datetime) -> datetime:
        if rule is CutoffPrecision.DAY:
            return datetime.combine(timestamp, time.min)
        return (
            timestamp.replace(microsecond=0)
            if rule is CutoffPrecision.SECOND
            else timestamp
        )

    rows = [(checkpoint, checkpoint + offset) for checkpoint, offset in pairs]
    expected = [truncate(t) <= truncate(w) for w, t in rows]
    predicates = f"t <= {rule.last_covered('w')}", f"{rule.first_checkpoint('t')} <= w"
    assert evaluate(spark, {"w": TIME, "t": TIME}, rows, *predicates) == [
        (e, e) for e in expected
    ]
    bounds = [(t, *rule.bound(w)) for w, t in rows]
    assert [
        t < bound if operator == "<" else t <= bound for t, operator, bound in bounds
    ] == expected


@few_examples
@given(cases=batches(timestamps, offsets, st.sampled_from([1, 90, 1440])))
def test_intervals_are_start_exclusive_and_end_inclusive(spark, cases):
    rows = [(start, start + offset, step) for start, offset, step in cases]
    interval_numbers = [
        -(-offset // timedelta(minutes=step)) for _, offset, step in cases
    ]
    columns = {"checkpoint_value": TIME, "audit_time": TIME, "step_mins": INT}
    assert evaluate(
        spark, columns, rows, INTERVAL_NO, checkpoint_after(INTERVAL_NO)
    ) == [
        (k, w + k * timedelta(minutes=m))
        for k, (w, _, m) in zip(interval_numbers, rows, strict=True)
    ]


def test_timestamp_arithmetic_ignores_session_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 5)
    expressions = (
        times.truncate_to_second("t"),
        times.add_minutes("t", 1440),
        times.truncate_to_day("t"),
    )
    assert evaluate(spark, {"t": TIME}, [(dst_gap_time,)], *expressions) == [
        (
            dst_gap_time.replace(microsecond=0),
            dst_gap_time + timedelta(days=1),
            datetime(2024, 3, 10),
        )
    ]


def test_replica_filters_match_exactly_and_drop_nulls(spark):
    rows = [("D",), ("d",), ("D ",), ("",), (None,)]
    assert evaluate(
        spark,
        {"s": TEXT},
        rows,
        scopes.not_deleted("s"),
        scopes.matches_origin("s", "'D'"),
    ) == [
        (False, True),
        (True, False),
        (True, False),
        (True, False),
        (False, False),
    ]


def test_only_equal_non_null_counts_pass(spark):
    columns = {"source_count": BIGINT, "target_count": BIGINT}
    rows = [(0, 0), (5, 3), (3, 5), (None, 3), (None, None)]
    assert evaluate(spark, columns, rows, DIFF_COUNT, JOB_STATUS, RECON_STATUS) == [
        (0, "SUCCESS", "PASSED"),
        (2, "SUCCESS", "FAILED"),
        (-2, "SUCCESS", "FAILED"),
        (None, "ERROR", "FAILED"),
        (None, "ERROR", "FAILED"),
    ]


@few_examples
@given(names=batches(st.text("a_0木😀", min_size=1), st.text("a_0木😀")))
def test_project_name_round_trips_through_record_id(spark, names):
    id_expr = record_ids.record_id("p", "t", datetime(2024, 12, 31, 23, 59, 59))
    actual = evaluate(
        spark,
        {"p": TEXT, "t": TEXT},
        names,
        id_expr,
        record_ids.extract_project_name(id_expr, "t"),
    )
    assert actual == [
        (f"RECON_{project}_{table}_20241231235959", project) for project, table in names
    ]


@pytest.mark.parametrize(
    "dates", [("2024-02-30", "2024-03-01"), ("2024-03-02", "2024-03-01"), ("", "x")]
)
def test_rejects_invalid_date_window(dates):
    with pytest.raises(SetupError):
        DateWindow.parse(*dates)
