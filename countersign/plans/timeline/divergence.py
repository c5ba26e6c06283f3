"""Detect when a replica diverged from its source and measure replication lag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME
from countersign.functions.expressions import parse_exprs, literal, parse_aliased_exprs
from countersign.functions.scopes import DateWindow
from countersign.functions.times import (
    add_minutes,
    seconds_between,
    whole_steps_between,
)
from countersign.functions.verdicts import DIFF_COUNT
from countersign.operators.counts import NET_COUNT, SIDE_COUNTS
from countersign.operators.manifest import TABLE_KEY, HAS_AUDIT_FIELD, load_manifest
from countersign.operators.ordered import with_preceding_aggregates
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset


def first_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each table's running source and target counts first diverged and last matched.

    Rows with the same timestamp are aggregated to a net count before the shuffle, and only timestamps
    that change the difference are sorted. A second scan, with negligible shuffle, then finds the last
    timestamp before the counts diverged permanently.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    deltas_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "is_source", "audit_time")
        .filter("audit_time IS NOT NULL")
        .groupBy("table_id", "audit_time")
        .agg(*parse_exprs(f"{NET_COUNT} AS net"))
        .filter("net <> 0")
    )
    agg_exprs = {
        "first_diverged_at": "min(audit_time)",
        "last_parted_at": "max(audit_time) FILTER (WHERE net_before = 0)",
        "max_abs_diff": "max(abs(net_before + net))",
        "final_diff": "sum(net)",
    }
    deltas_df = with_preceding_aggregates(
        deltas_df, ["table_id"], "audit_time", {"net_before": "net"}
    )
    manifest = manifest.with_figures(
        deltas_df.groupBy("table_id").agg(*parse_aliased_exprs(agg_exprs))
    )
    last_match_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both(
            "table_id",
            "IF(final_diff = 0 OR audit_time < last_parted_at, audit_time, NULL) AS agreed_at",
        )
        .groupBy("table_id")
        .agg(*parse_exprs("max(agreed_at) AS last_agreed_at"))
    )
    return manifest.complete(last_match_df).select(
        *TABLE_KEY, "first_diverged_at", "last_agreed_at", "max_abs_diff", "final_diff"
    )


def bisect_mismatch_windows(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 1, 1),
    window_mins: int = 180,
    splits: int = 10,
) -> DataFrame:
    """Bisect windows with mismatched counts ``splits`` times and return the mismatched leaf windows.

    Rows are counted once, at leaf level. Bisection reaches a leaf if and only if it and all its ancestors
    have mismatched counts. Each ancestor's difference is the sum of its leaves' differences.
    """
    dataset = Dataset(spark, data_dir)
    origin = literal(start)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    end = start + timedelta(minutes=window_mins * 2**splits)
    ancestor_mismatch_exprs = (
        f"sum(diff_count) OVER (PARTITION BY table_id, shiftright(window_no, {level})) <> 0"
        for level in range(1, splits + 1)
    )
    windows_df = (
        ManifestRowJoiner(
            manifest, dataset.rows, dates=DateWindow(start.date(), end.date())
        )
        .both("table_id", "is_source", "audit_time")
        .filter(f"audit_time >= {origin} AND audit_time < {literal(end)}")
        .groupBy(
            "table_id",
            *parse_exprs(
                f"{whole_steps_between(origin, 'audit_time', window_mins)} AS window_no"
            ),
        )
        .agg(*parse_exprs(*SIDE_COUNTS))
        .selectExpr("*", DIFF_COUNT)
        .filter("diff_count <> 0")
        .repartition("table_id")
        .selectExpr(
            "*", f"{' AND '.join(ancestor_mismatch_exprs) or 'true'} AS reached"
        )
        .filter("reached")
    )
    return manifest.label(windows_df).selectExpr(
        *TABLE_KEY,
        f"{add_minutes(origin, f'window_no * {window_mins}')} AS window_start",
        f"{add_minutes(origin, f'(window_no + 1) * {window_mins}')} AS window_end",
        "source_count",
        "target_count",
        "diff_count",
    )


def replica_freshness(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the lag between each table's latest source and replica rows, and its pending row count.

    A replica missing only its pending rows indicates lag rather than data loss. Replicas are scanned
    first to get their high-water marks, so pending rows can be counted in a single source scan.
    """
    dataset = Dataset(spark, data_dir)
    valid_time_filter = f"audit_time <= {literal(run_time)}"
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    manifest = manifest.with_figures(
        ManifestRowJoiner(manifest, dataset.rows)
        .target("table_id", "audit_time")
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                f"max(audit_time) FILTER (WHERE {valid_time_filter}) AS target_newest"
            )
        )
    )
    pending_filter = (
        f"{valid_time_filter} AND coalesce(audit_time > target_newest, true)"
    )
    source_stats_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .source("table_id", "audit_time", "target_newest")
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                f"max(audit_time) FILTER (WHERE {valid_time_filter}) AS source_newest",
                f"count_if({pending_filter}) AS pending_rows",
            )
        )
    )
    return manifest.complete(source_stats_df).selectExpr(
        *TABLE_KEY,
        "source_newest",
        "target_newest",
        f"{seconds_between('target_newest', 'source_newest')} AS lag_seconds",
        "pending_rows",
    )
