"""Alerts for tables with consecutive failed checks."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, literal
from countersign.operators.history import (
    CHECK_KEY,
    IN_FAILED_STREAK,
    STREAK_KEY,
    past_checks,
    with_streaks,
)
from countersign.operators.manifest import TABLE_KEY
from countersign.sources.estate import StreamingDataset
from countersign.sources.schemas import BIGINT, DATE, TEXT, TIME, schema
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable
from countersign.streaming.monitor import FILES_PER_BATCH, Monitor, build_update_writer

ALERT_SCHEMA = schema(
    task_name=TEXT,
    table_name=TEXT,
    job_started_at=TIME,
    alert=TEXT,
    failed_checks=BIGINT,
)
MONTHLY_LAST_PASS_SCHEMA = schema(
    task_name=TEXT, table_name=TEXT, month=DATE, last_passed_at=TIME
)
MONTH_KEY = [*TABLE_KEY, "month"]


def compute_failure_alerts(
    checks_df: DataFrame, failure_threshold: int, stored: DataFrame | None = None
) -> DataFrame:
    """Emit RAISED when a table reaches ``failure_threshold`` consecutive failures, and CLEARED on its next pass."""
    streaks_df = with_streaks(checks_df, stored).filter(IN_FAILED_STREAK)
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(STREAK_KEY)} ORDER BY job_started_at)"
    # Spark applies this rank limit before the shuffle, so even a very long streak shuffles few rows.
    raised_df = (
        streaks_df.selectExpr("*", f"{row_number_expr} AS nth")
        .filter(f"nth = {failure_threshold} AND failed")
        .selectExpr(*CHECK_KEY, "'RAISED' AS alert", "bigint(nth) AS failed_checks")
    )
    cleared_df = (
        streaks_df.groupBy(STREAK_KEY)
        .agg(
            *parse_exprs(
                "max(job_started_at) FILTER (WHERE NOT failed) AS job_started_at",
                "count_if(failed) AS failed_checks",
            )
        )
        .filter(f"job_started_at IS NOT NULL AND failed_checks >= {failure_threshold}")
        .selectExpr(*CHECK_KEY, "'CLEARED' AS alert", "failed_checks")
    )
    return raised_df.unionByName(cleared_df)


def build_failure_alert_monitor(
    dataset: StreamingDataset, work_dir: str, failure_threshold: int = 3
) -> Monitor:
    """Build a monitor that streams the audit log and maintains an alerts table.

    A late record can split or merge streaks, so each micro-batch recomputes the alerts it could
    affect. Only differences are written; an alert that no longer applies is marked WITHDRAWN.

    Checks are partitioned by month, alongside a summary of each table's last pass per month. The
    summary bounds each batch's lookback, so earlier partitions are pruned.
    """
    month_expr = "trunc(date(job_started_at), 'MM') AS month"
    stream_df = past_checks(dataset.table("recon_audit")).selectExpr(
        *CHECK_KEY, "failed", month_expr
    )
    checks_table = UpsertTable(
        dataset.spark,
        f"{work_dir}/checks",
        stream_df.schema,
        [*CHECK_KEY, "month"],
        ["month"],
    )
    months_table = UpsertTable(
        dataset.spark, f"{work_dir}/months", MONTHLY_LAST_PASS_SCHEMA, MONTH_KEY
    )
    alerts_table = UpsertTable(
        dataset.spark, f"{work_dir}/alerts", ALERT_SCHEMA, CHECK_KEY
    )

    def read_alerts() -> DataFrame:
        return alerts_table.read().filter("alert <> 'WITHDRAWN'")

    def count_initial_backlog() -> int:
        return 0 if checks_table.exists() else dataset.row_count("recon_audit")

    def read_checks_since(months_df: DataFrame) -> DataFrame:
        start_month = months_df.selectExpr("min(month)").first()[0]
        return checks_table.read().filter(
            f"month >= {literal(start_month)}" if start_month else "false"
        )

    def process_batch(changes_df: DataFrame) -> None:
        changes_df = checks_table.upsert(changes_df)
        if not alerts_table.exists():
            months_table.upsert(_get_monthly_last_passes(changes_df))
            alerts_table.upsert(
                compute_failure_alerts(changes_df, failure_threshold, stored=changes_df)
            )
            return
        changes_df = changes_df.select(MONTH_KEY).distinct()
        changes_df = months_table.upsert(
            _get_monthly_last_passes(read_checks_since(changes_df)).join(
                changes_df, MONTH_KEY
            )
        )
        cutoffs_df = _get_recompute_cutoffs(months_table.read(), changes_df)
        history_df, stored_df = (
            _filter_after_cutoff(df, cutoffs_df)
            for df in (read_checks_since(cutoffs_df), read_alerts())
        )
        alerts_table.upsert(
            _diff_alerts(
                compute_failure_alerts(history_df, failure_threshold), stored_df
            )
        )

    writer = build_update_writer(stream_df, process_batch, f"{work_dir}/progress")
    return Monitor(
        dataset.spark,
        [writer],
        read_alerts,
        large_state=True,
        first_backlog=count_initial_backlog,
    )


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the available audit files and return the alerts raised and cleared so far."""
    work_dir = work_dir or new_scratch_dir(spark, "failure-alerts")
    return build_failure_alert_monitor(
        StreamingDataset(spark, data_dir, files_per_batch), work_dir
    ).catch_up()


def _get_monthly_last_passes(checks_df: DataFrame) -> DataFrame:
    last_pass_expr = "max(job_started_at) FILTER (WHERE NOT failed) AS last_passed_at"
    return checks_df.groupBy(MONTH_KEY).agg(*parse_exprs(last_pass_expr))


def _get_recompute_cutoffs(months_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each changed table's last pass before its earliest changed month, and the month to read from.

    No failure streak spans that pass, so earlier alerts do not need recomputing.
    """
    earliest_df = changes_df.groupBy(TABLE_KEY).agg(
        *parse_exprs("min(month) AS changed_from")
    )
    agg_exprs = (
        "max(last_passed_at) FILTER (WHERE month < changed_from) AS settled_until",
        "nvl(max(month) FILTER (WHERE month < changed_from AND last_passed_at IS NOT NULL), min(month)) AS month",
    )
    return (
        months_df.join(earliest_df, TABLE_KEY)
        .groupBy(TABLE_KEY)
        .agg(*parse_exprs(*agg_exprs))
    )


def _filter_after_cutoff(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    cutoff_filter = "settled_until IS NULL OR job_started_at > settled_until"
    return (
        df.join(cutoffs_df.drop("month"), TABLE_KEY)
        .filter(cutoff_filter)
        .drop("settled_until")
    )


def _diff_alerts(current_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    previous_df = stored_df.selectExpr(
        *CHECK_KEY, "struct(alert, failed_checks) AS before"
    )
    return (
        current_df.join(previous_df, CHECK_KEY, "full")
        .filter(
            "NOT (alert <=> before.alert AND failed_checks <=> before.failed_checks)"
        )
        .selectExpr(
            *CHECK_KEY, "coalesce(alert, 'WITHDRAWN') AS alert", "failed_checks"
        )
    )
