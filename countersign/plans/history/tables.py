"""Table-level reports on the check history in the audit log."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import (
    parse_exprs,
    parse_aliased_exprs,
    trim_to_null,
)
from countersign.functions.times import whole_steps_between
from countersign.functions.verdicts import DIFF_COUNT
from countersign.operators.history import (
    CHECK_KEY,
    IN_FAILED_STREAK,
    STREAK_KEY,
    past_checks,
    with_streaks,
)
from countersign.operators.manifest import TABLE_KEY
from countersign.operators.ordered import with_preceding_aggregates
from countersign.sources.estate import Dataset
from countersign.stores.scratch import materialize


def latest_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of every table that is configured or has ever been checked.

    Each row has the table's latest result, when it last passed, and how many checks have failed since.
    """
    dataset = Dataset(spark, data_dir)
    status_df = _summarize_check_status(past_checks(dataset.table("recon_audit")))
    configured_tables_df = (
        dataset.table("table_lists")
        .join(dataset.table("recon_projects"), "task_name", "left_semi")
        .selectExpr(
            "task_name",
            f"{trim_to_null('table_name')} AS table_name",
            "true AS is_listed",
        )
        .filter("table_name IS NOT NULL")
        .distinct()
    )
    return configured_tables_df.join(status_df, TABLE_KEY, "full").selectExpr(
        *TABLE_KEY,
        "is_listed IS NOT NULL AS is_listed",
        """CASE
            WHEN last_checked_at IS NULL THEN 'NEVER_CHECKED'
            WHEN diff_count IS NULL THEN 'ERROR'
            WHEN diff_count = 0 THEN 'PASSED'
            ELSE 'FAILED'
        END AS table_status""",
        "last_checked_at",
        "diff_count",
        "last_passed_at",
        "coalesce(failures_since, 0) AS failures_since",
    )


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failed checks per table, with its size and time to recovery.

    Only a passed check ends an episode; a gap between checks does not. ``recovered_at`` is null
    while the episode is ongoing.
    """
    checks_df = past_checks(Dataset(spark, data_dir).table("recon_audit"))
    metrics = {
        "first_failed_at": "min(job_started_at) FILTER (WHERE failed)",
        "last_failed_at": "max(job_started_at) FILTER (WHERE failed)",
        "failed_checks": "count_if(failed)",
        "max_abs_diff": "max(abs(diff_count)) FILTER (WHERE failed)",
        "recovered_at": "max(job_started_at) FILTER (WHERE NOT failed)",
    }
    return (
        with_streaks(checks_df.selectExpr(*CHECK_KEY, DIFF_COUNT, "failed"))
        .filter(IN_FAILED_STREAK)
        .groupBy(STREAK_KEY)
        .agg(*parse_aliased_exprs(metrics))
        .selectExpr(
            *TABLE_KEY,
            *metrics,
            f"{whole_steps_between('first_failed_at', 'recovered_at', 1)} AS minutes_to_recover",
        )
    )


def shrinking_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect source purges: checks where the source count decreased but the checkpoint did not.

    ``target_followed`` indicates whether the replica count dropped by the same amount. Checks without
    a source count or a checkpoint are skipped.
    """
    checks_df = past_checks(Dataset(spark, data_dir).table("recon_audit")).filter(
        "source_count IS NOT NULL AND checkpoint_value IS NOT NULL"
    )
    previous_check = {
        "previous": "struct(job_started_at, source_count, target_count, checkpoint_value)"
    }
    return (
        with_preceding_aggregates(
            checks_df, TABLE_KEY, "job_started_at", maxima=previous_check
        )
        .filter("source_count < previous.source_count")
        .filter("checkpoint_value >= previous.checkpoint_value")
        .selectExpr(
            *CHECK_KEY,
            "previous.job_started_at AS previous_started_at",
            "previous.source_count - source_count AS source_drop",
            "previous.target_count - target_count AS target_drop",
            "source_drop <=> target_drop AS target_followed",
        )
    )


def _summarize_check_status(checks_df: DataFrame) -> DataFrame:
    """Return each checked table's latest check, when it last passed and the number of failures since.

    The summaries are materialized before the join so that Spark knows their size and can broadcast them.
    """
    checks_df = materialize(
        checks_df.selectExpr(*CHECK_KEY, DIFF_COUNT, "failed"), "checks"
    )
    summaries_df = checks_df.groupBy(TABLE_KEY).agg(
        *parse_exprs(
            "max(job_started_at) AS last_checked_at",
            "max_by(diff_count, job_started_at) AS diff_count",
            "max(job_started_at) FILTER (WHERE NOT failed) AS last_passed_at",
        )
    )
    return (
        checks_df.drop("diff_count")
        .join(materialize(summaries_df, "table-summaries"), TABLE_KEY)
        .filter("last_passed_at IS NULL OR job_started_at >= last_passed_at")
        .groupBy(summaries_df.columns)
        .agg(*parse_exprs("count_if(failed) AS failures_since"))
    )
