"""Project-level reports on the run history in the audit log."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs
from countersign.operators.history import CHECK_KEY, RUN_KEY, past_checks, past_runs
from countersign.operators.manifest import TABLE_KEY
from countersign.operators.ordered import with_preceding_aggregates
from countersign.sources.estate import Dataset
from countersign.stores.scratch import materialize

# Ranges of skipped runs are exploded in chunks of this size to keep arrays bounded as the log grows.
GAP_CHUNK_SIZE = 4096


def monthly_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's actual monthly pass rate, the previous month's rate and the worst table.

    The worst table has the most failed checks, including errors. Ties are broken by ascending table name.
    """
    month_key = ["task_name", "month_start"]
    checks_df = past_checks(Dataset(spark, data_dir).table("recon_audit")).selectExpr(
        "*", "trunc(date(job_started_at), 'MM') AS month_start"
    )
    # Grouping sets aggregate each month's checks by table and by run in a single pass.
    counts_df = checks_df.groupingSets(
        [[*month_key, "table_name"], [*month_key, "job_started_at"]],
        *month_key,
        "table_name",
        "job_started_at",
    ).agg(
        *parse_exprs(
            "count(*) AS checks",
            "count_if(failed) AS failures",
            "count_if(source_count IS NULL OR target_count IS NULL) AS errors",
        )
    )
    is_table_group = "table_name IS NOT NULL"
    month_window = "OVER (PARTITION BY task_name ORDER BY month_start)"
    return (
        counts_df.groupBy(month_key)
        .agg(
            *parse_exprs(
                "count(job_started_at) AS run_count",
                f"sum(checks) FILTER (WHERE {is_table_group}) AS check_count",
                f"sum(checks - failures) FILTER (WHERE {is_table_group}) AS passed_checks",
                f"sum(errors) FILTER (WHERE {is_table_group}) AS error_checks",
                f"""min_by(table_name, struct(-failures, table_name))
                    FILTER (WHERE {is_table_group} AND failures > 0) AS worst_table""",
            )
        )
        .selectExpr(
            "* EXCEPT (worst_table)",
            "passed_checks / check_count AS pass_rate",
            f"""IF(lag(month_start) {month_window} = add_months(month_start, -1),
                   lag(passed_checks / check_count) {month_window}, NULL) AS previous_rate""",
            "worst_table",
        )
    )


def checkpoint_history_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that checked no new data because their checkpoint was missing, unchanged or rewound.

    Each run is compared with the highest checkpoint of its project's earlier runs. The log does not
    distinguish windowed runs, so they are usually reported as REWOUND.
    """
    runs_df = past_runs(past_checks(Dataset(spark, data_dir).table("recon_audit")))
    return (
        with_preceding_aggregates(
            runs_df,
            ["task_name"],
            "job_started_at",
            maxima={"previous_high": "checkpoint_value"},
        )
        .selectExpr(
            *RUN_KEY,
            "checkpoint_value",
            "previous_high",
            """CASE
                WHEN checkpoint_value IS NULL THEN 'MISSING'
                WHEN checkpoint_value = previous_high THEN 'HELD'
                WHEN checkpoint_value < previous_high THEN 'REWOUND'
            END AS fault""",
        )
        .filter("fault IS NOT NULL")
    )


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that a run skipped but that both earlier and later runs checked.

    Runs are numbered within each project, so skipped runs appear as gaps between the run numbers of
    a table's consecutive checks. This avoids cross joining tables with all runs of their project.
    """
    checks_df = past_checks(Dataset(spark, data_dir).table("recon_audit"))
    checks_df = materialize(checks_df.select(CHECK_KEY), "checks")
    table_counts_df = checks_df.groupBy(RUN_KEY).agg(
        *parse_exprs("count(*) AS recorded_tables")
    )
    runs_df = with_preceding_aggregates(
        table_counts_df, ["task_name"], "job_started_at", {"run_no": "1"}
    )
    numbered_df = checks_df.join(runs_df.drop("recorded_tables"), RUN_KEY)
    skipped_df = (
        with_preceding_aggregates(
            numbered_df,
            TABLE_KEY,
            "job_started_at",
            maxima={"previous_no": "run_no"},
            stored=checks_df,
        )
        .filter("run_no > previous_no + 1")
        .selectExpr(
            "*",
            f"explode(sequence(previous_no + 1, run_no - 1, {GAP_CHUNK_SIZE})) AS piece",
        )
        .selectExpr(
            *TABLE_KEY,
            f"explode(sequence(piece, least(piece + {GAP_CHUNK_SIZE}, run_no) - 1)) AS run_no",
        )
    )
    return skipped_df.join(runs_df, ["task_name", "run_no"]).selectExpr(
        *RUN_KEY,
        "table_name",
        "recorded_tables + count(*) OVER (PARTITION BY task_name, run_no) AS expected_tables",
        "recorded_tables",
    )
