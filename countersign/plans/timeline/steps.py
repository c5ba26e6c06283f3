"""Simulate reconciliation results for multiple run times in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from countersign.errors import SetupError
from countersign.functions.expressions import parse_exprs
from countersign.functions.times import add_minutes
from countersign.functions.verdicts import (
    COUNT_RESULT_COLUMNS,
    DIFF_COUNT,
    RECON_STATUS,
)
from countersign.operators.checkpoints import checkpoint_after
from countersign.operators.counts import (
    SIDE_COUNTS,
    nullify_unreadable_counts,
    count_rows_by_step,
)
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    load_checkpointed_manifest,
)
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset


def reconcile_catch_up(
    spark: SparkSession, data_dir: str, steps: int = 42
) -> DataFrame:
    """Simulate each project's next ``steps`` reconciliation runs against the current data.

    Each row is counted once, at the step where it enters scope; a running sum gives the cumulative counts.
    """
    if steps < 1:
        raise SetupError("steps must be at least 1")
    dataset = Dataset(spark, data_dir)
    manifest = load_checkpointed_manifest(dataset)
    running_window = "OVER (PARTITION BY table_id ORDER BY step_no)"
    counts_df = (
        manifest.tables.selectExpr(
            "*", f"explode(sequence(0L, {steps - 1}L)) AS step_no"
        )
        .join(
            count_rows_by_step(ManifestRowJoiner(manifest, dataset.rows), steps),
            ["table_id", "step_no"],
            "left",
        )
        .selectExpr(
            "* EXCEPT (source_count, target_count)",
            f"sum(coalesce(source_count, 0)) {running_window} AS source_count",
            f"sum(coalesce(target_count, 0)) {running_window} AS target_count",
        )
    )
    return nullify_unreadable_counts(
        counts_df, dataset.table("table_catalog")
    ).selectExpr(
        *TABLE_KEY,
        "int(step_no) AS step_no",
        f"{checkpoint_after('step_no')} AS checkpoint_value",
        *COUNT_RESULT_COLUMNS,
    )


def verdicts_by_settle_delay(
    spark: SparkSession,
    data_dir: str,
    delays_mins: Sequence[int] = (0, 15, 60, 240, 1440),
) -> DataFrame:
    """Reconcile tables with an audit column as of each delay in ``delays_mins`` after the checkpoint.

    The shortest delay with no ``late_rows`` is how long a run should wait for late-arriving replica rows.
    """
    dataset = Dataset(spark, data_dir)
    delays = list(enumerate(delays_mins))
    manifest = load_checkpointed_manifest(dataset, HAS_AUDIT_FIELD).with_columns(
        *(
            f"{add_minutes('checkpoint_value', delay)} AS run_at_{i}"
            for i, delay in delays
        )
    )
    arrival_exprs = [f"loaded_at <= run_at_{i} AS arrived_{i}" for i, _ in delays]
    counts_df = (
        ManifestRowJoiner(manifest, dataset.rows)
        .both("table_id", "is_source", "in_scope", *arrival_exprs)
        .filter("in_scope")
        .groupBy("table_id")
        .agg(
            *parse_exprs(
                *SIDE_COUNTS, *(f"count_if(arrived_{i}) AS seen_{i}" for i, _ in delays)
            )
        )
    )
    stack_args = ", ".join(
        f"{delay}, seen_{i}, target_count - seen_{i}" for i, delay in delays
    )
    return (
        manifest.complete(counts_df)
        .selectExpr(
            *TABLE_KEY,
            "source_count",
            f"stack({len(delays)}, {stack_args}) AS (delay_mins, target_count, late_rows)",
        )
        .selectExpr(
            *TABLE_KEY,
            "delay_mins",
            "source_count",
            "target_count",
            "late_rows",
            DIFF_COUNT,
            RECON_STATUS,
        )
    )
