"""Summary metrics for a run's completion notification."""

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, parse_aliased_exprs
from countersign.functions.verdicts import DIFF_COUNT
from countersign.operators.counts import nullify_unreadable_counts, count_rows_by_table
from countersign.operators.manifest import load_checkpointed_manifest
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset


def summarise(results: DataFrame) -> DataFrame:
    """Aggregate per-table ``diff_count`` by ``task_name`` and ``route``, with subtotals and a grand total.

    Missing and surplus rows are summed separately so they cannot cancel out.
    """
    metrics = {
        "table_count": "count(*)",
        "error_tables": "count_if(diff_count IS NULL)",
        "passed_tables": "count_if(diff_count = 0)",
        "mismatched_tables": "count_if(diff_count <> 0)",
        "rows_short": "sum(greatest(diff_count, 0))",
        "rows_surplus": "sum(greatest(-diff_count, 0))",
    }
    level_expr = "elt(int(grouping_id()) + 1, 'PROJECT_ROUTE', 'PROJECT', 'ROUTE', 'TOTAL') AS level"
    return (
        results.cube("task_name", "route")
        .agg(*parse_exprs(level_expr), *parse_aliased_exprs(metrics))
        .selectExpr(
            "level",
            "coalesce(task_name, '') AS task_name",
            "coalesce(route, '') AS route",
            *metrics,
            "passed_tables / table_count AS pass_rate",
        )
    )


def run_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the reconciliation results at the stored checkpoints.

    Nothing is persisted. Unreadable tables count as ``error_tables`` and lower the pass rate.
    """
    dataset = Dataset(spark, data_dir)
    counts = count_rows_by_table(
        ManifestRowJoiner(load_checkpointed_manifest(dataset), dataset.rows)
    )
    counts = nullify_unreadable_counts(counts, dataset.table("table_catalog"))
    return summarise(counts.selectExpr("task_name", "route", DIFF_COUNT))
