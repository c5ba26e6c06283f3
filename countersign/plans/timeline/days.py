"""Daily reconciliation of tables that have an audit column."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from countersign.functions.expressions import parse_exprs, parse_aliased_exprs
from countersign.functions.scopes import DateWindow
from countersign.functions.times import truncate_to_day
from countersign.functions.verdicts import COUNT_RESULT_COLUMNS, DIFF_COUNT
from countersign.operators.counts import SIDE_COUNTS, count_rows_by_day
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    Manifest,
    load_manifest,
)
from countersign.operators.rows import ManifestRowJoiner, RowReader
from countersign.sources.estate import Dataset
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable


def compute_daily_window_verdicts(
    manifest: Manifest, read_rows: RowReader, dates: DateWindow
) -> DataFrame:
    """Reconcile each table over a one-day window for every date in ``dates``.

    Both window bounds are inclusive, so a row at exactly midnight also counts toward the previous day.
    """
    scan_window = DateWindow(dates.lower, dates.upper + timedelta(days=1))
    counts_df = (
        ManifestRowJoiner(manifest, read_rows, dates=scan_window)
        .both("table_id", "is_source", "audit_time")
        .filter(scan_window.contains("audit_time"))
        .groupBy(
            "table_id",
            *parse_exprs(
                "date(audit_time) AS day",
                f"audit_time = {truncate_to_day('audit_time')} AS shared",
            ),
        )
        .agg(*parse_exprs(*SIDE_COUNTS))
        .selectExpr(
            "*", "explode(IF(shared, array(day - 1, day), array(day))) AS window_date"
        )
        .groupBy("table_id", "window_date")
        .agg(
            *parse_exprs(
                "sum(source_count) AS source_count", "sum(target_count) AS target_count"
            )
        )
    )
    return (
        manifest.tables.selectExpr(
            "table_id", *TABLE_KEY, f"{dates.every_date()} AS window_date"
        )
        .join(counts_df, ["table_id", "window_date"], "left")
        .fillna(0, ["source_count", "target_count"])
        .selectExpr(*TABLE_KEY, "window_date", *COUNT_RESULT_COLUMNS)
    )


def backfill_daily_windows(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-01",
    last_date: str = "2024-03-31",
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert daily results for each table with an audit column and return all stored results.

    Results are partitioned by ``window_date``; a rerun overwrites only the dates in its range.
    """
    dates = DateWindow.parse(first_date, last_date)
    dataset = Dataset(spark, data_dir)
    work_dir = work_dir or new_scratch_dir(spark, "backfill")
    results_df = compute_daily_window_verdicts(
        load_manifest(dataset, HAS_AUDIT_FIELD), dataset.rows, dates
    )
    partition_columns = ["window_date"]
    table = UpsertTable(
        spark,
        f"{work_dir}/daily_verdicts",
        results_df.schema,
        partition_columns,
        partition_columns,
    )
    table.upsert(
        results_df.repartition(
            spark.sparkContext.defaultParallelism, *partition_columns
        )
    )
    return table.read()


def mismatch_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's days with mismatched counts into date ranges to reload.

    A day with matching counts ends a range; a day without rows does not. The window function sorts
    only one row per table and calendar day, regardless of table size.
    """
    dataset = Dataset(spark, data_dir)
    manifest = load_manifest(dataset, HAS_AUDIT_FIELD)
    agg_exprs = {
        "first_date": "min(audit_date)",
        "last_date": "max(audit_date)",
        "mismatch_days": "count(*)",
        "rows_short": "sum(greatest(diff_count, 0))",
        "rows_surplus": "sum(greatest(-diff_count, 0))",
    }
    running_window = "OVER (PARTITION BY table_id ORDER BY audit_date)"
    periods_df = (
        count_rows_by_day(ManifestRowJoiner(manifest, dataset.rows))
        .selectExpr(
            "*",
            DIFF_COUNT,
            f"count_if(source_count = target_count) {running_window} AS good_days",
        )
        .filter("diff_count <> 0")
        .groupBy("table_id", "good_days")
        .agg(*parse_aliased_exprs(agg_exprs))
    )
    return manifest.label(periods_df).select(*TABLE_KEY, *agg_exprs)
