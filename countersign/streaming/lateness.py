"""Streaming detection of late and missing target rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME
from countersign.functions.expressions import prevent_inlining, parse_exprs
from countersign.functions.times import (
    MICROS_PER_MINUTE,
    MINUTES_PER_DAY,
    micros_between,
    add_minutes,
)
from countersign.operators.checkpoints import INTERVAL_NO, checkpoint_after
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    load_checkpointed_manifest,
    load_manifest,
)
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources.estate import Dataset, StreamingDataset
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable
from countersign.streaming.monitor import (
    FILES_PER_BATCH,
    Monitor,
    get_pinned_manifest,
    build_current_time_expr,
    build_update_writer,
    build_parquet_writer,
)


def build_late_row_monitor(
    dataset: Dataset, feed: StreamingDataset, work_dir: str, grace_mins: int = 60
) -> Monitor:
    """Build a monitor for target rows loaded more than ``grace_mins`` after their checkpoint interval ended.

    Late rows are appended to ``<work_dir>/late_rows``. The result lists the intervals that
    contain late rows and therefore need a recount.
    """
    spark = dataset.spark
    manifest = get_pinned_manifest(
        spark, work_dir, lambda: load_checkpointed_manifest(dataset, HAS_AUDIT_FIELD)
    )
    target_df = (
        ManifestRowJoiner(manifest, feed.rows)
        .target("*", f"{prevent_inlining(INTERVAL_NO)} AS interval_no")
        .filter("interval_no IS NOT NULL")
    )
    deadline_micros = f"(interval_no * step_mins + {grace_mins}) * {MICROS_PER_MINUTE}"
    is_late = f"{micros_between('checkpoint_value', 'loaded_at')} > {deadline_micros}"
    interval_exprs = (*TABLE_KEY, f"{checkpoint_after('interval_no')} AS interval_end")
    late_rows_df = target_df.filter(is_late).selectExpr(
        *interval_exprs, "row_id", "audit_time", "loaded_at", "payload"
    )

    totals_df = target_df.groupBy("table_id", "interval_no").agg(
        *parse_exprs(
            f"count_if({is_late}) AS late_rows",
            "count(*) AS all_rows",
            "max(loaded_at) AS last_loaded_at",
        )
    )
    late_intervals_df = manifest.label(totals_df.filter("late_rows > 0")).selectExpr(
        *interval_exprs,
        "late_rows",
        "all_rows - late_rows AS on_time_rows",
        "last_loaded_at",
    )
    table = UpsertTable(
        spark,
        f"{work_dir}/late_intervals",
        late_intervals_df.schema,
        [*TABLE_KEY, "interval_end"],
    )
    writers = [
        build_parquet_writer(late_rows_df, f"{work_dir}/late_rows"),
        build_update_writer(late_intervals_df, table.upsert, f"{work_dir}/progress"),
    ]
    return Monitor(spark, writers, table.read)


def build_overdue_row_monitor(
    dataset: Dataset,
    feed: StreamingDataset,
    work_dir: str,
    run_time: datetime | None = None,
    sla_mins: int = MINUTES_PER_DAY,
) -> Monitor:
    """Build a monitor for source changes that did not reach the target within ``sla_mins``.

    A change and its target rows can arrive in any order and arbitrarily far apart, which rules out a
    time-bounded stream-stream join. They are matched in an aggregation with one state row per change.
    Only late or missing changes are stored; if an on-time target row is seen later, the change is marked ON_TIME.
    """
    spark = dataset.spark
    manifest = get_pinned_manifest(
        spark, work_dir, lambda: load_manifest(dataset, HAS_AUDIT_FIELD)
    )
    key_columns = ["table_id", "row_id", "audit_time"]
    deadline = add_minutes("audit_time", sla_mins)
    changes_df = (
        ManifestRowJoiner(manifest, feed.rows)
        .both(*key_columns, "is_source", "loaded_at")
        .filter("audit_time IS NOT NULL")
        .groupBy(key_columns)
        .agg(
            *parse_exprs(
                "any(is_source) AS at_source", "min(loaded_at) AS first_loaded_at"
            )
        )
        .filter("at_source")
        .selectExpr(
            *key_columns,
            "first_loaded_at",
            f"""CASE
                WHEN first_loaded_at IS NULL THEN 'NEVER'
                WHEN first_loaded_at > {deadline} THEN 'LATE'
                ELSE 'ON_TIME'
            END AS delivery""",
        )
    )
    table = UpsertTable(
        spark, f"{work_dir}/overdue_changes", changes_df.schema, key_columns
    )
    is_late_or_missing = "delivery <> 'ON_TIME'"

    def upsert_batch(batch_df: DataFrame) -> None:
        reported_df = (
            table.read()
            .filter(is_late_or_missing)
            .selectExpr(*key_columns, "true AS reported")
        )
        updates_df = batch_df.join(reported_df, key_columns, "left").filter(
            f"{is_late_or_missing} OR reported"
        )
        table.upsert(updates_df.drop("reported"))

    def read_overdue() -> DataFrame:
        overdue_df = table.read().filter(
            f"{is_late_or_missing} AND {deadline} <= {build_current_time_expr(run_time)}"
        )
        return manifest.label(overdue_df).select(*TABLE_KEY, *changes_df.columns[1:])

    return Monitor(
        spark,
        [build_update_writer(changes_df, upsert_batch, f"{work_dir}/progress")],
        read_overdue,
        large_state=True,
    )


def stream_late_target_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the available target files and return the intervals that contain late rows."""
    work_dir = work_dir or new_scratch_dir(spark, "late-rows")
    return build_late_row_monitor(
        Dataset(spark, data_dir), StreamingDataset(spark, data_dir), work_dir
    ).catch_up()


def stream_overdue_rows(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the available files and return the changes that were not replicated within a day."""
    work_dir = work_dir or new_scratch_dir(spark, "overdue-rows")
    dataset = Dataset(spark, data_dir)
    feed = StreamingDataset(spark, data_dir, files_per_batch)
    return build_overdue_row_monitor(dataset, feed, work_dir, run_time).catch_up()
