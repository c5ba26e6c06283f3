"""Health monitors for the replica feeds. Project settings and filters are not applied."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME
from countersign.functions.expressions import parse_exprs
from countersign.functions.times import (
    MIN_TIMESTAMP,
    MINUTES_PER_DAY,
    add_minutes,
    whole_steps_between,
)
from countersign.operators.rows import union_side_rows
from countersign.sources.estate import StreamingDataset
from countersign.sources.schemas import REPLICA_SIDES
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable
from countersign.streaming.monitor import (
    FILES_PER_BATCH,
    Monitor,
    build_current_time_expr,
    build_update_writer,
)

REPLICA_KEY = ["side", "schema_name", "table_name"]

# Deduplication key for a change, compared null-safely. The lake stores its timestamps as strings.
_CHANGE_COLUMNS = "row_id, created_at, updated_at, created_text, updated_text, changed_ymd, dsn, delete_marker"


def build_redelivery_monitor(dataset: StreamingDataset, work_dir: str) -> Monitor:
    """Build a monitor that counts delivered rows and distinct changes per replica table.

    One aggregation counts deliveries per change and per table (where ``change`` is null). Unlike
    ``dropDuplicates``, it combines duplicates before the shuffle, so a hot key does not cause skew.
    Only table totals and changes delivered more than once are written.
    """
    key = [*REPLICA_KEY, "change"]
    deliveries_df = (
        _read_replica_rows(dataset)
        .selectExpr(
            *REPLICA_KEY, f"explode(array(struct({_CHANGE_COLUMNS}), NULL)) AS change"
        )
        .groupBy(key)
        .agg(*parse_exprs("count(*) AS deliveries"))
        .filter("change IS NULL OR deliveries > 1")
    )
    table = UpsertTable(
        dataset.spark, f"{work_dir}/deliveries", deliveries_df.schema, key
    )

    def compute_totals() -> DataFrame:
        return (
            table.read()
            .groupBy(REPLICA_KEY)
            .agg(
                *parse_exprs(
                    "sum(IF(change IS NULL, deliveries, 0)) AS delivered_rows",
                    "sum(IF(change IS NULL, 0, deliveries - 1)) AS redelivered_rows",
                )
            )
            .selectExpr(
                *REPLICA_KEY,
                "delivered_rows",
                "delivered_rows - redelivered_rows AS distinct_changes",
                "redelivered_rows",
            )
        )

    writer = build_update_writer(deliveries_df, table.upsert, f"{work_dir}/progress")
    return Monitor(dataset.spark, [writer], compute_totals, large_state=True)


def build_load_stall_monitor(
    dataset: StreamingDataset,
    work_dir: str,
    run_time: datetime | None = None,
    max_gap_mins: int = MINUTES_PER_DAY,
) -> Monitor:
    """Build a monitor that reports each replica table's load bursts followed by a gap over ``max_gap_mins``.

    Loads are aggregated into tumbling windows (slots) of ``max_gap_mins``, so a slot never spans two
    bursts and the bursts can be reconstructed from the slots. A session window would need a watermark,
    which drops late data, and would send all of a table's rows to one task.
    """
    now = build_current_time_expr(run_time)
    exprs = (
        f"{whole_steps_between(MIN_TIMESTAMP, 'loaded_at', max_gap_mins)} AS slot",
        f"loaded_at > {now} AS ahead",
    )
    slots_df = (
        _read_replica_rows(dataset)
        .groupBy(*REPLICA_KEY, *parse_exprs(*exprs))
        .agg(
            *parse_exprs(
                "min(loaded_at) AS first_at",
                "max(loaded_at) AS last_at",
                "count(*) AS size",
            )
        )
    )
    key = [*REPLICA_KEY, "slot", "ahead"]
    table = UpsertTable(dataset.spark, f"{work_dir}/load_slots", slots_df.schema, key)
    writer = build_update_writer(slots_df, table.upsert, f"{work_dir}/progress")
    return Monitor(
        dataset.spark, [writer], lambda: _detect_stalls(table.read(), now, max_gap_mins)
    )


def stream_redelivery_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Process the available replica files and count each table's redelivered rows."""
    work_dir = work_dir or new_scratch_dir(spark, "redeliveries")
    return build_redelivery_monitor(
        StreamingDataset(spark, data_dir, files_per_batch), work_dir
    ).catch_up()


def stream_load_stalls(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Process the available replica files and return the load gaps longer than a day."""
    work_dir = work_dir or new_scratch_dir(spark, "load-stalls")
    return build_load_stall_monitor(
        StreamingDataset(spark, data_dir), work_dir, run_time
    ).catch_up()


def _read_replica_rows(dataset: StreamingDataset) -> DataFrame:
    column_renames = {"stored_schema": "schema_name", "stored_table": "table_name"}
    return union_side_rows(dataset.rows, REPLICA_SIDES).withColumnsRenamed(
        column_renames
    )


def _detect_stalls(slots_df: DataFrame, now: str, max_gap_mins: int) -> DataFrame:
    """Sessionize slots into bursts and return those followed by a gap over ``max_gap_mins``.

    Future-dated loads are in separate slots, which are excluded until ``now`` reaches their last load.
    """
    partition_clause = f"PARTITION BY {', '.join(REPLICA_KEY)}"
    over_clause = f"OVER ({partition_clause} ORDER BY slot)"
    deadline_expr = add_minutes(f"lag(last_at) {over_clause}", max_gap_mins)
    return (
        slots_df.filter(f"last_at <= {now}")
        .repartition(*REPLICA_KEY)
        .groupBy(*REPLICA_KEY, "slot")
        .agg(
            *parse_exprs(
                "min(first_at) AS first_at",
                "max(last_at) AS last_at",
                "sum(size) AS size",
            )
        )
        .selectExpr("*", f"first_at > {deadline_expr} AS resumes")
        .selectExpr("*", f"count_if(resumes) {over_clause} AS burst_no")
        .groupBy(*REPLICA_KEY, "burst_no")
        .agg(
            *parse_exprs(
                "min(first_at) AS burst_started_at",
                "max(last_at) AS silent_from",
                "sum(size) AS burst_rows",
            )
        )
        .selectExpr(
            "* EXCEPT (burst_no)",
            f"lead(burst_started_at) OVER ({partition_clause} ORDER BY burst_no) AS resumed_at",
        )
        .filter(
            f"resumed_at IS NOT NULL OR {add_minutes('silent_from', max_gap_mins)} < {now}"
        )
    )
