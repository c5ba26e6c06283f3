"""Streaming reconciliation verdicts, updated as source and target rows arrive."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from countersign.defaults import RUN_TIME, STEP_MINS
from countersign.functions import times
from countersign.functions.expressions import parse_exprs
from countersign.functions.verdicts import (
    COUNT_RESULT_COLUMNS,
    DIFF_COUNT,
    RECON_STATUS,
)
from countersign.operators.checkpoints import INTERVAL_NO, checkpoint_after
from countersign.operators.counts import SIDE_COUNTS, nullify_unreadable_counts
from countersign.operators.manifest import (
    TABLE_KEY,
    HAS_AUDIT_FIELD,
    Manifest,
    load_checkpointed_manifest,
    load_manifest,
)
from countersign.operators.rows import ManifestRowJoiner
from countersign.sources import files
from countersign.sources.estate import Dataset, StreamingDataset
from countersign.sources.schemas import BIGINT, TIME, schema
from countersign.stores.scratch import new_scratch_dir
from countersign.stores.versioned import UpsertTable
from countersign.streaming.monitor import (
    Monitor,
    get_pinned_manifest,
    build_current_time_expr,
    build_update_writer,
    get_checkpoint_location,
    build_parquet_writer,
)

HIGH_WATERMARK_SCHEMA = schema(source_newest=TIME, target_newest=TIME)
_MAX_AUDIT_TIME_EXPRS = (
    "max(IF(is_source, audit_time, NULL)) AS source_newest",
    "max(IF(NOT is_source, audit_time, NULL)) AS target_newest",
)
_OPEN_INTERVAL_SCHEMA = schema(
    source_count=BIGINT, target_count=BIGINT, source_newest=TIME, target_newest=TIME
)


def checkpoint_verdict_monitor(
    estate: Dataset, feed: StreamingDataset, work_dir: str
) -> Monitor:
    """Build a monitor that maintains each table's verdict at its checkpoint. State is one row per table."""
    manifest = get_pinned_manifest(
        estate.spark, work_dir, lambda: load_checkpointed_manifest(estate)
    )
    catalog_df = estate.table("table_catalog")
    totals_df = (
        ManifestRowJoiner(manifest, feed.rows)
        .both("table_id", "is_source", "loaded_at", "in_scope")
        .filter("in_scope")
        .groupBy("table_id")
        .agg(*parse_exprs(*SIDE_COUNTS, "max(loaded_at) AS last_loaded_at"))
    )

    def compute_verdicts(counts_df: DataFrame) -> DataFrame:
        return nullify_unreadable_counts(counts_df, catalog_df).selectExpr(
            *TABLE_KEY,
            "source_count",
            "target_count",
            DIFF_COUNT,
            "last_loaded_at",
            RECON_STATUS,
        )

    initial_exprs = (
        "0L AS source_count",
        "0L AS target_count",
        f"{times.NULL_TIMESTAMP} AS last_loaded_at",
    )
    initial_df = compute_verdicts(manifest.tables.selectExpr("*", *initial_exprs))
    status_table = UpsertTable(
        estate.spark, f"{work_dir}/table_status", initial_df.schema, TABLE_KEY
    )
    if not status_table.exists():
        status_table.upsert(initial_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        status_table.upsert(compute_verdicts(manifest.label(batch_df)))

    return Monitor(
        estate.spark,
        [build_update_writer(totals_df, upsert_batch, f"{work_dir}/progress")],
        status_table.read,
    )


def build_interval_verdict_monitor(
    estate: Dataset, feed: StreamingDataset, work_dir: str
) -> Monitor:
    """Build a monitor that updates each checkpoint interval's verdict, no matter how late rows arrive.

    State is one row per table and interval, so it grows with time rather than with the row count.
    """
    manifest = get_pinned_manifest(
        estate.spark,
        work_dir,
        lambda: load_checkpointed_manifest(estate, HAS_AUDIT_FIELD),
    )
    totals_df = (
        ManifestRowJoiner(manifest, feed.rows)
        .both("table_id", "is_source", "audit_time", f"{INTERVAL_NO} AS interval_no")
        .filter("audit_time IS NOT NULL")
        .groupBy("table_id", "interval_no")
        .agg(*parse_exprs(*SIDE_COUNTS))
    )
    verdicts_df = manifest.label(totals_df).selectExpr(
        *TABLE_KEY,
        f"{checkpoint_after('interval_no - 1')} AS interval_start",
        f"{checkpoint_after('interval_no')} AS interval_end",
        *COUNT_RESULT_COLUMNS,
    )
    key_columns = [*TABLE_KEY, "interval_end"]
    table = UpsertTable(
        estate.spark, f"{work_dir}/interval_verdicts", verdicts_df.schema, key_columns
    )
    return Monitor(
        estate.spark,
        [build_update_writer(verdicts_df, table.upsert, f"{work_dir}/progress")],
        table.read,
    )


def build_closed_interval_monitor(
    estate: Dataset,
    feed: StreamingDataset,
    work_dir: str,
    run_time: datetime | None = None,
    interval_mins: int = STEP_MINS,
    delay_mins: int = 60,
) -> Monitor:
    """Build a monitor that appends an interval's final verdict once both sides are ``delay_mins`` past it.

    Each side has its own watermark, and Spark uses and persists only the minimum. On each start, both
    sides' high watermarks are therefore replayed as marker rows that are not counted. Future-dated rows
    are filtered out, as they would close every interval. A closed interval's state is evicted and its
    late rows are dropped, so this is an early signal; the scheduled run remains the source of truth.
    """
    spark = estate.spark
    output_dir = f"{work_dir}/closed_intervals"
    watermarks_dir = f"{work_dir}/marks"
    manifest = get_pinned_manifest(
        spark, work_dir, lambda: load_manifest(estate, HAS_AUDIT_FIELD)
    )
    watermarks_df = spark.readStream.schema(HIGH_WATERMARK_SCHEMA).parquet(
        f"{watermarks_dir}/*"
    )
    verdicts_df = _aggregate_closed_intervals(
        manifest,
        feed,
        watermarks_df,
        build_current_time_expr(run_time),
        interval_mins,
        delay_mins,
    )
    return Monitor(
        spark,
        [build_parquet_writer(verdicts_df, output_dir)],
        lambda: spark.read.schema(verdicts_df.schema)
        .parquet(output_dir)
        .drop(*HIGH_WATERMARK_SCHEMA.names),
        before_start=lambda: _save_high_watermarks(
            spark, get_checkpoint_location(output_dir), watermarks_dir
        ),
    )


def stream_checkpoint_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the available files and update each table's verdict at its checkpoint."""
    work_dir = work_dir or new_scratch_dir(spark, "checkpoint-verdicts")
    return checkpoint_verdict_monitor(
        Dataset(spark, data_dir), StreamingDataset(spark, data_dir), work_dir
    ).catch_up()


def stream_interval_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the available files and update each checkpoint interval's verdict."""
    work_dir = work_dir or new_scratch_dir(spark, "interval-verdicts")
    return build_interval_verdict_monitor(
        Dataset(spark, data_dir), StreamingDataset(spark, data_dir), work_dir
    ).catch_up()


def stream_closed_intervals(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    work_dir: str | None = None,
) -> DataFrame:
    """Process the available files and append final verdicts for the four-hour intervals they close."""
    work_dir = work_dir or new_scratch_dir(spark, "closed-intervals")
    estate = Dataset(spark, data_dir)
    feed = StreamingDataset(spark, data_dir)
    return build_closed_interval_monitor(estate, feed, work_dir, run_time).catch_up()


def _aggregate_closed_intervals(
    manifest: Manifest,
    feed: StreamingDataset,
    watermarks_df: DataFrame,
    now_expr: str,
    interval_mins: int,
    delay_mins: int,
) -> DataFrame:
    # Measure event time from a day before year 1, because a new stream treats anything up to
    # 1970 as late. Subtract one microsecond, because Spark's windows are end-exclusive.
    origin = f"({times.MIN_TIMESTAMP} - INTERVAL '1' DAY)"
    event_time_expr = f"timestamp_micros({times.micros_between(origin, 'audit_time')} - 1) AS event_time"
    joiner = ManifestRowJoiner(manifest, feed.rows)
    source_df, target_df = (
        select_side("table_id", "is_source", "audit_time")
        .union(watermarks_df.selectExpr("NULL", "NULL", watermark_column))
        .filter(f"audit_time <= {now_expr}")
        .selectExpr("*", event_time_expr)
        .withWatermark("event_time", f"{delay_mins} minutes")
        for select_side, watermark_column in zip(
            (joiner.source, joiner.target), HIGH_WATERMARK_SCHEMA.names, strict=True
        )
    )
    totals_df = (
        source_df.unionByName(target_df)
        .groupBy(
            "table_id", *parse_exprs(f"window(event_time, '{interval_mins} minutes')")
        )
        .agg(*parse_exprs(*SIDE_COUNTS, *_MAX_AUDIT_TIME_EXPRS))
        .filter("source_count + target_count > 0")
    )
    return manifest.label(totals_df).selectExpr(
        *TABLE_KEY,
        f"{origin} + unix_micros(window.end) * {times.MICROSECOND} AS interval_end",
        *COUNT_RESULT_COLUMNS,
        *HIGH_WATERMARK_SCHEMA.names,
    )


def _save_high_watermarks(
    spark: SparkSession, checkpoint_dir: str, watermarks_dir: str
) -> None:
    """Save each side's latest audit time from the state store, where its interval is always still open."""
    if any(
        name.isdigit() for name in files.list_dir(spark, f"{checkpoint_dir}/commits")
    ):
        state_df = spark.read.format("statestore").load(checkpoint_dir)
        open_intervals_df = state_df.select(
            state_df["value"].cast(_OPEN_INTERVAL_SCHEMA).alias("open")
        )
        watermarks_df = open_intervals_df.selectExpr(
            *(f"max(open.{name}) AS {name}" for name in HIGH_WATERMARK_SCHEMA.names)
        )
        watermarks_df.write.parquet(f"{watermarks_dir}/{uuid.uuid4().hex}")
