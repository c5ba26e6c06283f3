"""Shared streaming utilities: query lifecycle, pinned configuration and sinks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from countersign.functions.expressions import literal
from countersign.operators.manifest import Manifest
from countersign.session import is_local_mode, estimate_sort_partitions
from countersign.stores.versioned import publish, read_published

# Streams with per-row state process a backlog in micro-batches of this many files per table,
# so a failure replays one batch rather than the whole backlog.
FILES_PER_BATCH = 1000

# Use RocksDB to keep state that grows with the row count on disk instead of the executor heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Each state partition holds an off-heap write buffer, so use smaller buffers when adding partitions.
PARTITIONED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Monitor:
    """A set of ready-to-start streaming queries and a reader for their stored result.

    ``first_backlog`` returns the row count of a new stream's initial backlog. The state store gets enough
    partitions to sort it, even if the session has fewer. Spark fixes that count for the life of the stream.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    large_state: bool = False
    before_start: Callable[[], None] = lambda: None
    first_backlog: Callable[[], int] = lambda: 0

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries with a trigger such as ``processingTime="1 minute"``."""
        self.before_start()
        settings = dict(LARGE_STATE_CONF) if self.large_state else {}
        if is_local_mode(self.spark):
            # AQE cannot coalesce state partitions, and the default of 200 overloads a single machine.
            settings[_SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        partitions = estimate_sort_partitions(self.spark, self.first_backlog())
        with _with_default_conf(self.spark, settings), _with_min_state_partitions(
            self.spark, partitions
        ):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries and return the stored result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def build_update_writer(
    totals_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build a writer that passes an aggregation's updated rows to ``write_batch`` for each micro-batch.

    The rows hold totals rather than increments, so replaying a batch after a failure is
    idempotent. ``write_batch`` should evaluate its argument only once.
    """
    return (
        totals_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch_df, _batch_id: write_batch(batch_df))
    )


def build_parquet_writer(df: DataFrame, output_dir: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table in ``output_dir``."""
    options = {
        "path": output_dir,
        "checkpointLocation": get_checkpoint_location(output_dir),
    }
    return df.writeStream.format("parquet").options(**options)


def get_checkpoint_location(output_dir: str) -> str:
    """Return the checkpoint location (offsets and state) that ``build_parquet_writer`` uses for ``output_dir``."""
    return f"{output_dir}_progress"


def get_pinned_manifest(
    spark: SparkSession, work_dir: str, loader: Callable[[], Manifest]
) -> Manifest:
    """Return the manifest the stream in ``work_dir`` first started with, saving it on first use.

    The stream's state is only valid for those settings and checkpoints. Changing them requires a new directory.
    """
    manifest_dir = f"{work_dir}/manifest"
    stored_df = read_published(spark, manifest_dir)
    if stored_df is not None:
        return Manifest.pin(stored_df)
    manifest = loader()
    publish(manifest.tables, manifest_dir)
    return manifest


def build_current_time_expr(run_time: datetime | None) -> str:
    """Return SQL for ``run_time`` or, if None (long-running monitors), the current time in the session time zone."""
    return "localtimestamp()" if run_time is None else literal(run_time)


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are unset in the session. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def _with_min_state_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Give queries started in this context at least ``partitions`` state partitions."""
    if partitions <= int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)):
        yield
        return
    original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, str(partitions))
    try:
        with _with_default_conf(spark, PARTITIONED_STATE_CONF):
            yield
    finally:
        if original_partitions is None:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
        else:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
