"""Helpers for creating a Spark session and running small queries concurrently on it."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each scan task holds one sketch per table and falls back to sort-based aggregation above this threshold.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Avoid recompiling the plans that repeat across successive runs and micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Spark sizes tasks by compressed bytes, but narrow rows need many times that much memory when sorted.
SORTED_ROWS_PER_TASK = 500_000


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size are configured through ``spark-submit``."""
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort ``row_count`` rows. If more than one, use at least one per core."""
    num_partitions = ceil(row_count / SORTED_ROWS_PER_TASK)
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else 1
    )


def run_concurrently(
    spark: SparkSession, work: Callable[..., None], items: Iterable, at_once: int = 8
) -> None:
    """Call ``work`` on each item in a thread pool, inheriting the caller's job group and tags.

    Items are consumed lazily, and no new calls are submitted after a failure.
    """
    with ThreadPoolExecutor(at_once) as pool:
        pending = set()
        for item in items:
            done, pending = wait(
                pending, None if len(pending) == at_once else 0, FIRST_COMPLETED
            )
            for future in done:
                future.result()
            pending.add(pool.submit(inheritable_thread_target(spark)(work), item))
    for future in pending:
        future.result()
