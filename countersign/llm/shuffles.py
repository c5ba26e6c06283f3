"""Packed shuffles for large numbers of small records, and salted joins for skewed keys.

A corpus has about as many windows or n-grams as words. One row per record would take several times the corpus
size, so a task packs all its records for one bucket into a single row of compressed columns.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countersign.llm.tasks import map_batches

BLOCK_SCHEMA = "bucket int, sender int, columns array<binary>"
# Input text size per bucket, which gives each task about a million records.
BUCKET_TEXT_BYTES = 8 << 20
RELAY_BATCH_BYTES = 32 << 20
SALT_BUCKETS = 128

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def choose_bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a bucket count high enough to keep buckets small and the cluster fully utilised."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, math.ceil(text_bytes / BUCKET_TEXT_BYTES))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the bucket of each 64-bit hash. Buckets are equal-width ranges, so sorted hashes stay contiguous."""
    return (((hashes >> 32) * np.uint64(num_buckets)) >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def bucket_column(hash_col: str, num_buckets: int) -> Column:
    """Return the Spark expression equivalent to ``assign_buckets`` for a column of hashes."""
    return F.expr(
        f"int(shiftrightunsigned(shiftrightunsigned({hash_col}, 32) * {num_buckets}, 32))"
    )


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield ``(value, slice)`` for each run of consecutive equal values."""
    if len(values):
        boundaries = [
            0,
            *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
            len(values),
        ]
        yield from zip(
            values[boundaries[:-1]].tolist(), map(slice, boundaries, boundaries[1:])
        )


@dataclass(frozen=True)
class PackedShuffle:
    """Partitions records into ``buckets`` hash ranges, shuffling them as compressed blocks.

    Splitting a batch across more than ``fan_out`` destinations would leave only a record or two per block. With
    more buckets than that, records are first routed to a range of buckets, where tasks merge and repack them.
    """

    buckets: int
    fan_out: int = 4096
    max_tasks: int = 200_000

    def pack(self, hashes: np.ndarray, columns: Sequence[np.ndarray]) -> Sequence:
        """Pack records into ``BLOCK_SCHEMA`` rows."""
        return _pack_blocks(
            assign_buckets(hashes, self.buckets), columns, self._spans()[0]
        )

    def reduce(
        self,
        blocks_df: DataFrame,
        dtypes: Sequence[DTypeLike],
        schema: str,
        work: Callable,
    ) -> DataFrame:
        """Shuffle ``BLOCK_SCHEMA`` rows and call ``work(bucket, *columns)`` with all records of each bucket."""
        num_tasks = min(self.buckets, self.max_tasks)
        for span, next_span in pairwise(self._spans()):
            num_relays = max(1, num_tasks // math.ceil(self.buckets / span))
            shuffled_df = blocks_df.repartitionById(
                num_tasks, F.expr(f"bucket * {num_relays} + sender % {num_relays}")
            )
            blocks_df = map_batches(
                shuffled_df, BLOCK_SCHEMA, partial(_relay_blocks, dtypes, next_span)
            )
        shuffled_df = blocks_df.repartitionById(num_tasks, "bucket")
        if num_tasks < self.buckets:
            shuffled_df = shuffled_df.sortWithinPartitions("bucket")
        return map_batches(shuffled_df, schema, partial(_map_buckets, dtypes, work))

    def _spans(self) -> list[int]:
        """Return the number of buckets that one block covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _pack_blocks(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray], span: int
) -> Sequence:
    """Pack one row per non-empty range of ``span`` buckets. Records include their bucket id until the last stage."""
    order = np.argsort(bucket_ids, kind="stable")
    columns = [*columns, bucket_ids.astype(np.uint32)] if span > 1 else columns
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = {
        range_id: [compress(values[order[run]].tobytes()) for values in columns]
        for range_id, run in runs(bucket_ids[order] // span)
    }
    return (
        list(blocks),
        [TaskContext.get().partitionId()] * len(blocks),
        list(blocks.values()),
    )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[bytes]]]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for bucket, block in zip(batch["bucket"].to_pylist(), batch["columns"]):
            yield bucket, list(map(decompress, block.as_py()))


def _concat_blocks(
    blocks: Iterable[tuple], dtypes: Sequence[DTypeLike], limit: float = math.inf
) -> list[np.ndarray]:
    """Concatenate blocks column by column, stopping once the total size reaches ``limit`` bytes."""
    buffers = [bytearray() for _ in dtypes]
    for _, chunks in blocks:
        for buffer, chunk in zip(buffers, chunks, strict=True):
            buffer += chunk
        if sum(map(len, buffers)) >= limit:
            break
    return list(map(np.frombuffer, buffers, dtypes))


def _relay_blocks(
    dtypes: Sequence[DTypeLike], span: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Sequence]:
    blocks = _unpack_blocks(batches)
    while len(
        (merged := _concat_blocks(blocks, [*dtypes, np.uint32], RELAY_BATCH_BYTES))[-1]
    ):
        *columns, bucket_ids = merged
        yield _pack_blocks(
            bucket_ids,
            [values.reshape(len(bucket_ids), -1) for values in columns],
            span,
        )


def _map_buckets(
    dtypes: Sequence[DTypeLike], work: Callable, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for bucket, blocks in groupby(_unpack_blocks(batches), itemgetter(0)):
        yield work(bucket, *_concat_blocks(blocks, dtypes))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files as soon as it ends, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left-join ``left_df``, which may be arbitrarily skewed, with ``right_df``, which has one row per key.

    Each key's rows are spread over ``SALT_BUCKETS`` salts by hashing ``salt_by``. Right rows are replicated
    only for the salts in use.
    """
    salted_left_df = left_df.withColumn(
        "salt", F.pmod(F.xxhash64(salt_by), F.lit(SALT_BUCKETS))
    )
    salted_right_df = (
        salted_left_df.select(join_key, "salt").distinct().join(right_df, join_key)
    )
    return salted_left_df.join(salted_right_df, [join_key, "salt"], "left").drop("salt")
