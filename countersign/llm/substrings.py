"""Substring deduplication: remove passages that occur more than once in a corpus.

Each fixed-size sliding window of words gets two Rabin-Karp hashes. One selects its bucket and the other is
its key within that bucket, so a window is only compared with roughly a million others. The false positive
probability per window is about 1e-13, regardless of corpus size. Duplicate windows are then shuffled by
document and merged into maximal intervals.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersign.llm.arrays import combine_hashes
from countersign.llm.shuffles import (
    BLOCK_SCHEMA,
    PackedShuffle,
    choose_bucket_count,
    releasing_shuffles,
)
from countersign.llm.tasks import (
    column,
    map_batches,
    iter_text_batches,
    utf8_column,
    with_text_results,
)
from countersign.llm.words import split_words
from countersign.stores.scratch import materialize

# Odd bases for the two polynomial hashes, which are computed modulo 2 ** 64.
KEY_BASE = 0xD1342543DE82EF93
BUCKET_BASE = 0xAF251AF3B0F025B3
# Sentinel key for a window that is already known to be a duplicate.
_REPEATED = 0

# Window records are (key, owner, checksum, start) and interval records are (owner, checksum, start, end).
# Together, owner and checksum identify the document.
_WINDOW_DTYPES = (np.uint64, np.int64, np.uint32, np.int32)
_INTERVAL_DTYPES = (np.int64, np.uint32, np.int32, np.int32)
_REMOVED_SCHEMA = (
    "owner long, checksum long, removed array<struct<start: int, end: int>>"
)
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once, within or across documents.

    Words are split on ASCII whitespace. Duplicates are detected on the original input and all occurrences are
    removed, including those in duplicate rows. Every row is returned, with these columns added or replaced:
    ``n_words``, ``n_removed``, ``removed`` (maximal half-open intervals of zero-based word indexes) and
    ``kept_text``. Each interval is removed with its trailing whitespace; the rest of the text is unchanged. A
    null text stays null and has no words. Rows with a null or duplicate id are distinguished by their text.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    key_cols = _row_key(id_col, text_col)
    texts = docs.select(*key_cols, utf8_column(text_col))
    shuffle = PackedShuffle(
        choose_bucket_count(spark, texts.agg(F.sum(F.length("text"))).first()[0] or 0)
    )
    # Sort so that a retried task builds the same batches and emits the same shuffle blocks.
    texts = texts.sortWithinPartitions("owner", "checksum")
    windows = map_batches(
        texts, BLOCK_SCHEMA, partial(_hash_windows, window_words, shuffle)
    )
    duplicates = shuffle.reduce(
        windows,
        _WINDOW_DTYPES,
        BLOCK_SCHEMA,
        partial(_route_repeated_windows, window_words, shuffle),
    )
    merged_df = shuffle.reduce(
        duplicates, _INTERVAL_DTYPES, _REMOVED_SCHEMA, _group_intervals_by_document
    )
    with releasing_shuffles(spark):
        intervals = materialize(merged_df, "repeated-passages")

    df = docs.select(*key_cols, F.struct("*").alias("row")).join(
        intervals, ["owner", "checksum"], "left"
    )
    df = df.select(
        "row",
        F.col("row")[text_col].alias("text"),
        F.expr("nvl(removed, array()) AS removed"),
    )
    df = with_text_results(
        df, [utf8_column("text"), F.col("removed")], _RESULT_SCHEMA, _remove_intervals
    )
    df = df.withColumn("kept_text", F.expr("if(text IS NULL, NULL, kept_text)"))
    added_cols = ["n_words", "n_removed", "removed", "kept_text"]
    return df.select(
        *(
            F.col("row")[c].alias(c)
            for c in docs.columns
            if c.lower() not in added_cols
        ),
        *added_cols
    )


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """Build the composite row key. It is shuffled with every window, and raw ids compress far better than hashes."""
    doc_id = column(id_col)
    text = utf8_column(text_col)
    numeric_id = F.coalesce(
        doc_id.cast("string").try_cast("long"), F.xxhash64(doc_id, text)
    )
    return [numeric_id.alias("owner"), F.crc32(text).alias("checksum")]


def _rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Compute the polynomial hash of the window at each start index using prefix sums."""
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverse_powers = np.full(len(hashes), pow(base, -1, 1 << 64), np.uint64).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and one representative per distinct key."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_representative = np.ones(len(keys), bool)
    is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
    is_representative[order[match_idx + 1]] = False
    return is_duplicate, is_representative


def _hash_windows(
    width: int, shuffle: PackedShuffle, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Hash the windows of each text batch and route each distinct window to its bucket once.

    Windows that repeat within a batch are already known duplicates. Their occurrences are partitioned by
    document and batch instead, so a very common passage does not cause bucket skew.
    """
    for texts, rows in iter_text_batches(batches):
        words = split_words(texts)
        hashes = words.hashes()
        starts = np.flatnonzero(words.remaining >= width)
        keys = np.maximum(_rabin_karp(hashes, starts, width, KEY_BASE), _REPEATED + 1)
        bucket_hashes = _rabin_karp(hashes, starts, width, BUCKET_BASE)
        is_duplicate, is_representative = _find_duplicate_keys(keys)

        emit_idx = np.concatenate(
            [np.flatnonzero(is_representative), np.flatnonzero(is_duplicate)]
        )
        keys = keys[emit_idx]
        bucket_hashes = bucket_hashes[emit_idx]
        starts = starts[emit_idx]
        row_idx = words.owners[starts]
        doc_ids = rows["owner"].to_numpy()[row_idx]
        checksums = rows["checksum"].to_numpy()[row_idx]
        dups = slice(np.count_nonzero(is_representative), None)
        keys[dups], bucket_hashes[dups] = (
            _REPEATED,
            _hash_document_keys(doc_ids[dups], checksums[dups]) + bucket_hashes.sum(),
        )
        typed_columns = zip(
            (keys, doc_ids, checksums, starts - words.bounds[row_idx]), _WINDOW_DTYPES
        )
        yield shuffle.pack(
            bucket_hashes,
            [values.astype(dtype, copy=False) for values, dtype in typed_columns],
        )


def _route_repeated_windows(
    width: int, shuffle: PackedShuffle, _: int, keys: np.ndarray, *places: np.ndarray
) -> tuple:
    """Merge a bucket's duplicate windows into intervals and repartition them by document."""
    is_duplicate = _find_duplicate_keys(keys)[0] | (keys == _REPEATED)
    doc_ids, checksums, starts = (values[is_duplicate] for values in places)
    intervals = _merge(doc_ids, checksums, starts, starts + width)
    return shuffle.pack(_hash_document_keys(*intervals[:2]), intervals)


def _group_intervals_by_document(_: int, *intervals: np.ndarray) -> tuple:
    doc_ids, checksums, starts, ends = _merge(*intervals)
    offsets = np.flatnonzero(_is_document_start(doc_ids, checksums))
    removed = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return (
        doc_ids[offsets],
        checksums[offsets],
        pa.LargeListArray.from_arrays([*offsets, len(starts)], removed),
    )


def _hash_document_keys(doc_ids: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return combine_hashes(doc_ids.view(np.uint64), checksums.astype(np.uint64))


def _is_document_start(doc_ids: np.ndarray, checksums: np.ndarray) -> np.ndarray:
    return np.append(
        True, (doc_ids[1:] != doc_ids[:-1]) | (checksums[1:] != checksums[:-1])
    )[: len(doc_ids)]


def _merge(*intervals: np.ndarray) -> list[np.ndarray]:
    """Sort ``_INTERVAL_DTYPES`` records and merge overlapping or adjacent intervals within each document."""
    order = np.lexsort(intervals[2::-1])
    doc_ids, checksums, starts, ends = (values[order] for values in intervals)
    # Offset each document into a disjoint range, so that one running maximum works across all documents.
    doc_offsets = _is_document_start(doc_ids, checksums).cumsum() << 32
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    is_start = doc_offsets + starts > np.append(0, max_ends)[:-1]
    return [
        doc_ids[is_start],
        checksums[is_start],
        starts[is_start],
        max_ends[np.roll(is_start, -1)].astype(np.int32),
    ]


def _remove_intervals(texts: list[bytes], rows: pa.RecordBatch) -> tuple:
    words = split_words(texts)
    removed_counts = []
    kept_texts = []
    for row_idx, intervals in enumerate(rows["removed"].to_pylist()):
        starts = words.starts[words.bounds[row_idx] : words.bounds[row_idx + 1]]
        position = words.text_starts[row_idx]
        end = words.text_starts[row_idx + 1] - 1
        segments = []
        for interval in intervals:
            segments.append(words.data[position : starts[interval["start"]]])
            position = starts[interval["end"]] if interval["end"] < len(starts) else end
        kept_texts.append(
            b"".join([*segments, words.data[position:end]]).decode(errors="replace")
        )
        removed_counts.append(
            sum(interval["end"] - interval["start"] for interval in intervals)
        )
    return words.counts, removed_counts, kept_texts
