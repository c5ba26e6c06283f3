"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a broadcast hash table of token lengths for frequent pre-tokens, probed one whole batch
at a time. Misses fall back to the second tier, a per-worker cache in front of the tokenizer.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from countersign.llm.arrays import combine_hashes, sizes_to_offsets
from countersign.llm.pretokens import PieceEncoder, broadcast_encoder
from countersign.llm.tasks import (
    map_batches,
    iter_text_batches,
    utf8_column,
    with_text_results,
)

# Each slot takes 17 bytes, so the table is 9 MB regardless of corpus size.
TABLE_SLOTS = 1 << 19
KEY_BYTES = 15
SAMPLE_TASKS = 4
SAMPLE_PIECES = TABLE_SLOTS // 4

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class TokenLengthTable:
    """Hash table of token lengths by pre-token. Slots store the key bytes, so collisions never cause false hits."""

    def __init__(self, pieces: list[bytes], lengths: np.ndarray):
        """Build the table, keeping the first of any ``pieces`` that hash to the same slot."""
        low, high, slots = self._keys(
            b"".join(pieces), sizes_to_offsets([len(piece) for piece in pieces])
        )
        slots, first_idx = np.unique(slots, return_index=True)
        self._low, self._high = np.zeros((2, TABLE_SLOTS), np.uint64)
        self._lengths = np.zeros(TABLE_SLOTS, np.uint8)
        self._low[slots], self._high[slots], self._lengths[slots] = (
            low[first_idx],
            high[first_idx],
            lengths[first_idx],
        )

    def lookup(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's token length and the indexes of the misses, whose lengths are undefined."""
        low, high, slots = self._keys(data, offsets)
        is_miss = (self._low[slots] != low) | (self._high[slots] != high)
        return self._lengths[slots].astype(np.int64), np.flatnonzero(is_miss)

    @staticmethod
    def _keys(
        data: bytes, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack each pre-token's first ``KEY_BYTES`` bytes and size into two 64-bit words, and compute its slot."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        uint64_view = np.ndarray(len(data) + 9, "<u8", data + bytes(16), strides=1)
        low = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = (
            uint64_view[starts + 8]
            & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, KEY_BYTES - 8)]
        )
        high |= np.minimum(sizes, KEY_BYTES + 1).astype(np.uint64) << 56
        return low, high, combine_hashes(low, high).view(np.int64) & (TABLE_SLOTS - 1)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sample_rows: int = 10_000,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens`` for each row's full text; both are 0 for null.

    Counts match the tokenizer's output without added special tokens. Frequent pre-tokens are estimated from a
    random sample of about ``sample_rows`` rows, which affects only performance.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    table = spark.sparkContext.broadcast(
        build_frequent_length_table(
            docs.select(utf8_column(text_col)), encoder, sample_rows
        )
    )
    schema = "n_bytes long, n_tokens long"
    return with_text_results(
        docs,
        [utf8_column(text_col)],
        schema,
        lambda texts, _: _count(texts, encoder.value, table.value),
    )


def build_frequent_length_table(
    texts: DataFrame, encoder: Broadcast, sample_rows: int
) -> TokenLengthTable:
    """Build the first-tier table. Each of ``SAMPLE_TASKS`` tasks returns at most ``SAMPLE_PIECES`` pre-tokens."""
    sample_df = texts.sample(
        min(1.0, sample_rows / max(texts.count(), 1)), seed=0
    ).repartition(SAMPLE_TASKS)
    counts = map_batches(
        sample_df,
        "piece binary, length int, uses long",
        partial(_find_frequent_pieces, encoder),
    ).toArrow()
    totals = (
        counts.filter(pc.field("length") < 256)
        .group_by(["piece", "length"])
        .aggregate([("uses", "sum")])
    )
    totals = totals.sort_by([("uses_sum", "descending")])
    return TokenLengthTable(totals["piece"].to_pylist(), totals["length"].to_numpy())


def _find_frequent_pieces(
    encoder: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    top_k = pa.table(
        {"values": pa.array([], pa.large_binary()), "counts": pa.array([], pa.int64())}
    )
    for texts, _ in iter_text_batches(batches):
        batch_counts = pa.Table.from_struct_array(
            encoder.value.cut(texts).array().value_counts()
        )
        batch_counts = batch_counts.filter(
            pc.binary_length(pc.field("values")) <= KEY_BYTES
        )
        top_k = pa.concat_tables([top_k, batch_counts]).group_by(
            "values", use_threads=False
        )
        top_k = top_k.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )
        top_k = top_k.sort_by([("counts", "descending")])[:SAMPLE_PIECES]
    pieces = top_k["values"].combine_chunks()
    yield [pieces, _lengths(encoder.value, pieces), top_k["counts"].combine_chunks()]


def _lengths(encoder: PieceEncoder, pieces: pa.Array) -> np.ndarray:
    token_ids = encoder.encode(pieces)
    return (pc.binary_length(token_ids.dictionary).to_numpy() // 4)[
        token_ids.indices.to_numpy()
    ]


def _count(texts: list[bytes], encoder: PieceEncoder, table: TokenLengthTable) -> tuple:
    pieces = encoder.cut(texts)
    lengths, miss_idx = table.lookup(pieces.data, pieces.cuts)
    lengths[miss_idx] = _lengths(encoder, pieces.array().take(miss_idx))
    return [len(text) for text in texts], np.diff(
        sizes_to_offsets(lengths)[pieces.bounds]
    )
