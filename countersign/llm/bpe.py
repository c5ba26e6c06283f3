"""BPE encoding and decoding, with cached token ids for chunks shared across documents.

Texts are split by content-defined chunking with a rolling hash, so a shared passage produces the same
chunks regardless of its position. Spark counts chunk hashes across the corpus, and each shared chunk is
encoded once into a table that workers memory-map. Only hashes and shared chunks are shuffled.

A chunk boundary may fall inside a token, so the text around it is re-encoded over a window that expands
until it ends on a guaranteed pre-token boundary and its last piece exactly matches the chunk's cached ids.
If they never match, the whole chunk is re-encoded. The result is always identical to the tokenizer's output.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from countersign.llm.arrays import (
    mix64,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from countersign.llm.mapped import ShardedHashTable, write_shard
from countersign.llm.pretokens import PieceEncoder, Pieces, broadcast_encoder
from countersign.llm.shuffles import bucket_column, choose_bucket_count
from countersign.llm.tasks import (
    TEXT_BATCH_BYTES,
    column,
    map_batches,
    iter_text_batches,
    utf8_column,
    with_text_results,
)
from countersign.sources.files import qualify_path
from countersign.stores.scratch import materialize, new_scratch_dir

MIN_CHUNK, MEAN_GAP, MAX_CHUNK = 128, 384, 2048

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_SHARD_SCHEMA = "shard int, path string"


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    with_decoded: bool = False,
    max_shared_chunks: int = 4_000_000,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``n_tokens`` and ``token_ids``, packing the ids as little-endian unsigned 32-bit integers.

    Each row's full text is encoded without adding special tokens; null is treated as empty. ``with_decoded``
    adds the output of ``decode`` in the same pass. ``max_shared_chunks`` caps the cache of the most frequent
    chunks (about 2.5 GB by default); all other chunks are encoded inline.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    table = encode_shared_chunks(
        docs.select(utf8_column(text_col)), encoder, max_shared_chunks
    )
    broadcast_table = spark.sparkContext.broadcast(table)

    def encode_batch(texts: list[bytes], _: pa.RecordBatch) -> list:
        ids = encode_with_chunks(texts, encoder.value, broadcast_table.value)
        return [
            [len(packed) // 4 for packed in ids],
            ids,
            *([encoder.value.decode(ids)] if with_decoded else []),
        ]

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    # Use smaller batches because token ids and decoded text need memory on top of the usual arrays.
    return with_text_results(
        docs, [utf8_column(text_col)], schema, encode_batch, TEXT_BATCH_BYTES // 4
    )


def decode(
    encoded: DataFrame, tokenizer_path: str | None = None, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the decoded text, keeping special tokens. Null decodes to an empty string."""
    encoder = broadcast_encoder(encoded.sparkSession, tokenizer_path)
    ids = F.coalesce(column(ids_col), F.lit(b"")).alias("text")
    return with_text_results(
        encoded,
        [ids],
        "decoded string",
        lambda sequences, _: [encoder.value.decode(sequences)],
    )


@dataclass(frozen=True)
class Chunks:
    """Chunk ``i`` is ``data[cuts[i]:cuts[i + 1]]``; its 128-bit hash is split into ``keys[i]`` and ``checks[i]``."""

    data: bytes
    cuts: np.ndarray
    keys: np.ndarray
    checks: np.ndarray

    def find(self, table: ShardedHashTable) -> Iterator[tuple[int, dict, int]]:
        """Yield ``(chunk index, shard, position in shard)`` for each chunk whose key is in the table."""
        order = np.argsort(self.keys)
        for shard, matches, positions in table.find(self.keys[order]):
            for chunk, position in zip(order[matches].tolist(), positions.tolist()):
                yield chunk, shard, position


def split_into_chunks(texts: list[bytes]) -> Chunks:
    """Split at the end of each text and where the gear hash of the last 16 bytes is below a threshold."""
    data = b"".join(texts)
    rolling_hash = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for span in (1, 2, 4, 8):
        rolling_hash[span:] += rolling_hash[:-span] << span
    candidates = iter(
        (np.flatnonzero(rolling_hash < (1 << 16) // MEAN_GAP) + 1).tolist()
    )
    boundaries, candidate = [0], 0
    for end in sizes_to_offsets([len(text) for text in texts]).tolist():
        while boundaries[-1] < end:
            while candidate < boundaries[-1] + MIN_CHUNK:
                candidate = next(candidates, len(data) + MIN_CHUNK)
            boundaries.append(min(candidate, boundaries[-1] + MAX_CHUNK, end))
    digests = b"".join(
        [
            xxh3_128_digest(data[start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
    )
    return Chunks(
        data,
        np.array(boundaries),
        *np.frombuffer(digests, np.uint64).reshape(-1, 2).T.copy(),
    )


def encode_shared_chunks(
    texts: DataFrame, encoder: Broadcast, max_chunks: int
) -> ShardedHashTable:
    """Build a token id lookup table for repeated chunks, keeping up to ``max_chunks`` of the most frequent."""
    spark = texts.sparkSession
    counts_df = (
        map_batches(texts, "key long", _compute_chunk_keys)
        .groupBy("key")
        .agg(F.count("*").alias("uses"))
    )
    # Bucketing chunks by log2 of their frequency limits the collected histogram to 63 rows.
    shared_df = materialize(
        counts_df.filter("uses > 1").selectExpr("key", "floor(log2(uses)) AS tier"),
        "chunks",
    )
    tiers, n_chunks = [], 0
    for tier, count in sorted(
        shared_df.groupBy("tier").count().collect(), reverse=True
    ):
        if n_chunks + count > max_chunks:
            break
        tiers, n_chunks = [*tiers, tier], n_chunks + count
    if not n_chunks:
        return ShardedHashTable(1, {})

    n_shards = choose_bucket_count(spark, n_chunks * MAX_CHUNK)
    folder = qualify_path(spark, new_scratch_dir(spark, "encoded-chunks"))

    def write_table(df: DataFrame, writer: Callable) -> ShardedHashTable:
        sharded_df = df.withColumn(
            "shard", bucket_column("key", n_shards)
        ).repartitionById(n_shards, "shard")
        return ShardedHashTable(
            n_shards,
            dict(
                map_batches(
                    sharded_df, _SHARD_SCHEMA, partial(writer, folder)
                ).collect()
            ),
        )

    selected_keys = write_table(
        shared_df.filter(F.col("tier").isin(tiers)).select("key"), _write_key_shard
    )
    chunks_df = map_batches(
        texts,
        "key long, check long, chunk binary",
        partial(_extract_selected_chunks, selected_keys),
    )
    return write_table(chunks_df, partial(_write_token_id_shard, encoder))


def encode_with_chunks(
    texts: list[bytes], encoder: PieceEncoder, table: ShardedHashTable
) -> list[bytes]:
    """Encode each text, reusing cached token ids for the chunks found in ``table``."""
    chunks = split_into_chunks(texts)
    pieces = encoder.cut(texts)
    first_pieces, last_pieces = _find_interior_pieces(pieces, chunks.cuts)
    cache_hits = {
        chunk: shard["ids"][
            shard["offsets"][position] : shard["offsets"][position + 1]
        ].tobytes()
        for chunk, shard, position in chunks.find(table)
        if shard["checks"][position] == chunks.checks[chunk]
        and last_pieces[chunk] - first_pieces[chunk] > 1
    }
    while True:
        reused = np.array(sorted(cache_hits), np.int64)
        first = first_pieces[reused]
        last = last_pieces[reused]
        encode_mask = np.ones(len(pieces.cuts) - 1, bool)
        encode_mask[concat_ranges(first + 1, last - first - 1)] = False
        ids, offsets = _encode_pieces(encoder, pieces, encode_mask)
        spliced_sizes = np.zeros(len(encode_mask), np.int64)
        parts = []
        cursor = 0
        for chunk, piece, start, tail_start, end in np.column_stack(
            [reused, first, offsets[first], offsets[last], offsets[last + 1]]
        ).tolist():
            cached_ids = cache_hits[chunk]
            head = ids[start:tail_start]
            tail = ids[tail_start:end]
            if (
                len(cached_ids) >= end - start
                and cached_ids.startswith(head)
                and cached_ids.endswith(tail)
            ):
                parts += [ids[cursor:start], cached_ids]
                spliced_sizes[piece], cursor = len(cached_ids) - (end - start), end
            else:
                del cache_hits[chunk]
        if len(cache_hits) == len(reused):
            ids, offsets = (
                b"".join([*parts, ids[cursor:]]),
                (offsets + sizes_to_offsets(spliced_sizes))[pieces.bounds],
            )
            return [
                ids[start:end]
                for start, end in zip(offsets.tolist(), offsets[1:].tolist())
            ]


def _find_interior_pieces(
    pieces: Pieces, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the first and last piece strictly inside each chunk; these are context-independent."""
    return (
        np.searchsorted(pieces.cuts, boundaries[:-1], "right"),
        np.searchsorted(pieces.cuts, boundaries[1:]) - 2,
    )


def _encode_pieces(
    encoder: PieceEncoder, pieces: Pieces, mask: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated token ids of the pieces selected by ``mask``, and every piece's byte offset."""
    ids = encoder.encode(pieces.array().filter(mask)).dictionary_decode()
    offsets = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)
    return ids.buffers()[2][: offsets[-1]].to_pybytes(), offsets[sizes_to_offsets(mask)]


def _compute_chunk_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for texts, _ in iter_text_batches(batches):
        yield [split_into_chunks(texts).keys.view(np.int64)]


def _extract_selected_chunks(
    wanted: ShardedHashTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the hashes and bytes of the chunks whose keys are in ``wanted``, deduplicated per task."""
    seen = set()
    for texts, _ in iter_text_batches(batches):
        chunks = split_into_chunks(texts)
        unseen = {
            chunks.keys[chunk]: chunk
            for chunk, *_ in chunks.find(wanted)
            if chunks.keys[chunk] not in seen
        }
        seen.update(unseen)
        indexes = np.fromiter(unseen.values(), int)
        contents = [
            chunks.data[start:end]
            for start, end in zip(chunks.cuts[indexes], chunks.cuts[indexes + 1])
        ]
        yield [
            chunks.keys[indexes].view(np.int64),
            chunks.checks[indexes].view(np.int64),
            contents,
        ]


def _write_key_shard(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    if batches := list(batches):
        keys = np.sort(
            np.concatenate([batch["key"] for batch in batches]).view(np.uint64)
        )
        yield [batches[0]["shard"][:1], [write_shard(folder, keys)]]


def _write_token_id_shard(
    encoder: Broadcast, folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Encode the interior pieces of a shard's distinct chunks and write the shard."""
    shard, chunks_by_key = None, {}
    for batch in batches:
        shard = batch["shard"][:1]
        keys = batch["key"].to_numpy().view(np.uint64).tolist()
        chunks_by_key.update(
            zip(keys, zip(batch["check"].to_pylist(), batch["chunk"].to_pylist()))
        )
    if not chunks_by_key:
        return
    keys = sorted(chunks_by_key)
    id_buffers = []
    sizes = []
    checks, contents = zip(*map(chunks_by_key.get, keys))
    lengths = np.fromiter(map(len, contents), np.int64)
    for batch_slice in iter_batch_slices(lengths, TEXT_BATCH_BYTES):
        pieces = encoder.value.cut(list(contents[batch_slice]))
        first, last = _find_interior_pieces(
            pieces, sizes_to_offsets(lengths[batch_slice])
        )
        interior_mask = np.zeros(len(pieces.cuts) - 1, bool)
        interior_mask[concat_ranges(first, np.maximum(last - first + 1, 0))] = True
        ids, offsets = _encode_pieces(encoder.value, pieces, interior_mask)
        id_buffers.append(ids)
        sizes.append(np.diff(offsets[pieces.bounds]))
    arrays = {
        "checks": np.array(checks, np.int64).view(np.uint64),
        "offsets": sizes_to_offsets(np.concatenate(sizes)),
        "ids": np.frombuffer(b"".join(id_buffers), np.uint8),
    }
    yield [shard, [write_shard(folder, np.array(keys, np.uint64), **arrays)]]
