"""Near-duplicate detection with SimHash fingerprints and a Gray-order hierarchical index.

If the bits are split into ``d + m`` blocks, fingerprints within Hamming distance ``d`` match on at least ``m``
blocks. For each combination of ``m`` blocks, the distinct fingerprints are permuted to put those blocks first
and sorted by Gray rank, so that neighbours share many bits. The sorted entries are split into pages, and each
page is indexed as a tree. A node stores the bits common to all its descendants as a mask and a pattern.
Differences between two nodes' patterns only accumulate with depth, so a node pair and its subtrees are pruned
once they differ in more than ``d`` bits or in the leading blocks. ``m`` grows with the corpus size, so that
each page is compared with few others.

Spark sorts the fingerprints and prunes page pairs; tasks traverse the trees of the remaining candidate pairs.
A large cluster of near-duplicates just spans more pages, and exact duplicates collapse to one fingerprint.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, combinations, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from countersign.llm.arrays import concat_ranges
from countersign.llm.components import EDGE_SCHEMA, connected_components, union_pairs
from countersign.llm.shuffles import runs, salted_left_join
from countersign.llm.tasks import column, map_batches, utf8_column, with_text_results
from countersign.llm.words import split_words
from countersign.stores.scratch import materialize

SEED = 42
FAN_OUT = 4
MAX_LEADING_BLOCKS = 4
PAGE_PAIRS_PER_TASK = 256
NODE_PAIR_BATCH_SIZE = 1 << 15

_ENTRY_SCHEMA = "layout int, entry long, gray_rank long"
_PAGE_SCHEMA = "layout int, page long, edge_keys array<long>, mask long, pattern long, entries binary"
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text_col: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is treated
    as a single shingle. Null texts and texts without words get a fingerprint of zero.
    """
    return with_text_results(
        docs,
        [utf8_column(text_col)],
        "fingerprint long",
        lambda texts, _: [_compute_fingerprints(texts, shingle_words)],
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster rows into connected components of fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row, including duplicates, with ``doc_id``, ``text_hash`` (distinguishes rows that
    share an id), ``fingerprint``, ``root`` (the cluster's representative fingerprint) and ``component_id`` (its
    smallest non-null id). Texts without words form one cluster. Other columns are ignored, and empty input
    produces empty output.
    """
    if shingle_words < 1 or page_size < 1 or not 0 <= max_distance <= 32:
        raise ValueError(
            "shingles and pages cannot be empty, and the distance must be from 0 to 32"
        )
    texts = docs.select(column(id_col).alias("doc_id"), utf8_column(text_col))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    hashed_df = materialize(
        with_fingerprints(texts, shingle_words).drop("text"), "fingerprints"
    )
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "fingerprints",
    )

    layouts = BlockPermutations.fitting(distinct_df.count(), max_distance, page_size)
    roots = connected_components(
        build_fingerprint_edges(distinct_df, layouts, page_size)
    )
    components = distinct_df.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = components.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = salted_left_join(
        components.drop("first_id"), component_ids, "root", F.col("fingerprint")
    )
    clustered_df = salted_left_join(hashed_df, clusters, "fingerprint", F.col("doc_id"))
    return clustered_df.select(
        "doc_id", "text_hash", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, choosing the smallest id (nulls last)."""
    clusters = cluster_near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    min_id_groups = clusters.filter("doc_id <=> component_id").groupBy(
        "root", F.xxhash64("doc_id").alias("id_hash")
    )
    canonical_df = min_id_groups.agg(F.min("text_hash").alias("text_hash"))
    join_keys = ["id_hash", "text_hash"]
    keyed_df = docs.select(
        F.xxhash64(column(id_col)), F.xxhash64(utf8_column(text_col)), F.struct("*")
    ).toDF(*join_keys, "row")
    return (
        keyed_df.dropDuplicates(join_keys)
        .join(canonical_df, join_keys, "left_semi")
        .select("row.*")
    )


@dataclass(frozen=True)
class BlockPermutations:
    """Permutations (layouts) of a fingerprint's bit blocks, one per combination of ``leading`` blocks."""

    max_distance: int
    leading: int

    @classmethod
    def fitting(cls, num_fingerprints: int, max_distance: int, page_size: int) -> Self:
        """Choose the fewest leading blocks for which unrelated fingerprints sharing a prefix fit in one page."""
        candidates = [
            cls(max_distance, leading) for leading in range(1, MAX_LEADING_BLOCKS + 1)
        ]
        return next(
            (c for c in candidates if num_fingerprints >> c.key_bits <= page_size),
            candidates[-1],
        )

    @property
    def key_bits(self) -> int:
        return self.leading * (64 // (self.max_distance + self.leading))

    @cached_property
    def moves(self) -> list[list[tuple[int, int, int]]]:
        """The (width, bit offset in the fingerprint, bit offset in the entry) of each block, per layout."""
        num_blocks = self.max_distance + self.leading
        blocks = [
            (end - start, start)
            for start, end in pairwise(
                64 * n // num_blocks for n in range(num_blocks + 1)
            )
        ]
        orders = (
            [*(b for b in blocks if b not in prefix), *prefix]
            for prefix in combinations(blocks, self.leading)
        )
        return [
            [
                (*block, offset)
                for block, offset in zip(
                    order, accumulate((width for width, _ in order), initial=0)
                )
            ]
            for order in orders
        ]

    def entries(self, fingerprints: np.ndarray, layout: int) -> np.ndarray:
        return sum(
            (fingerprints >> src & (1 << width) - 1) << dst
            for width, src, dst in self.moves[layout]
        )

    def fingerprints(self, entries: np.ndarray, layout: int) -> np.ndarray:
        return sum(
            (entries >> dst & (1 << width) - 1) << src
            for width, src, dst in self.moves[layout]
        )


def build_fingerprint_edges(
    distinct_df: DataFrame, layouts: BlockPermutations, page_size: int
) -> DataFrame:
    """Build ``EDGE_SCHEMA`` edges with the same connected components as an all-pairs ``fingerprint`` comparison."""
    entries = map_batches(
        distinct_df.select("fingerprint"),
        _ENTRY_SCHEMA,
        partial(_permute_fingerprints, layouts),
    )
    sorted_df = entries.repartitionByRange("layout", "gray_rank").sortWithinPartitions(
        "layout", "gray_rank"
    )
    pages = materialize(
        map_batches(
            sorted_df,
            _PAGE_SCHEMA,
            partial(_split_into_pages, layouts.key_bits, page_size),
        ),
        "pages",
    )

    # Two pages can share a key prefix only if it appears at a boundary of both.
    left_headers = pages.selectExpr(
        "layout", "page", "mask", "pattern", "explode(edge_keys) AS key"
    )
    right_headers = left_headers.toDF(
        "layout", "other", "other_mask", "other_pattern", "key"
    )
    within_distance = f"bit_count((pattern ^ other_pattern) & mask & other_mask) <= {layouts.max_distance}"
    pairs = left_headers.join(right_headers, ["layout", "key"]).filter(
        f"page <= other AND {within_distance}"
    )
    pairs = materialize(
        pairs.select("layout", "page", "other").distinct(), "page-pairs"
    )

    page_entries = pages.select("layout", "page", "entries")
    joined_df = pairs.join(page_entries, ["layout", "page"])
    joined_df = joined_df.join(
        page_entries.toDF("layout", "other", "other_entries"), ["layout", "other"]
    )
    num_partitions = max(
        distinct_df.sparkSession.sparkContext.defaultParallelism,
        pairs.count() // PAGE_PAIRS_PER_TASK,
    )
    return map_batches(
        joined_df.repartition(num_partitions),
        EDGE_SCHEMA,
        partial(_build_page_edges, layouts),
    )


def _compute_fingerprints(texts: list[bytes], shingle_words: int) -> np.ndarray:
    words = split_words([b" ".join(text.split()) for text in texts], lower=True)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    first_word = concat_ranges(words.bounds[:-1], shingle_counts)
    last_word = (
        first_word
        + np.repeat(np.minimum(words.counts, shingle_words), shingle_counts)
        - 1
    )
    data = words.data
    spans = zip(words.starts[first_word].tolist(), words.ends[last_word].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], SEED) for start, end in spans], "<u8"
    )

    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _permute_fingerprints(
    layouts: BlockPermutations, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for layout in range(len(layouts.moves)):
            gray_rank = entries = layouts.entries(
                batch["fingerprint"].to_numpy().view(np.uint64), layout
            )
            for shift in (1, 2, 4, 8, 16, 32):
                gray_rank = gray_rank ^ (gray_rank >> shift)
            yield np.full(len(entries), layout), entries.view(np.int64), gray_rank.view(
                np.int64
            )


def _split_into_pages(
    key_bits: int, page_size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    """Split sorted entries into pages, using each page's first entry as its id."""
    for batch in batches:
        pages = []
        for layout, run in runs(batch["layout"].to_numpy()):
            entries = batch["entry"].to_numpy()[run]
            for page in np.array_split(entries, math.ceil(len(entries) / page_size)):
                and_bits = np.bitwise_and.reduce(page)
                or_bits = np.bitwise_or.reduce(page)
                boundary_keys = np.unique(page[[0, -1]] >> (64 - key_bits))
                pages.append(
                    (
                        layout,
                        page[0],
                        boundary_keys,
                        ~(and_bits ^ or_bits),
                        and_bits,
                        page.tobytes(),
                    )
                )
        if pages:
            yield list(zip(*pages))


def _build_page_edges(
    layouts: BlockPermutations, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield a spanning forest of the matches in each page pair, so dense clusters produce few edges."""
    for batch in batches:
        for layout, left, right in zip(
            batch["layout"].to_pylist(), batch["entries"], batch["other_entries"]
        ):
            left, right = (
                np.frombuffer(page.as_py(), np.uint64) for page in (left, right)
            )
            entries, inverse = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(entries))
            for left_idx, right_idx in _find_close_pairs(
                left, right, layouts.key_bits, layouts.max_distance
            ):
                union_pairs(roots, inverse[left_idx], inverse[len(left) + right_idx])
            fingerprints = layouts.fingerprints(entries, layout).view(np.int64)
            is_non_root = roots != np.arange(len(roots))
            yield fingerprints[is_non_root], fingerprints[roots[is_non_root]]


def _build_mask_tree(
    entries: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the masks and patterns of each tree level, from the leaves up to the root."""
    levels, and_bits, or_bits = [], entries, entries
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        offsets = np.arange(0, len(and_bits), FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, offsets)
        or_bits = np.bitwise_or.reduceat(or_bits, offsets)
    return levels


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, key_bits: int, max_distance: int
) -> Iterator[tuple]:
    """Traverse both pages' trees and yield indexes of entry pairs within ``max_distance`` that share a prefix."""
    height = math.ceil(math.log(max(len(left), len(right)) + 1, FAN_OUT))
    left_tree = _build_mask_tree(left, height)
    right_tree = _build_mask_tree(right, height)
    same_page = left[0] == right[0]
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_idx, right_idx = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_tree[level],
            right_tree[level],
        )
        is_valid = (
            (left_idx < len(left_masks))
            & (right_idx < len(right_masks))
            & ~(same_page & (left_idx > right_idx))
        )
        left_idx = left_idx[is_valid]
        right_idx = right_idx[is_valid]
        diff_bits = (
            (left_patterns[left_idx] ^ right_patterns[right_idx])
            & left_masks[left_idx]
            & right_masks[right_idx]
        )
        is_close = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits >> (64 - key_bits) == 0
        )
        left_idx = left_idx[is_close]
        right_idx = right_idx[is_close]
        if level == 0:
            yield left_idx, right_idx
            continue
        left_idx = (left_idx[:, None] * FAN_OUT + left_child).ravel()
        right_idx = (right_idx[:, None] * FAN_OUT + right_child).ravel()
        for start in range(0, len(left_idx), NODE_PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + NODE_PAIR_BATCH_SIZE)
            stack.append((level - 1, left_idx[batch_slice], right_idx[batch_slice]))
