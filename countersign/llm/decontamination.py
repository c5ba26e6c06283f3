"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that contains
``r`` of a window's ``s`` shingles must contain at least one of any ``s - r + 1`` of them. Shingles are therefore
sorted by ascending corpus frequency, and only that prefix is joined with the documents. For full containment,
the prefix is just the rarest shingle. Each match determines a candidate start position for the window. Length
and position filters prune candidates that do not fit the document, and the rest are verified word by word.

The benchmark is broadcast in blocks of bounded size, so documents are never shuffled, no matter how many
of them share a passage.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.arrays import (
    KeySet,
    combine_hashes,
    sizes_to_offsets,
    iter_batch_slices,
    concat_ranges,
    sorted_distinct,
)
from countersign.llm.tasks import (
    column,
    map_batches,
    iter_text_batches,
    utf8_column,
    with_text_results,
)
from countersign.llm.words import ALPHANUMERIC, Words, split_words
from countersign.stores.scratch import materialize

SHINGLE_WORDS = 3
# A block's index uses about 150 bytes per word.
BLOCK_WORDS = 400_000
CANDIDATE_BATCH_SIZE = 1 << 18

_UNKNOWN, _PADDING = -1, -2
_RESULT_SCHEMA = "n_words long, n_hit long, hits array<struct<start: int, end: int>>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    block_words: int = BLOCK_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than ``window_words`` words forms a single window; items with
    no words or a null id are skipped. A span matches if it contains at least ``min_containment`` of the window's
    shingles at the same offsets, so the default requires an exact word-for-word match.

    Returns every row with these columns added or replaced: ``n_words`` (0 for null text), ``n_hit``, ``hits``
    (maximal zero-based, half-open intervals of word positions) and ``item_ids`` (distinct, sorted as strings).
    """
    if not 1 <= window_words <= block_words or not 0 < min_containment <= 1:
        raise ValueError(
            "a window needs from one word to a block of them, and containment must be in (0, 1]"
        )
    sc = docs.sparkSession.sparkContext
    inputs = [utf8_column(text_col)]
    for block_idx, block in enumerate(
        _iter_benchmark_blocks(benchmark, window_words, block_words)
    ):
        if block_idx:
            # Materialize between blocks so that a task holds only one block's index at a time.
            docs = materialize(docs, "contamination")
            inputs = [utf8_column(text_col), F.col("hits"), F.col("item_ids")]
        index = WindowIndex(block, window_words)
        index.choose_prefixes(
            _count_corpus_shingles(docs.select(utf8_column(text_col)), index),
            min_containment,
        )
        docs = with_text_results(
            docs,
            inputs,
            _RESULT_SCHEMA,
            partial(_mark_contamination, sc.broadcast(index)),
        )
    return docs


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, leaving the input columns unchanged."""
    wrapped_docs = docs.select(
        F.struct("*").alias("row"), column(text_col).alias("text")
    )
    return (
        find_contamination(wrapped_docs, benchmark, window_words)
        .filter("n_hit = 0")
        .select("row.*")
    )


class WindowIndex:
    """Index of the distinct windows in a block of benchmark items, stored as rows of word ids."""

    def __init__(self, items: list[tuple[str, bytes]], window_words: int):
        self.names = [item_id for item_id, _ in items]
        words = split_words([text for _, text in items])
        encoded = words.array().dictionary_encode()
        self.vocabulary = encoded.dictionary
        word_ids = encoded.indices.to_numpy()

        sizes = np.minimum(words.counts, window_words)[words.owners]
        starts = np.flatnonzero(words.remaining >= sizes)
        rows = word_ids.take(starts[:, None] + np.arange(window_words), mode="clip")
        rows[np.arange(window_words) >= sizes[starts, None]] = _PADDING
        self.windows, first_idx, window_ids = np.unique(
            rows, axis=0, return_index=True, return_inverse=True
        )
        self.sizes = sizes[starts[first_idx]]
        self.items = _RaggedArray(
            window_ids.ravel(), len(first_idx), words.owners[starts]
        )

        self.shingle_sizes = np.minimum(self.sizes, SHINGLE_WORDS)
        self.shingle_counts = self.sizes - self.shingle_sizes + 1
        hashes_by_size = np.array(list(_hash_shingles(word_ids)))
        positions = concat_ranges(starts[first_idx], self.shingle_counts)
        keys = hashes_by_size[
            np.repeat(self.shingle_sizes, self.shingle_counts) - 1, positions
        ]
        keys, shingle_ids = np.unique(keys, return_inverse=True)
        self.keys = KeySet(keys)
        self._shingles = shingle_ids.astype(np.int32)

    def choose_prefixes(self, frequencies: np.ndarray, min_containment: float) -> None:
        """Index each window by enough of its rarest shingles that any match must contain at least one."""
        self.required = np.maximum(
            np.ceil(min_containment * self.shingle_counts - 1e-9), 1
        ).astype(np.int32)
        window_ids = np.repeat(
            np.arange(len(self.sizes), dtype=np.int32), self.shingle_counts
        )
        offsets = concat_ranges(
            np.zeros(len(self.sizes), np.int64), self.shingle_counts
        ).astype(np.int32)
        # Break ties by preferring the shingle that appears in fewer windows.
        window_counts = np.bincount(self._shingles, minlength=len(frequencies))
        by_rarity = np.lexsort(
            (window_counts[self._shingles], frequencies[self._shingles], window_ids)
        )
        prefix = by_rarity[offsets <= (self.shingle_counts - self.required)[window_ids]]
        entries = np.column_stack([window_ids[prefix], offsets[prefix]])
        self.postings = _RaggedArray(self._shingles[prefix], len(frequencies), entries)

    def read(
        self, texts: list[bytes]
    ) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize the texts and return their words, word ids, and the positions and ids of matching shingles."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        word_ids = (
            pc.index_in(words.array(), self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        matches = [np.zeros((2, 0), np.int64)]
        for size, keys in enumerate(_hash_shingles(word_ids), 1):
            if size in self.shingle_sizes:
                candidates = np.array(self.keys.find(keys))
                matches.append(candidates[:, words.remaining[candidates[0]] >= size])
        return words, word_ids, *np.hstack(matches)

    def occurrences(
        self,
        words: Words,
        word_ids: np.ndarray,
        positions: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Join the output of ``read`` with the prefix index and yield verified (start positions, window ids)."""
        for match_idx, entries in self.postings.join(shingle_ids):
            window_ids, offsets = entries.T
            words_remaining = words.remaining[positions[match_idx]]
            words_before = (
                words.counts[words.owners[positions[match_idx]]] - words_remaining
            )
            in_bounds = (words_before >= offsets) & (
                words_remaining >= self.sizes[window_ids] - offsets
            )
            starts = (positions[match_idx] - offsets)[in_bounds]
            window_ids = window_ids[in_bounds]

            expected = self.windows[window_ids]
            equal = (
                word_ids.take(
                    starts[:, None] + np.arange(expected.shape[1]), mode="clip"
                )
                == expected
            )
            equal = np.pad(
                equal | (expected == _PADDING),
                [(0, 0), (0, SHINGLE_WORDS - 1)],
                constant_values=True,
            )
            contained = sliding_window_view(equal, SHINGLE_WORDS, axis=1).all(axis=2)
            contained &= (
                np.arange(expected.shape[1]) < self.shingle_counts[window_ids, None]
            )
            verified = contained.sum(axis=1) >= self.required[window_ids]
            yield starts[verified], window_ids[verified]


class _RaggedArray:
    """Maps each integer key in ``range(num_keys)`` to a list of values."""

    def __init__(self, keys: np.ndarray, num_keys: int, values: np.ndarray):
        self._offsets = sizes_to_offsets(np.bincount(keys, minlength=num_keys))
        self._values = values[np.argsort(keys)]

    def join(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches that pair each index into ``keys`` with every value stored for that key."""
        starts = self._offsets[keys]
        sizes = self._offsets[keys + 1] - self._offsets[keys]
        for batch in iter_batch_slices(sizes, CANDIDATE_BATCH_SIZE):
            indexes = np.repeat(np.arange(batch.start, batch.stop), sizes[batch])
            yield indexes, self._values[concat_ranges(starts[batch], sizes[batch])]


def _hash_shingles(word_ids: np.ndarray) -> Iterator[np.ndarray]:
    """For each size up to ``SHINGLE_WORDS``, yield the hashes of the shingles starting at each word."""
    word_ids, hashes = word_ids.astype(np.uint64), np.ones(len(word_ids), np.uint64)
    for offset in range(SHINGLE_WORDS):
        yield (hashes := combine_hashes(hashes, np.roll(word_ids, -offset)))


def _iter_benchmark_blocks(
    benchmark: DataFrame, window_words: int, block_words: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield the tokenized items in one or more blocks, splitting oversized items into overlapping chunks."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_column("text")
    ).filter("item_id IS NOT NULL")
    text_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    block, size = [], 0
    # Fetch items to the driver one partition at a time, with each partition smaller than a block.
    for item_id, text in items.repartition(
        text_bytes // block_words + 1
    ).toLocalIterator():
        words = split_words([bytes(text)], ALPHANUMERIC, lower=True).array().to_pylist()
        for start in range(
            0, max(len(words) - window_words + 1, 1), block_words - window_words + 1
        ):
            chunk = words[start : start + block_words]
            if size + len(chunk) > block_words:
                yield block
                block, size = [], 0
            if chunk:
                block.append((item_id, b" ".join(chunk)))
                size += len(chunk)
    yield block


def _count_corpus_shingles(texts: DataFrame, index: WindowIndex) -> np.ndarray:
    """Return the corpus frequency of each shingle in the index."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    num_shingles = len(index.keys.keys)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        totals = np.zeros(num_shingles, np.int64)
        for text_batch, _ in iter_text_batches(batches):
            totals += np.bincount(
                broadcast_index.value.read(text_batch)[-1], minlength=num_shingles
            )
        yield np.flatnonzero(totals), totals[totals > 0]

    totals = (
        map_batches(texts, "shingle int, uses long", count_partition)
        .groupBy("shingle")
        .sum("uses")
        .toArrow()
    )
    broadcast_index.unpersist()
    frequencies = np.zeros(num_shingles, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _mark_contamination(
    shared: Broadcast, texts: list[bytes], rows: pa.RecordBatch
) -> tuple:
    """Find matches for one benchmark block and merge them with the rows' matches from earlier blocks."""
    index = shared.value
    words, *lookup_results = index.read(texts)
    # Difference array: +1 where a match starts and -1 where it ends.
    deltas = np.zeros(len(words.starts) + 1, np.int64)
    item_ids = [set() for _ in texts]
    if "hits" in rows.schema.names:
        item_ids = list(map(set, rows["item_ids"].to_pylist()))
        doc_offsets = words.bounds[pc.list_parent_indices(rows["hits"]).to_numpy()]
        for boundary, delta in (("start", 1), ("end", -1)):
            np.add.at(
                deltas,
                doc_offsets + rows["hits"].flatten().field(boundary).to_numpy(),
                delta,
            )
    for starts, window_ids in index.occurrences(words, *lookup_results):
        np.add.at(deltas, starts, 1)
        np.add.at(deltas, starts + index.sizes[window_ids], -1)
        doc_window_pairs = sorted_distinct(words.owners[starts] << 32 | window_ids)
        for pair_idx, item_idx in index.items.join(doc_window_pairs.astype(np.int32)):
            for packed in sorted_distinct(
                doc_window_pairs[pair_idx] >> 32 << 32 | item_idx
            ).tolist():
                item_ids[packed >> 32].add(index.names[packed & 0xFFFFFFFF])

    is_hit = deltas.cumsum()[:-1] > 0
    n_hit = np.diff(sizes_to_offsets(is_hit)[words.bounds])
    hits = [[] for _ in texts]
    for row in np.flatnonzero(n_hit):
        doc_mask = is_hit[words.bounds[row] : words.bounds[row + 1]]
        boundaries = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).tolist()
        hits[row] = list(zip(boundaries[0::2], boundaries[1::2]))
    return words.counts, n_hit, hits, list(map(sorted, item_ids))
