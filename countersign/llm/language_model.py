"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Each order is a table of sorted n-gram hashes. Orders are counted from highest to lowest, each with one pass
over the texts and one shuffle by n-gram hash. Kneser-Ney needs the number of distinct words before and after
an n-gram. Grouping by that n-gram would skew the shuffle on frequent keys, so each occurrence of a longer
n-gram contributes a weight of 1 / count instead. The weights of one longer n-gram sum to one, which turns the
distinct counts into sums that can be pre-aggregated before the shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.arrays import combine_hashes, mix64, concat_ranges
from countersign.llm.mapped import ShardedHashTable, write_shard
from countersign.llm.shuffles import (
    BLOCK_SCHEMA,
    PackedShuffle,
    choose_bucket_count,
    releasing_shuffles,
)
from countersign.llm.tasks import (
    map_batches,
    iter_text_batches,
    utf8_column,
    with_text_results,
)
from countersign.llm.words import split_words
from countersign.sources.files import qualify_path
from countersign.stores.scratch import new_scratch_dir

# Discounts for counts 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_BEGIN, _END = 1, 2
# Per-n-gram statistics: the raw count and the Kneser-Ney count; then, over the n-grams that extend it,
# the sum of their Kneser-Ney counts and how many have a count of 1, 2 and 3+.
_RAW, _COUNT, _TOTAL, _ONES, _TWOS, _MORE = range(6)
_NUM_STATS = 6
# Shuffle record layout: the key in three parts, the raw count and the partial sums of weights. The float32
# sums round to the exact values up to about eight million, and are accurate to seven digits beyond that.
_RECORD_DTYPES = (np.uint16, np.uint16, np.uint32, np.uint32, np.float32)
_SHARD_SCHEMA = "shard int, path string, entries long, occurrences long, total long, frequencies array<long>"


@dataclass(frozen=True)
class NgramTable:
    """The n-grams of one order. ``frequencies[c]`` is the number with count ``c``; the last bin is 5+."""

    table: ShardedHashTable
    entries: int
    occurrences: int
    total: int
    frequencies: tuple[int, ...]

    @property
    def discounts(self) -> np.ndarray:
        """The Kneser-Ney discounts for counts 0, 1, 2 and 3+."""
        n = self.frequencies
        if all(n[1:5]):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimates = [
                count - (count + 1) * ratio * n[count + 1] / n[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return np.array([0.0, *estimates])
        return np.array(FALLBACK_DISCOUNTS)

    def figures(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of statistics per distinct key, and each key's row index. Unknown keys get zeros."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        stats = np.zeros((len(unique_keys), _NUM_STATS))
        for shard, matched, positions in self.table.find(unique_keys):
            stats[matched] = (
                shard["figures"]
                .reshape(-1, _NUM_STATS)
                .take(shard["codes"][positions], axis=0)
            )
        return stats, inverse


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight, picklable handle to the stored n-gram tables, unigrams first."""

    orders: Sequence[NgramTable]
    tokens: int
    vocabulary: int


def train(
    docs: DataFrame, order: int = 3, text_col: str = "text", folder: str | None = None
) -> LanguageModel:
    """Count every n-gram in ``docs``, which is read ``order + 1`` times and must be deterministic.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. A null or empty text
    yields only the end token, and rows are not deduplicated. Empty input produces a model with an empty
    vocabulary. Tables are written to ``folder``, by default a new directory under ``spark.checkpoint.dir``.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(utf8_column(text_col))
    folder = qualify_path(spark, folder or new_scratch_dir(spark, "language-model"))
    num_docs, text_bytes = texts.agg(F.count("*"), F.sum(F.length("text") + 1)).first()
    shuffle = PackedShuffle(choose_bucket_count(spark, text_bytes or 0))
    orders = []
    for length in range(order, 0, -1):
        higher_order = spark.sparkContext.broadcast(orders[0] if orders else None)
        sums_df = map_batches(
            texts,
            BLOCK_SCHEMA,
            partial(_aggregate_ngram_batches, length, higher_order, shuffle),
        )
        write_fn = partial(_write_ngram_shard, f"{folder}/order={length}")
        with releasing_shuffles(spark):
            shard_summaries = shuffle.reduce(
                sums_df, _RECORD_DTYPES, _SHARD_SCHEMA, write_fn
            ).collect()
        frequencies = tuple(
            sum(shard.frequencies[count] for shard in shard_summaries)
            for count in range(6)
        )
        totals = [
            sum(shard[name] for shard in shard_summaries)
            for name in ("entries", "occurrences", "total")
        ]
        table = ShardedHashTable(
            shuffle.buckets, {shard.shard: shard.path for shard in shard_summaries}
        )
        orders.insert(0, NgramTable(table, *totals, frequencies))
    # The unigrams include each text's begin marker, which serves as a context but does not count as a token.
    return LanguageModel(
        orders, orders[0].occurrences - num_docs, max(orders[0].entries - 1, 0)
    )


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Score the full text of every row without a shuffle, treating null as empty.

    Adds or replaces ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10 probability
    of the text), ``perplexity`` and the baseline ``base_score`` (the log10 probability under a unigram model
    with add-0.5 smoothing). All out-of-vocabulary words map to a single extra token.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_text_results(
        docs,
        [utf8_column(text_col)],
        schema,
        lambda texts, _: _score_texts(texts, model_bc.value),
    )


class _Tokens:
    """The concatenated tokens of a batch of texts: for each text, the begin marker, its words and the end token."""

    def __init__(self, texts: list[bytes], order: int):
        words = split_words(texts, lower=True)
        self.sizes = words.counts + 2
        self.begins = words.bounds[:-1] + 2 * np.arange(len(texts))
        self.positions = concat_ranges(np.zeros(len(texts), np.int64), self.sizes)
        tokens = np.full(len(self.positions), _END, np.uint64)
        tokens[self.begins] = _BEGIN
        tokens[concat_ranges(self.begins + 1, words.counts)] = words.hashes()
        # keys[n - 1] hashes the n-gram ending at each position. N-grams that span two texts are never stored.
        self.keys = [mix64(tokens)]
        while len(self.keys) < order:
            self.keys.append(combine_hashes(np.roll(self.keys[-1], 1), tokens))

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.where(self.positions > 0, values, 0), self.begins)


def _aggregate_ngram_batches(
    length: int,
    longer: Broadcast,
    shuffle: PackedShuffle,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple]:
    for texts, _ in iter_text_batches(batches):
        tokens = _Tokens(texts, length + bool(longer.value))
        valid = tokens.positions >= length - 1
        keys, inverse = np.unique(tokens.keys[length - 1][valid], return_inverse=True)
        sums = [
            np.bincount(inverse, stat[valid])
            for stat in _iter_stat_contributions(tokens, length, longer.value)
        ]
        # Split the keys: in their own column, the high bits of sorted keys compress to almost nothing.
        record = zip(
            (keys >> 48, keys >> 32, keys, np.bincount(inverse), np.column_stack(sums)),
            _RECORD_DTYPES,
        )
        yield shuffle.pack(keys, [values.astype(dtype) for values, dtype in record])


def _iter_stat_contributions(
    tokens: _Tokens, length: int, longer: NgramTable | None
) -> Iterator[np.ndarray]:
    """For each statistic from ``_COUNT`` onward, yield the contribution of the n-gram ending at each position."""
    is_token = tokens.positions > 0
    if longer is None:
        yield is_token
        return
    stats, inverse = longer.figures(tokens.keys[length])
    weight, count = (1 / np.maximum(stats[:, _RAW], 1))[inverse], stats[:, _COUNT][
        inverse
    ]
    # No token precedes the begin marker, so an n-gram at the start of a text keeps its raw count.
    yield np.where(tokens.positions >= length, weight, is_token)
    weight, count = np.roll(weight, -1), np.roll(count, -1)
    yield from (weight * value for value in (count, count == 1, count == 2, count > 2))


def _write_ngram_shard(folder: str, shard: int, *record: np.ndarray) -> list[list]:
    """Merge a shard's partial sums and write them. Few statistics rows are distinct, so they are dictionary-encoded."""
    high_bits, mid_bits, low_bits, occurrences, partial_sums = record
    columns = [occurrences, *partial_sums.reshape(len(low_bits), -1).T]
    keys = (
        high_bits.astype(np.uint64) << 48 | mid_bits.astype(np.uint64) << 32 | low_bits
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    totals = [
        np.rint(np.bincount(inverse, values)).astype(np.uint64) for values in columns
    ]
    row_hashes = np.zeros(len(keys), np.uint64)
    for values in totals:
        row_hashes = combine_hashes(row_hashes, values)
    unique_hashes = np.unique(row_hashes)
    codes = np.searchsorted(unique_hashes, row_hashes)
    stats = np.zeros((len(unique_hashes), _NUM_STATS))
    for stat_idx, values in enumerate(totals):
        stats[codes, stat_idx] = values

    codes = codes.astype(np.min_scalar_type(len(unique_hashes)))
    path = write_shard(folder, keys, codes=codes, figures=stats.ravel())
    frequencies = np.bincount(
        np.minimum(totals[_COUNT], 5).astype(np.int64), minlength=6
    )
    summary = (
        shard,
        path,
        len(keys),
        int(totals[_RAW].sum()),
        int(totals[_COUNT].sum()),
        frequencies,
    )
    return [[value] for value in summary]


def _score_texts(texts: list[bytes], model: LanguageModel) -> tuple:
    tokens = _Tokens(texts, len(model.orders))
    unigrams = model.orders[0]
    probability = np.full(len(tokens.positions), 1 / (model.vocabulary + 1))
    # Start from the empty context, which all unigrams share.
    contexts = np.array(
        [
            [
                0,
                0,
                unigrams.total,
                *unigrams.frequencies[1:3],
                sum(unigrams.frequencies[3:]),
            ]
        ]
    )
    context_idx = np.zeros(len(probability), np.int64)
    for table, keys in zip(model.orders, tokens.keys):
        stats, inverse = table.figures(keys)
        if table is unigrams:
            raw_counts = stats[:, _RAW][inverse]
        discounts = table.discounts
        counts = stats[:, _COUNT]
        discounted = (counts - discounts[np.minimum(counts, 3).astype(np.int64)])[
            inverse
        ]
        backoff_mass = (contexts[:, _ONES:] @ discounts[1:])[context_idx]
        total = contexts[:, _TOTAL][context_idx]
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        contexts, context_idx = stats, np.roll(inverse, 1)

    base = np.log10((raw_counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    n_tokens = tokens.sizes - 1
    scores = tokens.sum_by_text(np.log10(probability))
    return (
        n_tokens,
        tokens.sum_by_text(raw_counts > 0),
        tokens.sum_by_text(base),
        scores,
        10 ** (-scores / n_tokens),
    )
