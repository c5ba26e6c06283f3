"""A toxicity classifier: FTRL-proximal logistic regression (McMahan et al., 2013) over hashed features.

The features are unigrams, prefix stems, bigrams, and skip-grams that skip one or two words. Each feature
has its own learning rate, and L1 regularization leaves nearly all weights at exactly zero, so the model is
a small sorted array that is cheap to broadcast. This sparsity allows full 64-bit hashes as keys, so a benign
word does not pick up a toxic word's weight through a hash collision.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersign.llm.arrays import (
    KeySet,
    combine_hashes,
    iter_batch_slices,
    sorted_distinct,
)
from countersign.llm.tasks import (
    TEXT_BATCH_BYTES,
    column,
    map_batches,
    utf8_column,
    with_text_results,
)
from countersign.llm.words import ALPHANUMERIC, split_words

# Distances between the two words of a pair feature. The lowest bit of a key marks it as a pair.
PAIR_DISTANCES = (1, 2, 3)
# Feature value of a pair, relative to 1 for a word. Pairs are numerous and noisy, so they are downweighted.
PAIR_VALUE = 0.25
# Prefix lengths used as stems, so that inflections of a toxic word share features.
STEM_BYTES = (4, 5, 6, 7)
# A feature's value scales with the square root of its term frequency, which is capped at this count.
MAX_REPEATS = 4
_BLOOM_HASH_BITS = 24

_Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlSettings:
    """Training hyperparameters and sampling limits.

    The model is fitted in a single task, on a sample of about ``rows_per_class`` labelled rows per class,
    capped at ``sample_bytes`` of text. Words and pairs below their minimum counts (at most 255) in the sample
    are dropped, and at most ``max_weights`` weights are kept. The ``l1`` penalty applies per epoch.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 6
    min_word_count: int = 2
    min_pair_count: int = 12
    rows_per_class: int = 10_000
    sample_bytes: int = 64 << 20
    max_weights: int = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model storing the non-zero weights, sorted by feature key."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _key_set(self) -> KeySet:
        return KeySet(self.keys)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        text_idx, feature_idx, values = _vectorize(texts, self._key_set)
        return _sigmoid(
            np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
            + self.bias
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose id is labelled 0 or 1; other labels and null ids are ignored.

    Rows are deduplicated to one example per id, using the maximum text and label. Sampling is based on id
    hashes, so training is deterministic regardless of partitioning. With no labelled rows, the model scores
    every text just below 0.5.
    """
    label_df = labels.select(
        column(id_col).alias("id"), column(label_col).try_cast("int").alias("label")
    )
    label_df = (
        label_df.filter("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    class_counts = dict(label_df.groupBy("label").count().collect())
    rates = [
        min(1.0, settings.rows_per_class / class_counts.get(label, 1))
        for label in (0, 1)
    ]
    clean_df, toxic_df = (
        label_df.filter(f"label = {label}")
        .orderBy(F.xxhash64("id"))
        .limit(settings.rows_per_class)
        for label in (0, 1)
    )
    sample_df = docs.select(column(id_col).alias("id"), utf8_column(text_col)).join(
        F.broadcast(clean_df.union(toxic_df)), "id"
    )
    sample_df = sample_df.groupBy("id", "label").agg(F.max("text").alias("text"))
    shuffled_df = sample_df.repartition(1).sortWithinPartitions(
        F.xxhash64("text", "label")
    )
    schema = "keys binary, weights binary, bias double"
    model_rows = map_batches(
        shuffled_df.select("text", "label"), schema, partial(_fit, settings, rates)
    ).collect()
    keys, weights, bias = model_rows[0] if model_rows else (b"", b"", -1e-9)
    return ToxicityModel(np.frombuffer(keys, np.uint64), np.frombuffer(weights), bias)


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add or replace ``score``, the probability that a row's full text is toxic. Null is treated as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_results(
        docs,
        [utf8_column(text_col)],
        "score double",
        lambda texts, _: [broadcast_model.value.probabilities(texts)],
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with the input columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    return score(nested_df, model).filter(F.col("score") < threshold).select("row.*")


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature key and text index of every feature occurrence."""
    normalized = [
        text if text.isascii() else text.decode(errors="replace").lower().encode()
        for text in texts
    ]
    words = split_words(normalized, ALPHANUMERIC, lower=True)
    hashes, pair_bit = words.hashes(), np.uint64(1)
    keys = [hashes & ~pair_bit]
    text_idx = [words.owners]
    for size in STEM_BYTES:
        stemmed, stems = words.stems(size)
        keys.append(stems & ~pair_bit)
        text_idx.append(words.owners[stemmed])
    for distance in PAIR_DISTANCES:
        first_word = np.flatnonzero(words.remaining > distance)
        keys.append(
            combine_hashes(
                hashes[first_word] + np.uint64(distance), hashes[first_word + distance]
            )
            | pair_bit
        )
        text_idx.append(words.owners[first_word])
    return np.concatenate(keys), np.concatenate(text_idx)


def _vectorize(
    texts: list[bytes], vocab: KeySet
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return in-vocabulary features as sparse (text index, feature index, value) arrays, sorted by text index."""
    keys, text_idx = _extract_features(texts)
    matched, feature_idx = vocab.find(keys)
    packed_idx, counts = np.unique(
        text_idx[matched] << 32 | feature_idx, return_counts=True
    )
    feature_idx = packed_idx.astype(np.int32)
    values = np.where(
        vocab.keys[feature_idx] & np.uint64(1), PAIR_VALUE, 1.0
    ) * np.sqrt(np.minimum(counts, MAX_REPEATS))
    return packed_idx >> 32, feature_idx, values.astype(np.float16)


def _sigmoid(margins: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _fit(
    settings: FtrlSettings, rates: list[float], batches: Iterable[pa.RecordBatch]
) -> Iterator[list]:
    texts = []
    labels = []
    remaining_bytes = settings.sample_bytes
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            if len(text) < remaining_bytes:
                texts.append(text)
                labels.append(label)
                remaining_bytes -= len(text) + 1
    if not texts:
        return
    keys, examples = _index_features(texts, settings)
    weights = _run_ftrl(examples, labels, len(keys) + 1, settings)
    # Correct the bias for the different per-class sampling rates.
    bias = weights[-1] + np.log(rates[0] / rates[1])
    top_idx = np.argsort(-np.abs(weights[:-1]), kind="stable")[: settings.max_weights]
    nonzero_idx = np.sort(top_idx[weights[top_idx] != 0])
    yield [[keys[nonzero_idx].tobytes()], [weights[nonzero_idx].tobytes()], [bias]]


def _index_features(
    texts: list[bytes], settings: FtrlSettings
) -> tuple[np.ndarray, list[_Example]]:
    """Build the sorted feature vocabulary and a sparse (indexes, values) vector per text, with the bias term last.

    A fixed-size counting Bloom filter removes rare features, which are the vast majority.
    """
    text_batches = [
        texts[s]
        for s in iter_batch_slices(
            np.fromiter(map(len, texts), np.int64), TEXT_BATCH_BYTES
        )
    ]
    counters = np.zeros((2, 1 << _BLOOM_HASH_BITS), np.uint8)

    def get_bloom_slots(keys: np.ndarray) -> list[np.ndarray]:
        return [
            (keys << shift >> (64 - _BLOOM_HASH_BITS)).astype(np.int32)
            for shift in (0, _BLOOM_HASH_BITS)
        ]

    for batch in text_batches:
        for counter_row, indexes in zip(
            counters, get_bloom_slots(_extract_features(batch)[0])
        ):
            indexes, counts = np.unique(indexes, return_counts=True)
            counter_row[indexes] = np.minimum(counter_row[indexes] + counts, 255)
    vocab = np.zeros(0, np.uint64)
    for batch in text_batches:
        keys = _extract_features(batch)[0]
        min_counts = np.where(
            keys & np.uint64(1), settings.min_pair_count, settings.min_word_count
        )
        frequent_keys = keys[
            np.minimum(*map(np.take, counters, get_bloom_slots(keys))) >= min_counts
        ]
        vocab = sorted_distinct(np.concatenate([vocab, frequent_keys]))
    key_set, examples = KeySet(vocab), []
    for batch in text_batches:
        text_idx, indexes, values = _vectorize(batch, key_set)
        offsets = np.searchsorted(text_idx, np.arange(len(batch) + 1))
        for span in map(slice, offsets, offsets[1:]):
            examples.append(
                (
                    np.append(indexes[span], np.int32(len(vocab))),
                    np.append(values[span], np.float16(1)),
                )
            )
    return vocab, examples


def _run_ftrl(
    examples: list[_Example],
    labels: list[int],
    num_features: int,
    settings: FtrlSettings,
) -> np.ndarray:
    """Run online FTRL-proximal updates, one example at a time, and return the weights.

    As in the paper, each feature's state is ``z`` (adjusted gradient sum) and ``n`` (sum of squared gradients).
    """
    z, n = np.zeros((2, num_features))

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray, l1: float) -> np.ndarray:
        return (np.clip(z, -l1, l1) - z) / (
            (settings.beta + sqrt_n) / settings.alpha + settings.l2
        )

    for epoch in range(1, settings.epochs + 1):
        for (feature_idx, values), label in zip(examples, labels):
            feature_idx = feature_idx.astype(np.intp)
            active_z = z[feature_idx]
            active_n = n[feature_idx]
            active_values = values.astype(float)
            sqrt_n = np.sqrt(active_n)
            weights = compute_weights(active_z, sqrt_n, settings.l1 * epoch)
            gradient = (_sigmoid(weights @ active_values) - label) * active_values
            n[feature_idx] = active_n = active_n + gradient**2
            z[feature_idx] = (
                active_z
                + gradient
                - (np.sqrt(active_n) - sqrt_n) / settings.alpha * weights
            )
    return compute_weights(z, np.sqrt(n), settings.l1 * settings.epochs)
