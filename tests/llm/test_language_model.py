import math
import pickle
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from countersign.llm import language_model, mapped
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents, make_df


def tokens(text: str | None) -> list:
    return ["<s>", *(text or "").encode().lower().split(), "</s>"]


class ReferenceKneserNeyModel:
    """Reference modified Kneser-Ney model backed by dictionaries keyed on n-gram tuples."""

    def __init__(self, texts: list[str | None], order: int):
        sequences = list(map(tokens, texts))
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.raw = Counter(
            tuple(seq[i : i + n])
            for seq in sequences
            for n in range(1, order + 1)
            for i in range(len(seq) - n + 1)
        )
        del self.raw["<s>",]
        continuation_counts = Counter(ngram[1:] for ngram in self.raw)
        counts_of_counts = defaultdict(Counter)
        for ngram, raw_count in self.raw.items():
            count = (
                raw_count
                if len(ngram) == order or ngram[0] == "<s>"
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram)][count] += 1
        for length, n in counts_of_counts.items():
            self.discounts[length] = language_model.FALLBACK_DISCOUNTS
            if all(n[c] for c in (1, 2, 3, 4)):
                estimates = [
                    c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
                    for c in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[length] = (0, *estimates)

    def probability(self, context: tuple, word) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discount = self.discounts[len(context) + 1]
        count = counts.get(word, 0)
        discounted_mass = sum(discount[min(c, 3)] for c in counts.values())
        return (
            count - discount[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def scores(self, text: str | None) -> tuple:
        sequence = tokens(text)
        vocabulary = self.followers[()]
        counts = [self.raw[token,] for token in sequence[1:]]
        total = sum(self.raw[word,] for word in vocabulary)
        contexts = [
            tuple(sequence[max(0, i - self.order + 1) : i])
            for i in range(1, len(sequence))
        ]
        base_score = sum(
            math.log10((count + 0.5) / (total + 0.5 * (len(vocabulary) + 1)))
            for count in counts
        )
        score = sum(map(math.log10, map(self.probability, contexts, sequence[1:])))
        return len(counts), sum(map(bool, counts)), base_score, score


def skewed_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(120))
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *map(skewed_text, range(80)),
        skewed_text(1),
        "<s> </s> w1",
    ]
    texts = [*train_texts[:20], *map(skewed_text, range(100, 110)), "never seen"]
    model = language_model.train(make_documents(spark, train_texts), order)
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert reference.discounts[order] != language_model.FALLBACK_DISCOUNTS
    assert model.tokens == sum(len(tokens(text)) - 1 for text in train_texts)
    context = ("<s>", b"w1", b"w2")[: order - 1]
    assert sum(
        reference.probability(context, w) for w in [*reference.followers[()], "?"]
    ) == pytest.approx(1)

    scored_df = language_model.score(
        make_documents(spark, texts), pickle.loads(pickle.dumps(model))
    )
    for text, row in zip(
        texts,
        collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score", "score"),
        strict=True,
    ):
        assert row == pytest.approx(reference.scores(text), rel=1e-9)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    docs_df = make_df(
        spark, "doc_id long, text string, SCORE string", [(None, "a b", "mine")]
    )
    scored_df = language_model.score(docs_df, language_model.train(docs_df.limit(0)))
    assert scored_df.collect() == [(None, "a b", 3, 0, 0.0, 0.0, 1.0)]


def test_remote_table_is_downloaded_and_memory_mapped(spark, tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(mapped, "_locate", lambda path: (remote_fs, path))
    path = mapped.write_shard(
        "model", np.array([3, 9], np.uint64), values=np.array([30, 90])
    )
    [(shard, hit_indices, positions)] = mapped.ShardedHashTable(1, {0: path}).find(
        np.array([1, 9, 11], np.uint64)
    )
    assert (hit_indices.tolist(), shard["values"][positions].tolist()) == ([1], [90])
    assert not shard["values"].flags.owndata
