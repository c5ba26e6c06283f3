import random

import numpy as np
import pytest

from countersign.llm import jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    prose,
)

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    # Synthetic toxic examples: an invented insult, and a threat whose two words are non-toxic in reverse order.
    rng, rows = random.Random(0), []
    for seed in range(1200):
        examples = [
            ("Glorp!", 1),
            (f"smite {prose(seed, 1)} thee", 1),
            (f"thee {prose(seed, 1)} smite", 0),
            ("", 0),
        ]
        phrase, label = rng.choice(examples)
        rows.append((f"{prose(seed, 15, 300)} {phrase} {prose(-seed, 15, 300)}", label))
    texts, labels = zip(*rows)
    edge_case_labels = [(None, 1), (1200, None), (1201, 7), (0, labels[0]), (99_999, 1)]
    return make_documents(spark, [*texts, *EDGE_CASE_TEXTS]), make_df(
        spark, LABEL_SCHEMA, [*enumerate(labels), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.train(*labelled)


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    filler = prose(9, 20_000, 10**6)
    toxic = ["you GLORP", "smite all thee", f"{filler} glorp"]
    clean = ["thee all smite", filler, *EDGE_CASE_TEXTS]
    scores = collect_by_doc_id(
        toxicity.score(make_documents(spark, toxic + clean), model), "score"
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert all(0 <= score <= 1 for score in scores)
    assert len(model.keys) < 100


def test_detects_unseen_inflection_by_stem(spark):
    # A synthetic insult with a different suffix in every example.
    insults = [f"zorble{prose(n, 1, 10**9)}" if n % 3 == 0 else "" for n in range(300)]
    texts = [f"{prose(n, 30, 300)} {insult}" for n, insult in enumerate(insults)]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
    )
    trained_model = toxicity.train(make_documents(spark, texts), labels_df)
    inflected_score, *clean_scores = trained_model.probabilities(
        [b"such Zorbleish talk", b"such talk", b"zor"]
    )
    assert max(clean_scores) < 0.5 <= inflected_score


def test_model_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    settings = toxicity.FtrlSettings(rows_per_class=200, sample_bytes=40_000)
    first, second = (
        toxicity.train(docs_df.repartition(n), labels_df.repartition(n), settings)
        for n in (1, 3)
    )
    assert (
        len(first.keys)
        and np.array_equal(first.weights, second.weights)
        and first.bias == second.bias
    )


def test_drop_toxic_preserves_other_rows_and_columns(spark, model):
    rows = [(1, "glorp", "a"), (None, None, "b"), (2, "fine", None), (2, "fine", None)]
    docs_df = make_df(spark, "doc_id long, text string, score string", rows)
    assert toxicity.drop_toxic(docs_df, model).collect() == rows[1:]


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    assert toxicity.drop_toxic(
        docs_df, toxicity.train(docs_df, make_df(spark, LABEL_SCHEMA, []))
    ).count() == len(EDGE_CASE_TEXTS)


def test_precision_and_recall_on_held_out_documents(spark, large_sample_estate):
    scored_df = jobs.toxicity_scores(spark, large_sample_estate).filter("held_out")
    joined_df = scored_df.join(
        jobs.read_table(spark, large_sample_estate, "labels"), "doc_id"
    )
    true_positives, n_flagged, n_toxic = joined_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / n_flagged >= 0.95 and true_positives / n_toxic >= 0.9
