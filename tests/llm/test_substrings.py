from collections import Counter

import pytest

from countersign.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    prose,
)


def remove_duplicate_spans_brute_force(
    texts: list[str | None], width: int
) -> list[list[bytes]]:
    tokenized = [(text or "").encode().split() for text in texts]
    doc_ngrams = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    removed = [
        {i + j for i, g in enumerate(ngrams) if counts[g] > 1 for j in range(width)}
        for ngrams in doc_ngrams
    ]
    return [
        [word for i, word in enumerate(words) if i not in indices]
        for words, indices in zip(tokenized, removed)
    ]


@pytest.mark.parametrize("width", [3, 35])
def test_removal_matches_brute_force(spark, width):
    passage = prose(0, 60)
    short_passage = prose(1, 34)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(10 + n, n)}\n{passage} {prose(60 + n, n % 7)}" for n in range(30)),
        *(f"before{n} {short_passage} after{n}" for n in range(2)),
        *(prose(n, 200, vocabulary=9) for n in range(100, 103)),
        "again " * 36,
        "once " * 35,
        passage.upper(),
        f"{prose(2, 60_000)} {passage}",
    ]
    result = collect_by_doc_id(
        remove_repeated_passages(make_documents(spark, texts), width),
        "n_words",
        "n_removed",
        "kept_text",
    )
    for text, expected_words, (n_words, n_removed, kept_text) in zip(
        texts, remove_duplicate_spans_brute_force(texts, width), result, strict=True
    ):
        assert (kept_text or "").encode().split() == expected_words
        assert (n_words, n_removed) == (
            len((text or "").encode().split()),
            n_words - len(expected_words),
        )
        assert n_removed or kept_text == text


def test_merges_adjacent_spans_and_preserves_other_whitespace(spark):
    docs_df = make_documents(spark, [" x\ta b c d\n\ny  a b", "a b", "c d"])
    removed_spans, text = collect_by_doc_id(
        remove_repeated_passages(docs_df, 2), "removed", "kept_text"
    )[0]
    assert (removed_spans, text) == ([(1, 5), (6, 8)], " x\ty  ")


def test_rows_with_null_or_duplicate_ids_are_treated_as_separate_documents(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g a b"),
        (None, "h i j"),
        (None, None),
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, Removed int, owner int",
        [(*row, 0, 7) for row in rows],
    )
    result_df = remove_repeated_passages(docs_df, 2)
    assert result_df.columns == [
        "doc_id",
        "text",
        "owner",
        "n_words",
        "n_removed",
        "removed",
        "kept_text",
    ]
    assert Counter(
        (row.text, row.kept_text, row.owner) for row in result_df.collect()
    ) == {
        ("a b c", "", 7): 2,
        ("d e f", "d e f", 7): 1,
        ("g a b", "g ", 7): 1,
        ("h i j", "h i j", 7): 1,
        (None, None, 7): 1,
    }
