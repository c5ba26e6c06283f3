import math
import re

import numpy as np
import pytest

from countersign.llm.decontamination import (
    WindowIndex,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    prose,
)

ITEM_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_brute_force(
    text: str | None, items: list[tuple], min_overlap: float
) -> tuple:
    """Compare every window of every benchmark item with every same-length span of the text."""
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text))
        for item_id, item_text in items
        if item_id is not None
    ):
        window_size = min(len(item_words), 10)
        shingles = [slice(i, i + 3) for i in range(max(window_size - 2, 1))]
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                span = words[start : start + window_size]
                if sum(span[s] == window[s] for s in shingles) >= math.ceil(
                    min_overlap * len(shingles)
                ):
                    hit_positions |= set(range(start, start + window_size))
                    item_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.mark.parametrize(
    ("share", "block_words"), [(1.0, 1000), (1.0, 45), (0.6, 1000)]
)
def test_find_contamination_matches_brute_force(spark, share, block_words):
    item_words = prose(0, 60).split()
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[20:32])),
        (2, "Two, THREE"),
        (2, "école"),
        (3, "ha " * 12),
        (4, None),
        (5, "?!"),
        (None, "one"),
        (6, " ".join(item_words[:7])),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words),
        f"{prose(1, 9)} {', '.join(item_words[18:45]).upper()}; {prose(2, 5)} {'_'.join(item_words[50:])}",
        " ".join(item_words[30:39]),
        " ".join(item_words[39:48]),
        " ".join([*item_words[40:47], "other", *item_words[48:55]]),
        " ".join(reversed(item_words)),
        "ha " * 9,
        "ha-" * 30,
    ]
    result_df = find_contamination(
        make_documents(spark, texts),
        make_df(spark, ITEM_SCHEMA, items),
        10,
        share,
        block_words,
    )
    rows = collect_by_doc_id(result_df, "n_words", "n_hit", "hits", "item_ids")
    for text, (n_words, n_hit, hits, item_ids) in zip(texts, rows, strict=True):
        hit_positions = [
            position for start, end in hits for position in range(start, end)
        ]
        assert (n_words, hit_positions, item_ids) == find_contamination_brute_force(
            text, items, share
        )
        assert n_hit == len(hit_positions) and all(
            a.end < b.start for a, b in zip(hits, hits[1:])
        )


def test_joins_only_on_rarest_shingle():
    index = WindowIndex([("1", b"it is a rare bird")], 10)
    shingles = index.read([b"it is a " * 50 + b"is a rare bird, is a rare"])[-1]
    index.choose_prefixes(np.bincount(shingles), 1.0)
    assert [entries.tolist() for _, entries in index.postings.join(shingles)] == [
        [[0, 2]]
    ]


def test_drop_contaminated_preserves_clean_rows_and_extra_columns(spark):
    rows = [
        (1, "A leak!", "a"),
        (None, None, "b"),
        (2, "fine", None),
        (2, "fine", None),
    ]
    docs_df = make_df(spark, "doc_id long, text string, hits string", rows)
    assert (
        drop_contaminated(
            docs_df, make_df(spark, ITEM_SCHEMA, [(1, "a leak")])
        ).collect()
        == rows[1:]
    )
    assert drop_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [])).collect() == rows
