import random

import pytest
from xxhash import xxh64_intdigest

from countersign.llm import simhash
from countersign.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    make_df,
    prose,
)

UINT64_MASK = (1 << 64) - 1


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def compute_reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def cluster_brute_force(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    component_ids = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if component_ids[index := stack.pop()] is None:
                component_ids[index] = root
                distances = [
                    ((fingerprints[index] ^ other) & UINT64_MASK).bit_count()
                    for other in fingerprints
                ]
                stack += [
                    other
                    for other, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return component_ids


def test_fingerprints_and_clusters_match_brute_force(spark):
    long_text = prose(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{long_text} {prose(n, n)}" for n in range(12)),
        *[prose(2, 50)] * 20,
        "a b c d " * 9,
    ]
    expected = [compute_reference_simhash(text) for text in texts]
    result = collect_by_doc_id(
        simhash.cluster_near_duplicates(make_documents(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert result == list(zip(expected, cluster_brute_force(expected, 4)))
    assert len({component for _, component in result}) < len(set(expected))


@pytest.mark.parametrize(
    ("distance", "leading", "page_size"), [(4, 1, 37), (4, 3, 200), (1, 1, 4096)]
)
def test_edges_preserve_connectivity_in_dense_clusters_and_across_pages(
    spark, distance, leading, page_size
):
    rng, values = random.Random(distance), {0, UINT64_MASK, 1 << 63}
    for centre, n_variants in [
        (rng.getrandbits(64), 400),
        *((rng.getrandbits(64), 4) for _ in range(150)),
    ]:
        values |= {
            centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7)))
            for _ in range(n_variants)
        }
    values = sorted(map(signed, values))
    permutations = simhash.BlockPermutations(distance, leading)
    edges_df = simhash.build_fingerprint_edges(
        make_df(spark, "fingerprint long", zip(values)), permutations, page_size
    )
    roots = dict(connected_components(edges_df).collect())
    assert [roots.get(value, value) for value in values] == [
        values[i] for i in cluster_brute_force(values, distance)
    ]


def test_key_length_grows_with_corpus_size():
    fitted = [
        simhash.BlockPermutations.fitting(10**power, 4, 4096) for power in (6, 9, 11)
    ]
    assert [(perms.key_bits, len(perms.moves)) for perms in fitted] == [
        (12, 5),
        (20, 15),
        (27, 35),
    ]


def test_finds_components_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (1000, 1000),
    ]
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 600), 999], 500),
    }
    assert (
        dict(connected_components(make_df(spark, EDGE_SCHEMA, edges)).collect())
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    a, b, c = (prose(seed, 40) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
    ]
    schema = "doc_id long, text string, fingerprint string, key int, `row.root` int"
    docs_df = make_df(spark, schema, [(*row, "mine", 1, None) for row in rows])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (*row, "mine", 1, None) for row in [(5, a), (5, b), (None, c), (8, None)]
    ]
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
