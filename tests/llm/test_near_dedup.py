"""Tests that near-duplicate clusters match a brute-force pairwise Jaccard comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pytest

from comeback.llm import queries, sketches, tables
from comeback.llm.components import connected_components
from comeback.llm.near_dedup import find_near_duplicates
from comeback.operators.frames import create_small_dataframe
from comeback.session import Staging
from tests.comparison import collect_sorted_rows
from tests.faults import losing_executors
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_documents_df,
    prose,
    with_conflicting_columns,
)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        }
        for doc_id, words in words_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 0 < 3 * len(shingles[a] | shingles[b]) <= 4 * len(shingles[a] & shingles[b])
    ]
    return {
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_component_roots(shingles, edges).items()
    }


def test_clusters_chains_and_threshold_cases_match_brute_force_under_executor_loss(
    spark,
):
    rng = random.Random(9)
    base_text = prose(rng, 120)
    chain = [prose(rng, 100)]
    boundary_words = prose(rng, 104).split()
    long_text = prose(rng, 30_000)
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    all_texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *[
            replace_random_words(rng, base_text, rng.choice([1, 2, 2, 3]))
            for _ in range(80)
        ],
        *[
            " ".join(words)
            for words in (boundary_words, boundary_words[:79], boundary_words[26:])
        ],
        *[
            "A B\tc",
            "a b c",
            "a b c d",
            "É",
            "é",
            long_text,
            replace_random_words(rng, long_text, 100),
        ],
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))
    with losing_executors(spark, every_seconds=3):
        result_df = find_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, texts), "kept"),
            block_weight=3_000,
        )
    assert set(collect_sorted_rows(result_df)) == brute_force_clusters(texts)


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (2, "other"),
        (3, "other"),
        (None, "same"),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(create_documents_df(spark, rows)).drop("n_shingles")
    ) == [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (None, None, True),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, {})).collect() == []


def test_sample_corpus_matches_brute_force(spark, small_dir):
    texts = dict(
        tables.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    assert set(
        collect_sorted_rows(queries.near_dedup(spark, small_dir))
    ) == brute_force_clusters(texts)


def test_finds_connected_components_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(10)
    path = rng.sample(range(200), 60)
    edges = [
        *zip(path, path[1:]),
        *[(rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(150)],
    ]
    expected = {
        node: root
        for node, root in find_component_roots(range(500), edges).items()
        if node != root
    }
    with Staging(spark) as staging:
        components_df = connected_components(
            create_small_dataframe(spark, edges, "child long, parent long"), staging
        )
        assert sorted(components_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize(("common", "least", "most"), [(300, 1, 1), (160, 0, 0.02)])
def test_sketches_accept_pairs_at_threshold_and_reject_dissimilar_pairs(
    common, least, most
):
    unions = np.random.default_rng(11).integers(2**64, size=(500, 400), dtype=np.uint64)
    num_exclusive = (400 - common) // 2
    left, right = (
        sketches.minhash_samples(list(sets))
        for sets in (unions[:, num_exclusive:], unions[:, :-num_exclusive])
    )
    assert np.mean(left == right) == pytest.approx(common / 400, abs=0.01)
    distances = sketches.hamming_distance(
        sketches.odd_sketches(left), sketches.odd_sketches(right)
    )
    shared_bands = (sketches.band_keys(left) == sketches.band_keys(right)).sum(axis=1)
    is_candidate = (distances <= sketches.max_hamming_distance(0.75)) & (
        shared_bands >= sketches.shared_band_threshold(0.75)
    )
    assert least <= is_candidate.mean() <= most
