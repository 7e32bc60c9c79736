"""Tests for HyperMinHash sketches and near-duplicate clustering, checked against exact pairwise similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from pitchworks.llm import hyperminhash
from pitchworks.llm.near_duplicates import (
    BLOCK_SHINGLES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(texts: list[str | None]) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 85 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            labels_to_merge = labels[a], labels[b]
            labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in labels
            ]
    return [
        (i, len(shingle_sets[i]), label, i == label) for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_jaccard_estimates_are_accurate_across_set_sizes(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(100):
        hashes = rng.integers(2**64, size=3 * size, dtype=np.uint64)
        hash_sets = [
            hashes[:size],
            hashes[size // 4 : size + size // 4],
            hashes[2 * size :],
        ]
        query_sketch, *candidate_sketches = hyperminhash.sketch(
            np.arange(4) * size, np.sort(hash_sets).ravel()
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                query_sketch, size, np.array(candidate_sketches), np.array([size, size])
            )
        )
    overlapping, disjoint = np.transpose(estimates)
    assert overlapping.mean() == pytest.approx(
        0.6, abs=0.015
    ) and disjoint.mean() == pytest.approx(0, abs=3e-4)
    assert overlapping.min() > hyperminhash.jaccard_lower_bound(0.6)


@pytest.mark.parametrize("block_shingles", [BLOCK_SHINGLES, 15_000])
def test_clusters_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rng = random.Random(3)

    def apply_random_edits(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        return " ".join(words)

    variants = [
        apply_random_edits(generate_text(1, 120), rng.randrange(4)) for _ in range(80)
    ]
    variants += [apply_random_edits(text, 1) for text in variants]
    transitive_chain = [
        " ".join(generate_text(2, 400).split()[i : i + 104]) for i in range(0, 120, 8)
    ]
    at_threshold = [
        generate_text(3, 24),
        generate_text(3, 21),
        generate_text(4, 24),
        generate_text(4, 20),
    ]
    templated = [
        f"{generate_text(5, 100)} {generate_text(10 + i, 20)}" for i in range(40)
    ]
    texts = [
        *variants,
        *transitive_chain,
        *at_threshold,
        *templated,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Few  WORDS",
        "few\nwords",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    assert_rows_equal(
        cluster_near_duplicates(documents(spark, texts), 0.85, 5, block_shingles),
        brute_force_deduplicate(texts),
    )


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(
        spark, ["a b", "A b", "c", "c", None, "", "c"], [2, 1, 3, 3, 4, 5, None]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A b"), (3, "c"), (4, None), (5, ""), (None, "c")],
    )


def test_rows_with_same_id_and_different_texts_share_a_cluster(spark):
    docs_df = documents(
        spark,
        [generate_text(1, 99), None, generate_text(1, 100), "", "other"],
        [1, 1, 2, 2, 2],
    )
    assert [row.component_id for row in cluster_near_duplicates(docs_df).collect()] == [
        1
    ] * 5


def test_keeps_longest_text_for_duplicate_id(spark):
    docs_df = documents(
        spark, [None, "", "a b", "a c", "z", None, None], [1, 1, 1, 1, 1, 2, 2]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "text"), [(1, "a c"), (2, None)]
    )


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
