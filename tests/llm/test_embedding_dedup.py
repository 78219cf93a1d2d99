"""Tests for embedding deduplication against an all-pairs reference, including groups far larger than a window."""

import math

import numpy as np
import pytest

from noticemill.llm import embedding_dedup
from noticemill.llm.embedding_dedup import (
    embedding_duplicates,
    find_near_duplicate_vectors,
)
from tests.llm import brute_force
from tests.llm.texts import to_sorted_tuples, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_expected_rows(rows):
    return to_sorted_tuples(
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in brute_force.cluster_by_cosine(rows, 0.93)
    )


def generate_clustered_pairs(rng, num_pairs, background_cosine):
    """Pairs at a cosine of 0.931 around one direction, so that strangers have a cosine of about ``shared``."""
    planes = np.linalg.qr(rng.normal(size=(num_pairs, 63, 2)))[0]
    residual_cosine = (0.931 - background_cosine) / (1 - background_cosine)
    residuals = np.vstack(
        [planes[:, :, 0], planes @ [residual_cosine, math.sqrt(1 - residual_cosine**2)]]
    )
    return np.hstack(
        [
            np.full((2 * num_pairs, 1), math.sqrt(background_cosine)),
            math.sqrt(1 - background_cosine) * residuals,
        ]
    )


def test_embedding_duplicates_match_brute_force_on_corpus(spark, corpus, stored):
    assert to_sorted_tuples(
        embedding_duplicates(spark, corpus)
    ) == compute_expected_rows(stored("embeddings", "vec_id", "embedding", "label"))


def test_exact_duplicates_clusters_and_chain_match_brute_force(table):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=16) + spread * rng.normal(size=(150, 16))
        for spread in (0, 0.02, 0.2)
    ]
    chain = np.zeros((12, 16))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(12) * 0.25), np.sin(
        np.arange(12) * 0.25
    )
    vectors = rng.permutation(np.vstack([*groups, chain, rng.normal(size=(100, 16))]))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(
            table(rows, VECTORS_SCHEMA), window=32, tile_rows=40
        )
    ) == compute_expected_rows(rows)


def test_meets_target_recall_for_isolated_pairs_near_threshold(table):
    rng, num_pairs = np.random.default_rng(1), 1500
    planes = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0]
    vectors = np.vstack([planes[:, :, 0], planes @ [0.931, math.sqrt(1 - 0.931**2)]])
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    dropped = (
        find_near_duplicate_vectors(table(rows, VECTORS_SCHEMA), window=32, recall=0.95)
        .filter("NOT kept")
        .collect()
    )
    assert len(dropped) >= 0.95 * num_pairs
    assert all(
        row.component_id == row.vec_id - num_pairs and row.n_links == 1
        for row in dropped
    )


@pytest.mark.parametrize(
    ("clusters", "pairs", "window"),
    [(1, 3000, 32), (6, 500, 8)],
    ids=["one direction", "six directions"],
)
def test_meets_target_recall_in_large_clustered_label(table, clusters, pairs, window):
    rng = np.random.default_rng(2)
    vectors = np.vstack(
        [
            np.roll(generate_clustered_pairs(rng, pairs, 0.85), axis, axis=1)
            for axis in range(clusters)
        ]
    )
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    actual = find_near_duplicate_vectors(
        table(rows, VECTORS_SCHEMA), window=window, tile_rows=64
    ).collect()
    expected_links = {
        vec_id: n_links
        for vec_id, n_links, _ in brute_force.cluster_by_cosine(rows, 0.93)
    }
    assert all(row.n_links <= expected_links[row.vec_id] for row in actual)
    assert sum(row.n_links for row in actual) >= 0.999 * sum(expected_links.values())


def test_skips_tile_search_for_cluster_already_connected_by_windows(table, monkeypatch):
    monkeypatch.setattr(
        embedding_dedup, "_link_in_tiles", lambda batches, min_cosine: 1 / 0
    )
    vectors = 1 + 0.02 * np.random.default_rng(3).normal(size=(100, 16))
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]
    assert to_sorted_tuples(
        find_near_duplicate_vectors(table(rows, VECTORS_SCHEMA), window=32)
    ) == compute_expected_rows(rows)


def test_handles_edge_case_rows(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, -math.inf],
    ]
    rows = [
        *(
            (1, [1.0, 0.0], 1),
            (2, [3e38, 1e37], 1),
            (3, [1e-40, 0.0], 1),
            (4, [0.92, -0.392], 1),
            (5, [1.0, 0.0], 2),
        ),
        *(
            (6, [1.0, 0.0], None),
            (7, [1.0, 0.0], None),
            (8, [1.0, 0.0, 0.0], 1),
            (None, [1.0, 0.0], 1),
        ),
        *(
            (vec_id, vector, 1)
            for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
        ),
    ]
    actual = find_near_duplicate_vectors(
        with_conflicting_columns(table([*rows, rows[1]], VECTORS_SCHEMA))
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [*compute_expected_rows(rows), (2, 2, 1, False)]
    )


def test_handles_empty_input(table):
    assert find_near_duplicate_vectors(table([], VECTORS_SCHEMA)).isEmpty()
