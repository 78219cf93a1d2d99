"""Tests for SimHash fingerprints and links against a brute-force reference, across bit partitions and thresholds."""

import random
from itertools import product

import numpy as np
import pytest

from noticemill.llm.pigeonhole import (
    allocate_thresholds,
    choose_partition_count,
    group_correlated_bits,
    find_hamming_links,
)
from noticemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash_report,
)
from tests.llm import brute_force
from tests.llm.texts import (
    make_edge_case_rows,
    generate_text,
    to_sorted_tuples,
    with_conflicting_columns,
)


def test_report_matches_brute_force_on_corpus(spark, corpus, stored):
    groups = brute_force.cluster_by_simhash(stored("documents", "doc_id", "text"))
    assert to_sorted_tuples(simhash_report(spark, corpus)) == to_sorted_tuples(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in groups
    )


def test_handles_edge_case_rows(odd_docs):
    groups = find_near_duplicate_groups(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force.cluster_by_simhash(make_edge_case_rows())
    )


def test_keeps_one_document_per_duplicate_group(table):
    text = generate_text(1, 4000)
    docs = with_conflicting_columns(
        table(
            [
                (3, text),
                (2, f"{text} more"),
                (9, text),
                (None, text),
                (4, generate_text(2, 50)),
            ]
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and to_sorted_tuples(
        deduplicated.select("doc_id")
    ) == [(2,), (4,)]


def test_handles_empty_input(table):
    assert find_near_duplicate_groups(table([])).isEmpty()


@pytest.mark.parametrize(
    "distance, partitions", [(3, 4), (3, 3), (3, 2), (0, 1), (5, None)]
)
def test_components_match_brute_force_for_skewed_fingerprints(
    table, distance, partitions
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(40) << 23 for _ in range(150)]
    for _ in range(1200):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    links = find_hamming_links(
        table(zip(signed), "fingerprint long"), distance, partitions, tile_rows=64
    ).collect()
    actual = brute_force.find_connected_components(
        len(fingerprints), [(signed.index(a), signed.index(b)) for a, b in links]
    )
    assert actual == brute_force.find_connected_components(
        len(fingerprints), brute_force.find_hamming_pairs(fingerprints, distance)
    )


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(3, 4, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 4), repeat=3)
        if sum(allocation) == 3 - 3 + 1
    ]
    for query, actual in enumerate(allocate_thresholds(costs).T.tolist()):
        expected = min(
            valid_allocations,
            key=lambda allocation: sum(
                costs[n, threshold, query]
                for n, threshold in enumerate(allocation)
                if threshold >= 0
            ),
        )
        assert tuple(actual) == expected


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    groups = group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_partition_count_decreases_as_index_grows():
    assert [
        choose_partition_count(count, 3) for count in (10**5, 10**8, 10**10)
    ] == [4, 3, 2]
