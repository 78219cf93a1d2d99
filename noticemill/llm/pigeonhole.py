"""An exact self-join of 64-bit fingerprints on Hamming distance, using the generalised pigeonhole principle.

If the bits are split into ``m`` partitions whose thresholds sum to ``distance - m + 1``, any two
fingerprints within the distance are within the threshold in at least one partition. A threshold of -1
skips its partition. (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018.)

Correlated bits are grouped, which concentrates skew in some partitions and keeps the others selective. Each
fingerprint then uses the thresholds that minimise its estimated candidate count. The estimates only affect
performance: every valid allocation finds all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticemill.llm.arrays import (
    concat_ranges,
    find_run_starts,
    slice_by_size,
    union_components,
    rebatch_by_key,
)
from noticemill.llm.distribution import assign_join_tiles
from noticemill.session import get_shuffle_partitions

BITS = 64
# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 50
# Maximum width of a histogram block within a partition. This bounds the size of the statistics.
BLOCK_BITS = 16
TILE_ROWS = 2048

_PAIRS_PER_BATCH = 1 << 20

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Partition:
    """A subset of the fingerprint's bit positions, with selectivity statistics.

    Attributes:
        shares: For each bit block, the fraction of fingerprints at each distance (row) from each value (column).
    """

    bits: Sequence[int]
    shares: Sequence[np.ndarray]

    def candidate_shares(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the fraction of the index that each threshold (row) matches, assuming independent blocks."""
        distance_pmf = np.zeros((len(self.shares[0]), len(fingerprints)))
        distance_pmf[0] = 1
        for block, shares in zip(_split_into_blocks(self.bits), self.shares):
            pmf = shares[:, _extract_block_values(fingerprints, block)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: total + 1] * pmf[total::-1]).sum(0)
                    for total in range(len(pmf))
                ]
            )
        return distance_pmf.cumsum(axis=0)

    def buckets(self, fingerprints: np.ndarray, flipped_bits: int = 0) -> np.ndarray:
        """Return the index keys that differ from each fingerprint's key in exactly ``flipped_bits`` partition bits."""
        flip_masks = [
            sum(1 << bit for bit in subset)
            for subset in combinations(self.bits, flipped_bits)
        ]
        other_bits = ~np.uint64(sum(1 << bit for bit in self.bits))
        return (fingerprints | other_bits)[:, None] ^ np.array(flip_masks, np.uint64)


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    partition_count: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be unique on ``fingerprint`` and is scanned several times. Each task returns a spanning
    forest of its verified pairs, which avoids emitting every pair in a dense cluster. ``partition_count``
    defaults to the value with the lowest estimated cost for the number of fingerprints.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1} bits")
    count = max(fingerprints.count(), 1)
    partition_count = partition_count or choose_partition_count(count, max_distance)
    partitions = _fit_partitions(fingerprints, count, partition_count, max_distance)

    generate_rows = partial(
        _generate_entries_and_probes, partitions=partitions, count=count
    )
    rows = fingerprints.mapInArrow(
        generate_rows, "bucket long, fingerprint long, is_probe boolean"
    )
    tiles = assign_join_tiles(rows, "bucket", "is_probe", "fingerprint", tile_rows)
    repartitioned = tiles.repartition(
        get_shuffle_partitions(rows.sparkSession), "bucket", "tile"
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return repartitioned.sortWithinPartitions("bucket", "tile", "is_probe").mapInArrow(
        verify, "a long, b long"
    )


def choose_partition_count(count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes but return fewer candidates, so they are preferred as the index grows.
    """

    def estimate_cost(partitions: int) -> float:
        width = BITS // partitions
        thresholds = [
            len(units) - 1
            for units in np.array_split(range(max_distance + 1), partitions)
        ]
        return sum(_count_probes(width, threshold) for threshold in thresholds) * (
            PROBE_COST + count / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_groups: int) -> list[list[int]]:
    """Split the bits into equal-sized groups, given the fraction of fingerprints with each pair of bits set.

    Each group starts with the unassigned bit that is most correlated with the others, then greedily adds
    the bit that is most correlated with the group.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned, groups = list(range(len(means))), []
    for slots in np.array_split(unassigned, num_groups):
        group: list[int] = []
        for _ in slots:
            group.append(
                unassigned.pop(
                    int(
                        correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds by partition and query, given ``costs[partition, threshold, query]``.

    A partition with threshold ``t`` uses ``t + 1`` units, and ``distance + 1`` units must be allocated.
    Dynamic programming tracks the minimum cost of allocating each number of units to the partitions seen so far.
    """
    num_partitions, num_units, num_queries = costs.shape
    costs_by_units = np.concatenate(
        [np.zeros((num_partitions, 1, num_queries)), costs], axis=1
    )
    min_costs = np.full((num_units + 1, num_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs_by_units:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_units + 1)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    thresholds = np.empty((num_partitions, num_queries), np.int64)
    remaining = np.full(num_queries, num_units)
    for partition in reversed(range(num_partitions)):
        allocated = choices[partition][remaining, np.arange(num_queries)]
        thresholds[partition], remaining = allocated - 1, remaining - allocated
    return thresholds


def _count_probes(width: int, threshold: int) -> int:
    return sum(math.comb(width, flipped_bits) for flipped_bits in range(threshold + 1))


def _split_into_blocks(bits: Sequence[int]) -> list[list[int]]:
    return [
        block.tolist()
        for block in np.array_split(bits, math.ceil(len(bits) / BLOCK_BITS))
    ]


def _extract_block_values(fingerprints: np.ndarray, block: Sequence[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(block)
    ).view(np.int64)


def _fingerprints_as_uint64(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _aggregate_counts(
    fingerprints: DataFrame, num_cells: int, count: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``count`` to each batch of fingerprints and sum the resulting fixed-length vectors."""

    def sum_task_counts(batches: Batches) -> Batches:
        counts = sum(
            (count(_fingerprints_as_uint64(batch)) for batch in batches),
            np.zeros(num_cells, np.int64),
        )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        fingerprints.mapInArrow(sum_task_counts, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n"))
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), num_cells)


def _fit_partitions(
    fingerprints: DataFrame, count: int, partition_count: int, max_distance: int
) -> list[Partition]:
    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1).astype(
            np.float64
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrence = (
        _aggregate_counts(fingerprints, BITS * BITS, count_bit_pairs).reshape(
            BITS, BITS
        )
        / count
    )
    groups = group_correlated_bits(cooccurrence, partition_count)
    blocks = [block for group in groups for block in _split_into_blocks(group)]

    def count_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(
                    _extract_block_values(values, block), minlength=1 << BLOCK_BITS
                )
                for block in blocks
            ]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints, len(blocks) << BLOCK_BITS, count_values
        ).reshape(len(blocks), -1)
        / count
    )
    return [
        Partition(
            group,
            [
                _compute_mass_by_distance(next(histograms), len(block), max_distance)
                for block in _split_into_blocks(group)
            ],
        )
        for group in groups
    ]


def _compute_mass_by_distance(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    """Compute the histogram's mass at each Hamming distance from each value, one bit at a time."""
    values = np.arange(1 << width)
    shares = np.zeros((max_distance + 1, len(values)), np.float32)
    shares[0] = histogram[values]
    for bit in range(width):
        shares[1:] += shares[:-1, values ^ (1 << bit)]
    return shares


def _generate_entries_and_probes(
    batches: Batches, partitions: Sequence[Partition], count: int
) -> Batches:
    def build_batch(
        values: np.ndarray, buckets: np.ndarray, is_probe: bool
    ) -> pa.RecordBatch:
        columns = [
            buckets.ravel().view(np.int64),
            np.repeat(values, buckets.shape[1]).view(np.int64),
        ]
        return pa.record_batch(
            [*columns, np.full(buckets.size, is_probe)],
            ["bucket", "fingerprint", "is_probe"],
        )

    def estimate_costs(partition: Partition, values: np.ndarray) -> np.ndarray:
        candidates = count * partition.candidate_shares(values)
        probes = [
            float(_count_probes(len(partition.bits), threshold))
            for threshold in range(len(candidates))
        ]
        return candidates + PROBE_COST * np.array(probes)[:, None]

    for values in map(_fingerprints_as_uint64, batches):
        allocation = allocate_thresholds(
            np.array([estimate_costs(partition, values) for partition in partitions])
        )
        for partition, thresholds in zip(partitions, allocation):
            yield build_batch(values, partition.buckets(values), is_probe=False)
            for flipped_bits in range(thresholds.max(initial=-1) + 1):
                probe_values = values[thresholds >= flipped_bits]
                yield build_batch(
                    probe_values,
                    partition.buckets(probe_values, flipped_bits),
                    is_probe=True,
                )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare each probe with the index entries in its tile. Entries must be sorted before probes."""
    for tiles in rebatch_by_key(batches, ["bucket", "tile"]):
        values = _fingerprints_as_uint64(tiles)
        is_probe = tiles["is_probe"].to_numpy()
        starts = find_run_starts(tiles["bucket"].to_numpy(), tiles["tile"].to_numpy())
        probes = np.flatnonzero(is_probe)
        probe_tiles = np.searchsorted(starts, probes, "right") - 1
        first_entry = starts[probe_tiles]
        counts = np.add.reduceat(~is_probe, starts, dtype=np.int64)[probe_tiles]

        nodes, node_ids = np.unique(values.view(np.int64), return_inverse=True)
        roots = np.arange(len(nodes))
        for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
            probe = np.repeat(probes[batch], counts[batch])
            entry = concat_ranges(first_entry[batch], counts[batch])
            matches = np.flatnonzero(
                np.bitwise_count(values[probe] ^ values[entry]) <= max_distance
            )
            roots = union_components(
                roots, node_ids[probe[matches]], node_ids[entry[matches]]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
