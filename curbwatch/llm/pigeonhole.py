"""Hamming-distance search by the generalised pigeonhole principle (Qin et al., "GPH", ICDE 2018).

Split the bits into ``m`` partitions and assign thresholds that sum to ``distance - m + 1``, where -1 skips a
partition. Any fingerprint within ``distance`` of a query is then within the threshold on some partition. This holds
for every allocation, so each query uses the one with the lowest estimated cost, and bad estimates never reduce recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbwatch.llm.arrays import block_slices, mix64
from curbwatch.llm.fingerprints import FINGERPRINT_BITS, ROW_COST
from curbwatch.llm.tasks import sum_over_partitions, as_uint64

# Candidate counts are estimated from exact histograms over fields of at most this many bits, assumed independent.
_FIELD_BITS = 11
_ENTRIES_PER_BATCH = 2**18


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits.

    ``shares[f, d, v]`` is the fraction of fingerprints whose field ``f`` is at Hamming distance ``d`` from ``v``.
    """

    bits: np.ndarray
    shares: np.ndarray

    def candidate_shares(self, query_bits: np.ndarray) -> np.ndarray:
        """Estimate the fraction of fingerprints within each threshold (rows, from 0) of each query (columns)."""
        n_distances = self.shares.shape[1]
        distance_pmf = np.zeros((n_distances, len(query_bits)))
        distance_pmf[0] = 1
        for field, shares in zip(
            _split_into_fields(self.bits), self.shares, strict=True
        ):
            field_pmf = shares[:, _field_values(query_bits, field)]
            distance_pmf = np.array(
                [
                    (distance_pmf[: d + 1] * field_pmf[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        return distance_pmf.cumsum(axis=0)

    def flips(self, threshold: int) -> np.ndarray:
        """Return every XOR mask that flips between 1 and ``threshold`` of this partition's bits."""
        masks = [
            _bit_mask(subset)
            for n in range(1, threshold + 1)
            for subset in combinations(self.bits, n)
        ]
        return np.array(masks, np.uint64)


@dataclass(frozen=True)
class ProbePlan:
    """The search plan for a set of fingerprints. Its size is independent of the number of fingerprints."""

    partitions: list[BitPartition]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def of(
        cls, fingerprints: DataFrame, max_distance: int, n_partitions: int | None = None
    ) -> ProbePlan:
        """Build a plan from the bit correlations and per-field histograms of the ``fingerprint`` column."""
        fingerprints = fingerprints.select("fingerprint")
        count = max(fingerprints.count(), 1)
        cooccurrence = (
            sum_over_partitions(
                fingerprints, _bit_cooccurrence, (FINGERPRINT_BITS, FINGERPRINT_BITS)
            )
            / count
        )
        groups = group_correlated_bits(
            cooccurrence, n_partitions or _cheapest_partition_count(count, max_distance)
        )
        fields = [field for bits in groups for field in _split_into_fields(bits)]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            bits = _bit_matrix(as_uint64(batch["fingerprint"]))
            return np.array(
                [
                    np.bincount(_field_values(bits, field), minlength=2**_FIELD_BITS)
                    for field in fields
                ]
            )

        histograms = sum_over_partitions(
            fingerprints, compute_histograms, (len(fields), 2**_FIELD_BITS)
        )
        shares = _shares_by_distance(histograms / count, max_distance)
        group_shares = np.split(
            shares, np.cumsum([len(_split_into_fields(bits)) for bits in groups])[:-1]
        )
        return cls(list(map(BitPartition, groups, group_shares)), count, max_distance)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds per partition (rows) and query (columns) that minimize candidate and probe cost."""
        query_bits = _bit_matrix(fingerprints)
        costs = np.zeros(
            (len(self.partitions), self.max_distance + 2, len(fingerprints))
        )
        for cost, partition in zip(costs, self.partitions, strict=True):
            n_flips = np.array(
                [
                    _hamming_ball_size(len(partition.bits), radius) - 1
                    for radius in range(self.max_distance + 1)
                ]
            )
            cost[1:] = (
                self.n_fingerprints * partition.candidate_shares(query_bits)
                + ROW_COST * n_flips[:, None]
            )
        return allocate_thresholds(costs) - 1

    def entries(self, fingerprints: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield column batches: bucket, fingerprint, whether it is indexed in that bucket, and whether it probes it."""
        for partition_id, thresholds in enumerate(self.thresholds(fingerprints)):
            partition = self.partitions[partition_id]
            keys = fingerprints & np.uint64(_bit_mask(partition.bits))
            yield [
                mix64(keys) + partition_id,
                fingerprints,
                np.ones(len(keys), bool),
                thresholds >= 0,
            ]
            for threshold in np.unique(thresholds[thresholds > 0]):
                flips = partition.flips(threshold)
                queries = np.flatnonzero(thresholds == threshold)
                for block in block_slices(
                    np.full(len(queries), len(flips)), _ENTRIES_PER_BATCH
                ):
                    buckets = (
                        mix64(keys[queries[block], None] ^ flips).ravel() + partition_id
                    )
                    is_probe = np.ones(len(buckets), bool)
                    yield [
                        buckets,
                        np.repeat(fingerprints[queries[block]], len(flips)),
                        ~is_probe,
                        is_probe,
                    ]


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate a budget of units to minimize the sum of ``costs[partition, units, query]``, by dynamic programming.

    The budget is the maximum that one partition can take. Returns the units per partition (rows) and query (columns).
    """
    n_choices = costs.shape[1]
    queries = np.arange(costs.shape[2])
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: units + 1] + min_cost[units::-1] for units in range(n_choices)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(len(queries), n_choices - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, queries])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)])


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Greedily cluster correlated bits into evenly sized groups, given how often each pair is set together.

    This concentrates the bits shared by many similar fingerprints in a few partitions, which their queries can skip.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(np.arange(FINGERPRINT_BITS), n_groups)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def _cheapest_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Larger datasets favour fewer, wider partitions, which need more probes but have fewer candidates per bucket.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = FINGERPRINT_BITS // n_partitions
        n_probes = sum(
            _hamming_ball_size(width, len(units) - 1)
            for units in np.array_split(range(max_distance + 1), n_partitions)
        )
        return n_probes * (ROW_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def _shares_by_distance(histograms: np.ndarray, max_distance: int) -> np.ndarray:
    shares = np.zeros((len(histograms), max_distance + 1, 2**_FIELD_BITS))
    shares[:, 0] = histograms
    for bit in range(_FIELD_BITS):
        shares[:, 1:] += shares[:, :-1, np.arange(2**_FIELD_BITS) ^ (1 << bit)]
    return shares


def _bit_cooccurrence(batch: pa.RecordBatch) -> np.ndarray:
    bits = _bit_matrix(as_uint64(batch["fingerprint"])).astype(np.float64)
    return bits.T @ bits


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(fingerprints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _split_into_fields(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _FIELD_BITS))


def _field_values(bit_matrix: np.ndarray, field: np.ndarray) -> np.ndarray:
    return bit_matrix[:, field] @ (1 << np.arange(len(field)))


def _bit_mask(bits: np.ndarray | tuple) -> int:
    return sum(1 << int(bit) for bit in bits)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n) for n in range(radius + 1))
