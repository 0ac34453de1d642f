"""Hamming search planning using the generalized pigeonhole principle (Qin et al., 2018).

Split 64 bits into m parts and assign thresholds that sum to d - m + 1, where -1 means the part is
skipped. Two fingerprints that differ in at most d bits are then within the threshold in at least
one part. Thresholds are chosen per fingerprint to avoid the parts that would yield many candidates.
This is most effective when correlated bits share a part.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

BITS = 64
# Histograms are built per segment of at most this many bits. Segments are assumed independent.
SEGMENT_BITS = 11
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 16

type Bits = tuple[int, ...]


def bit_flip_masks(bits: Sequence[int], count: int) -> list[int]:
    """Return all masks with exactly ``count`` of the given bits set."""
    return [sum(1 << bit for bit in subset) for subset in combinations(bits, count)]


def bit_products(fingerprints: np.ndarray) -> np.ndarray:
    """Return the co-occurrence matrix: the number of fingerprints with each pair of bits set."""
    bits = ((fingerprints[:, None] >> np.arange(BITS)) & 1).astype(float)
    return (bits.T @ bits).astype(np.int64)


def group_correlated_bits(
    products: np.ndarray, total: int, part_count: int
) -> list[Bits]:
    """Group bits into parts of nearly equal width, greedily adding the most correlated bit."""
    frequencies = products / max(total, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))

    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(part_count, 0, -1):
        part = []
        for _ in range(len(unassigned) // remaining_parts):
            scores = abs_correlation[np.ix_(unassigned, part or unassigned)].sum(axis=1)
            part.append(unassigned.pop(scores.argmax()))
        parts.append(tuple(part))
    return parts


def segment_counts(fingerprints: np.ndarray, parts: Sequence[Bits]) -> np.ndarray:
    """Return a histogram of fingerprint values for each segment of each part."""
    segment_values = (
        _values(fingerprints, segment)
        for part in parts
        for segment in _split_into_segments(part)
    )
    return np.array(
        [np.bincount(values, minlength=1 << SEGMENT_BITS) for values in segment_values]
    )


@dataclass(frozen=True)
class CostModel:
    """Estimates a fingerprint's candidate count for each part and threshold."""

    parts: Sequence[Bits]
    max_distance: int
    total: int
    # Per segment: the fraction of all fingerprints at each distance (row) from each value (column).
    nearby: dict[Bits, np.ndarray]

    @classmethod
    def of(cls, parts: Sequence[Bits], counts: np.ndarray, max_distance: int) -> Self:
        """Build the model from the ``segment_counts`` of all fingerprints."""
        total = int(counts[0].sum())
        values = np.arange(1 << SEGMENT_BITS)
        segments = [segment for part in parts for segment in _split_into_segments(part)]
        nearby = {
            segment: np.zeros((max_distance + 1, len(values))) for segment in segments
        }
        for segment, histogram in zip(segments, counts, strict=True):
            for distance in range(max_distance + 1):
                for flip in bit_flip_masks(range(len(segment)), distance):
                    nearby[segment][distance] += histogram[values ^ flip] / max(
                        total, 1
                    )
        return cls(parts, max_distance, total, nearby)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost valid thresholds by part (row) and fingerprint (column).

        A part with threshold t uses t + 1 units of a budget of d + 1. Dynamic programming over the
        parts tracks the minimum cost for each number of units used.
        """
        budget = self.max_distance + 1
        min_costs = np.full((budget + 1, len(fingerprints)), np.inf)
        min_costs[0] = 0
        choices = []
        for part in self.parts:
            costs = self.costs(fingerprints, part)
            options = [
                costs[: used + 1] + min_costs[used::-1] for used in range(budget + 1)
            ]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_costs = np.array([option.min(axis=0) for option in options])

        remaining = np.full(len(fingerprints), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.append(choice[remaining, np.arange(len(fingerprints))])
            remaining = remaining - allocations[-1]
        return np.array(allocations[::-1]) - 1

    def costs(self, fingerprints: np.ndarray, part: Bits) -> np.ndarray:
        """Return candidate plus probe cost by threshold (row, from -1) and fingerprint (column)."""
        distances = range(self.max_distance + 1)
        candidate_counts = np.zeros((len(distances), len(fingerprints)))
        candidate_counts[0] = self.total
        for segment in _split_into_segments(part):
            fractions = self.nearby[segment][:, _values(fingerprints, segment)]
            convolution_terms = (
                candidate_counts[: distance + 1] * fractions[distance::-1]
                for distance in distances
            )
            candidate_counts = np.array(
                [terms.sum(axis=0) for terms in convolution_terms]
            )
        probe_counts = np.array(
            [[math.comb(len(part), distance)] for distance in distances]
        )
        cumulative_costs = np.cumsum(
            candidate_counts + PROBE_COST * probe_counts, axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), cumulative_costs])


def _split_into_segments(part: Bits) -> list[Bits]:
    return [
        part[start : start + SEGMENT_BITS]
        for start in range(0, len(part), SEGMENT_BITS)
    ]


def _values(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )
