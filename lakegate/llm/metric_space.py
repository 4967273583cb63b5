"""Task-local Jaccard similarity join using pivot distances and recursive Voronoi partitioning.

Implements the generalised-hyperplane join of Jacox and Samet, "Metric Space Similarity Joins" (2008). Only the
connected components are needed, so pairs already in the same component are skipped.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from lakegate.llm.arrays import lengths_to_offsets, concat_ranges
from lakegate.llm.shingles import SHINGLE_DTYPE

NUM_PIVOTS = 8
LEAF_SIZE = 16
# Splitting a region only pays off if its cells contain at most this fraction of its pairs.
MAX_SPLIT_RATIO = 0.75

# Widens distance bounds to cover floating-point error. Matches themselves use exact integer arithmetic.
_EPSILON = 1e-9


class ShingleSets:
    """Non-empty shingle sets packed as bytes. Two sets match if their Jaccard similarity is at least ``threshold``."""

    def __init__(self, packed_sets: Sequence[bytes], threshold: Fraction):
        self.threshold = threshold
        self.sizes = (
            np.array([len(shingles) for shingles in packed_sets])
            // SHINGLE_DTYPE.itemsize
        )
        self._offsets = lengths_to_offsets(self.sizes)
        unique_shingles, self._codes = np.unique(
            np.frombuffer(b"".join(packed_sets), SHINGLE_DTYPE), return_inverse=True
        )
        self._in_pivot = np.zeros(len(unique_shingles), bool)

    def compare(
        self, pivot: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distance from ``pivot`` to each candidate, and a boolean mask of the matches."""
        pivot_codes = self._codes[self._offsets[pivot] : self._offsets[pivot + 1]]
        sizes = self.sizes[candidates]
        self._in_pivot[pivot_codes] = True
        is_shared = self._in_pivot[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._in_pivot[pivot_codes] = False
        intersection = np.diff(lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)])
        union = sizes + len(pivot_codes) - intersection
        return (
            1 - intersection / union,
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator,
        )

    def compare_all(
        self, pivots: Sequence[int], candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run ``compare`` for each pivot and return distance and match matrices with one row per pivot."""
        distances, matches = zip(*(self.compare(pivot, candidates) for pivot in pivots))
        return np.array(distances), np.array(matches)


def assign_overlapping_cells(distances: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a boolean matrix assigning points (columns) to Voronoi cells (rows), given their pivot distances.

    Each point is assigned to its nearest pivot. If it matches a point in another cell, then by the triangle
    inequality that cell's pivot is at most twice the match radius further away. Points within that window are
    replicated, but only to lower-indexed cells, since each pair only needs to be compared once.
    """
    in_window = distances <= distances.min(axis=0) + 2 * float(1 - threshold) + _EPSILON
    return in_window & (np.arange(len(distances))[:, None] <= distances.argmin(axis=0))


def differences_from_consensus(
    pivots: Sequence[bytes], members: Sequence[bytes], threshold: Fraction
) -> tuple[list[np.ndarray], list[int]]:
    """Return each member's symmetric difference from the consensus set, and its overlap requirement.

    The consensus set holds the shingles in a majority of pivots. Each difference lists added shingles, then missing
    ones. The size of two sets' symmetric difference is the total size of their differences from any third set, minus
    twice the overlap of those differences. Two members therefore match if and only if their overlap requirements sum
    to at most ``2 * (numerator + denominator)`` times that overlap.
    """
    numerator, denominator = threshold.as_integer_ratio()
    shingles, pivot_counts = np.unique(
        np.frombuffer(b"".join(pivots), SHINGLE_DTYPE), return_counts=True
    )
    consensus = shingles[2 * pivot_counts > len(pivots)]
    differences = []
    overlap_requirements = []
    for member in (np.frombuffer(packed, SHINGLE_DTYPE) for packed in members):
        differences.append(
            np.append(
                np.setdiff1d(member, consensus, True),
                np.setdiff1d(consensus, member, True),
            )
        )
        overlap_requirements.append(
            len(differences[-1]) * (denominator + numerator)
            - len(member) * (denominator - numerator)
        )
    return differences, overlap_requirements


class _SimilarityJoin:
    def __init__(self, points: ShingleSets):
        self.points = points
        self.labels = np.arange(len(points.sizes))

    def connect(self, point: int, neighbours: np.ndarray) -> None:
        if len(neighbours):
            merge_mask = np.zeros(len(self.labels), bool)
            merge_mask[self.labels[neighbours]] = merge_mask[self.labels[point]] = True
            self.labels[merge_mask[self.labels]] = merge_mask.argmax()

    def split(self, region: np.ndarray) -> Iterator[np.ndarray]:
        """Connect a region's pivots to their matches, then yield the remaining points as cells or sweep them."""
        pivots = region[:NUM_PIVOTS]
        remaining = region[NUM_PIVOTS:]
        distances, matches = self.points.compare_all(pivots, region)
        for pivot, is_match in zip(pivots, matches):
            self.connect(pivot, region[is_match])
        distances = distances[:, NUM_PIVOTS:]
        cells = assign_overlapping_cells(distances, self.points.threshold)
        if (
            len(remaining) > LEAF_SIZE
            and (cells.sum(axis=1) ** 2).sum() <= MAX_SPLIT_RATIO * len(remaining) ** 2
        ):
            yield from (remaining[cell] for cell in cells)
        else:
            self.sweep(remaining, distances)

    def sweep(self, region: np.ndarray, distances: np.ndarray) -> None:
        """Connect matching pairs, skipping those already connected or pruned by their pivot distances."""
        radius = float(1 - self.points.threshold) + _EPSILON
        for i, point in enumerate(region):
            unconnected = i + np.flatnonzero(
                self.labels[region[i:]] != self.labels[point]
            )
            if not len(unconnected):
                return
            candidates = region[
                unconnected[
                    np.abs(distances[:, unconnected] - distances[:, [i]]).max(axis=0)
                    <= radius
                ]
            ]
            self.connect(point, candidates[self.points.compare(point, candidates)[1]])


def find_connected_components(points: ShingleSets) -> np.ndarray:
    """Label each point with the lowest index in its connected component. Pivots are chosen in index order."""
    join = _SimilarityJoin(points)
    regions = [np.arange(len(points.sizes))]
    while regions:
        region = regions.pop()
        if len(region) and np.ptp(join.labels[region]):
            regions.extend(join.split(region))
    return join.labels
