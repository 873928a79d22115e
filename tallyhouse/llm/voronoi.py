"""Exact in-memory Jaccard similarity join using pivot-based Voronoi partitioning.

Each set is assigned to the region of its nearest pivot, or to an outer region if no pivot is in
range. It is also replicated to each earlier region where the triangle inequality allows a match.
Replicas at the same level share a bit in their `marks` bitmask, and pairs with a common bit are
skipped. Each matching pair is therefore found in exactly one region at every recursion depth.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tallyhouse.llm.batches import sizes_to_offsets, offsets_to_parent_indices

PIVOT_CANDIDATES = 32
# A region that retains at least this fraction of its parent is too dense to partition further.
MAX_CHILD_SIZE_RATIO = 0.9
MARK_BITS = 62
COLUMN_BATCH_SIZE = 2_048
FLOAT_TOLERANCE = 1e-9

Sets = Sequence[np.ndarray]


@dataclass(frozen=True)
class Region:
    """A Voronoi region's member indices, replica mask (`guests`) and distances to its pivot."""

    members: np.ndarray
    guests: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class JaccardSpace:
    """A space of non-empty sorted integer sets that match at Jaccard similarity >= `threshold`."""

    threshold: Fraction
    leaf_size: int = 16

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return float(1 - self.threshold)

    @property
    def reach(self) -> float:
        """The radius of a pivot's region. Even with the replication margin, it excludes disjoint sets."""
        return float(self.threshold / 2)

    def pivots(self, candidates: Sets, central: bool = False) -> list[np.ndarray]:
        """Greedily select pivots that are more than `reach + radius` apart.

        If `central` is set, replace each pivot with the elements found in at least half of the
        candidates near it. For near-duplicates of one text, this recovers the original.
        """
        dist_matrix = distances(candidates, candidates)
        selected = []
        for candidate in range(len(candidates)):
            if (dist_matrix[candidate, selected] > self.reach + self.radius).all():
                selected.append(candidate)
        clusters = [
            np.flatnonzero(dist_matrix[i] <= self.reach) if central else [i]
            for i in selected
        ]
        return [
            _majority_elements([candidates[i] for i in cluster]) for cluster in clusters
        ]

    def regions(self, sets: Sets, pivots: Sets) -> Iterator[Region]:
        """Yield the region for each pivot, followed by the outer region."""
        dist_matrix = distances(sets, pivots)
        min_dist = dist_matrix.min(axis=1)
        assignments = np.where(
            min_dist <= self.reach, dist_matrix.argmin(axis=1), len(pivots)
        )
        replication_bound = (
            np.minimum(min_dist + 2 * self.radius, self.reach + self.radius)
            + FLOAT_TOLERANCE
        )
        for pivot, pivot_dist in enumerate(dist_matrix.T):
            members = np.flatnonzero(
                (assignments >= pivot) & (pivot_dist <= replication_bound)
            )
            yield Region(members, assignments[members] != pivot, pivot_dist[members])
        outer = np.flatnonzero(assignments == len(pivots))
        yield Region(outer, np.zeros(len(outer), bool), np.full(len(outer), np.inf))

    def join(self, sets: Sets, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right indices of matching pairs whose `marks` share no bits."""
        matches = [np.zeros((2, 0), np.int64)]
        stack = [(np.arange(len(sets)), marks, True)]
        while stack:
            members, marks, should_split = stack.pop()
            if len(members) < 2 or np.bitwise_and.reduce(marks):
                continue
            member_sets = [sets[member] for member in members]
            next_bit = int(marks.max()).bit_length()
            if (
                len(members) <= self.leaf_size
                or not should_split
                or next_bit >= MARK_BITS
            ):
                matches.append(members[self._compare(member_sets, marks)])
                continue
            candidates = member_sets[
                :: -(-len(member_sets) // min(PIVOT_CANDIDATES, self.leaf_size))
            ]
            for region in self.regions(member_sets, self.pivots(candidates)):
                child_marks = (
                    marks[region.members] | region.guests.astype(np.int64) << next_bit
                )
                should_split_child = len(region.members) < MAX_CHILD_SIZE_RATIO * len(
                    members
                )
                stack.append((members[region.members], child_marks, should_split_child))
        return tuple(np.concatenate(matches, axis=1))

    def _compare(self, sets: Sets, marks: np.ndarray) -> np.ndarray:
        sizes = np.array([len(s) for s in sets])
        _, element_ids, counts = np.unique(np.concatenate(sets), False, True, True)
        is_shared = counts[element_ids] > 1
        rows = offsets_to_parent_indices(sizes_to_offsets(sizes))[is_shared]
        columns = (np.cumsum(counts > 1) - 1)[element_ids[is_shared]]
        intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
        num_columns = (counts > 1).sum()
        for start in range(0, num_columns, COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(sets), min(COLUMN_BATCH_SIZE, num_columns - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + COLUMN_BATCH_SIZE)
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        union_sizes = sizes[:, None] + sizes - intersection_sizes
        is_match = (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )
        return np.array(
            np.nonzero(np.triu(is_match & ((marks[:, None] & marks) == 0), 1))
        )


def distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Compute the Jaccard distance from each set to each pivot."""
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate(sets)
    starts = sizes_to_offsets(sizes)[:-1]
    dist_matrix = np.ones((len(sets), len(pivots)))
    for column, pivot in enumerate(pivots):
        in_pivot = pivot.take(np.searchsorted(pivot, elements), mode="clip") == elements
        intersection_sizes = np.add.reduceat(in_pivot, starts, dtype=np.int64)
        dist_matrix[:, column] -= intersection_sizes / (
            sizes + len(pivot) - intersection_sizes
        )
    return dist_matrix


def _majority_elements(sets: Sets) -> np.ndarray:
    elements, counts = np.unique(np.concatenate(sets), return_counts=True)
    return elements[2 * counts >= len(sets)]
